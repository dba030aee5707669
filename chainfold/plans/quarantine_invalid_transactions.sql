-- Transaction rows whose value, gas, gas price or time is no number, with the failing fields.
WITH t AS (
    SELECT hash, loaded_at,
           regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS value,
           TRY_CAST(CASE WHEN regexp_full_match(gas, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                    THEN TRY_CAST(trim(gas) AS DECIMAL(38,0)) END AS BIGINT) IS NOT NULL AS gas,
           regexp_full_match(gas_price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS gas_price,
           regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS block_timestamp
    FROM chain_txs
)
SELECT hash, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at,
       list_filter([CASE WHEN value IS NOT TRUE THEN 'value' END,
                    CASE WHEN gas IS NOT TRUE THEN 'gas' END,
                    CASE WHEN gas_price IS NOT TRUE THEN 'gas_price' END,
                    CASE WHEN block_timestamp IS NOT TRUE THEN 'block_timestamp' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t
WHERE (value AND gas AND gas_price AND block_timestamp) IS NOT TRUE
