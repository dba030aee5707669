-- Cross-checks of the contract answers.
WITH t0 AS (
    SELECT
        hash,
        to_address,
        CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
        TRY_CAST(CASE WHEN regexp_full_match(gas, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(gas) AS DECIMAL(38,0)) END AS BIGINT) AS gas,
        CASE WHEN regexp_full_match(gas_price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
        CASE WHEN regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(floor(TRY_CAST(trim(block_timestamp) AS DECIMAL(38,24))) AS BIGINT) END AS ts
    FROM chain_txs
), t AS (
    SELECT hash, to_address, value, gas, gas_price,
           CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN ts END AS block_timestamp,
           strftime(DATE '1970-01-01' + CAST(floor((CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN ts END) / 86400) AS INTEGER), '%Y-%m') AS month
    FROM t0
), j AS (
    SELECT c.address, t.value, t.gas, t.gas_price, t.month
    FROM t JOIN chain_contracts c ON t.to_address = c.address
    WHERE t.value IS NOT NULL AND t.gas IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
)
, by_value AS (
    SELECT c.address, sum(t.value) AS total_value
    FROM t JOIN chain_contracts c ON t.to_address = c.address
    WHERE t.value IS NOT NULL
    GROUP BY c.address
    ORDER BY total_value DESC, c.address
    LIMIT 10
), with_gas AS (
    SELECT address, sum(value) AS total_value
    FROM j
    GROUP BY address
    ORDER BY total_value DESC, address
    LIMIT 10
)
SELECT count(*) AS joined_rows,
       CAST(coalesce(sum(gas), 0) AS BIGINT) AS total_gas,
       CASE WHEN count(*) > 0 THEN CAST(CAST(sum(gas) AS VARCHAR) AS DOUBLE) / count(*) END AS avg_gas,
       coalesce((SELECT list(address ORDER BY total_value DESC, address) FROM by_value), [])
         = coalesce((SELECT list(address ORDER BY total_value DESC, address) FROM with_gas), []) AS top_lists_equal
FROM j
