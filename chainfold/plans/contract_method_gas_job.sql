-- Calls and offered gas per contract function.
WITH t AS (
    SELECT to_address, input, CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
           TRY_CAST(CASE WHEN regexp_full_match(gas, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(gas) AS DECIMAL(38,0)) END AS BIGINT) AS gas,
           CASE WHEN regexp_full_match(gas_price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
           CASE WHEN regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(floor(TRY_CAST(trim(block_timestamp) AS DECIMAL(38,24))) AS BIGINT) END AS ts
    FROM chain_txs
), j AS (
    SELECT t.*, c.address, c.function_sighashes
    FROM t JOIN chain_contracts c ON t.to_address = c.address
    WHERE value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
), s AS (
    SELECT *, CASE WHEN length(input) >= 10 THEN lower(substr(input, 1, 10)) ELSE '' END AS selector FROM j
)
SELECT selector, count(*) AS calls, count(DISTINCT address) AS contracts,
       count(*) FILTER (selector <> '' AND list_contains(list_transform(function_sighashes, lambda x: lower(x)), selector)) AS declared_calls,
       sum(gas)::BIGINT AS total_gas, CAST(CAST(sum(gas) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas
FROM s
GROUP BY selector
