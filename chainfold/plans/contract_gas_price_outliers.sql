-- Contract-bound transactions priced above their month's 99th percentile, per contract and month.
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
), m AS (
    SELECT address, gas_price, strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month FROM j
), ranked AS (
    SELECT month, gas_price,
           count(*) OVER (PARTITION BY month ORDER BY gas_price RANGE UNBOUNDED PRECEDING) AS below,
           count(*) OVER (PARTITION BY month) AS n
    FROM m
), limits AS (
    SELECT month, min(gas_price) AS p99_gas_price FROM ranked WHERE 100 * below >= 99 * n GROUP BY month
)
SELECT address, month, p99_gas_price, count(*) AS outlier_rows
FROM m JOIN limits USING (month)
WHERE gas_price > p99_gas_price
GROUP BY address, month, p99_gas_price
