-- First and last month each scam report's addresses received value, with its total.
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
), s AS (
    SELECT unnest(addresses) AS address, coalesce(id, '') AS id,
           coalesce(category, '') AS category, coalesce(status, '') AS status
    FROM scam_reports
), j AS (
    SELECT s.address, s.id, s.category, s.status, t.value, t.month
    FROM t JOIN s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.block_timestamp IS NOT NULL
)
SELECT id, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months_active,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM j GROUP BY id
