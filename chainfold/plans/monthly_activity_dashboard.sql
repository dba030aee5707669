-- Every monthly answer side by side, one row per month found in any of them.
WITH b AS (
    SELECT number, hash, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, loaded_at,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size,
           CASE WHEN regexp_full_match(timestamp, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS transaction_count
    FROM chain_blocks
)
, t0 AS (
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
)
, counts AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m') AS month,
           CAST(sum(transaction_count) AS BIGINT) AS transaction_count
    FROM b WHERE timestamp IS NOT NULL AND transaction_count IS NOT NULL GROUP BY 1
), mean_value AS (
    SELECT month, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
    FROM t WHERE value IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1
), contract AS (
    SELECT t.month,
           CAST(CAST(sum(t.gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_contract_gas_price,
           CAST(sum(t.gas) AS BIGINT) AS contract_gas,
           CAST(sum(t.value) AS DECIMAL(38,0)) AS contract_value
    FROM t JOIN chain_contracts c ON t.to_address = c.address
    WHERE t.value IS NOT NULL AND t.gas IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY 1
), scam AS (
    SELECT t.month, CAST(sum(t.value) AS DECIMAL(38,0)) AS scam_value
    FROM t JOIN (SELECT unnest(addresses) AS address FROM scam_reports) s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY 1
), months AS (
    SELECT month FROM counts UNION SELECT month FROM mean_value UNION SELECT month FROM contract UNION SELECT month FROM scam
)
SELECT m.month, counts.transaction_count, mean_value.avg_value, contract.avg_contract_gas_price,
       contract.contract_gas, contract.contract_value, scam.scam_value
FROM months m
LEFT JOIN counts USING (month) LEFT JOIN mean_value USING (month)
LEFT JOIN contract USING (month) LEFT JOIN scam USING (month)
ORDER BY m.month
