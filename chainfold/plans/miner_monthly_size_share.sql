-- Each miner's bytes per UTC month and its share of the month's bytes.
WITH b AS (
    SELECT number, hash, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, loaded_at,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size,
           CASE WHEN regexp_full_match(timestamp, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS transaction_count
    FROM chain_blocks
)
, per AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m') AS month, miner,
           CAST(sum(size) AS BIGINT) AS total_size
    FROM b WHERE size IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, miner, total_size,
       CASE WHEN sum(total_size) OVER (PARTITION BY month) <> 0
            THEN total_size / sum(total_size) OVER (PARTITION BY month) END AS size_share
FROM per
ORDER BY month, total_size DESC, miner NULLS FIRST
