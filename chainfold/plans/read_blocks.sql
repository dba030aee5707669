-- Typed blocks, one row per exported row.
WITH b AS (
    SELECT number, hash, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, loaded_at,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size,
           CASE WHEN regexp_full_match(timestamp, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS transaction_count
    FROM chain_blocks
)
SELECT number, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, size, timestamp, transaction_count FROM b
