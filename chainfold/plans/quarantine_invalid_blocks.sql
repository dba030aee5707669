-- Block rows whose time, transaction count or size does not read, with the failing fields.
WITH b AS (
    SELECT number, hash, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, loaded_at,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size,
           CASE WHEN regexp_full_match(timestamp, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS transaction_count
    FROM chain_blocks
)
SELECT number, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at,
       list_filter([CASE WHEN timestamp IS NULL THEN 'timestamp' END,
                    CASE WHEN transaction_count IS NULL THEN 'transaction_count' END,
                    CASE WHEN size IS NULL THEN 'size' END], lambda x: x IS NOT NULL) AS bad_fields
FROM b
WHERE timestamp IS NULL OR transaction_count IS NULL OR size IS NULL
