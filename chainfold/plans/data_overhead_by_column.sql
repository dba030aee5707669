-- Payload bits of each hash column over all block rows.
WITH s AS (
    SELECT
        sum(CASE WHEN logs_bloom IS NULL OR length(logs_bloom) = 0 THEN 0 ELSE (length(logs_bloom) - 2) * 4 END) AS logs_bloom,
        sum(CASE WHEN sha3_uncles IS NULL OR length(sha3_uncles) = 0 THEN 0 ELSE (length(sha3_uncles) - 2) * 4 END) AS sha3_uncles,
        sum(CASE WHEN transactions_root IS NULL OR length(transactions_root) = 0 THEN 0 ELSE (length(transactions_root) - 2) * 4 END) AS transactions_root,
        sum(CASE WHEN state_root IS NULL OR length(state_root) = 0 THEN 0 ELSE (length(state_root) - 2) * 4 END) AS state_root,
        sum(CASE WHEN receipts_root IS NULL OR length(receipts_root) = 0 THEN 0 ELSE (length(receipts_root) - 2) * 4 END) AS receipts_root
    FROM chain_blocks
)
SELECT 'logs_bloom' AS column_name, CAST(coalesce(logs_bloom, 0) AS BIGINT) AS bits FROM s
UNION ALL SELECT 'sha3_uncles', CAST(coalesce(sha3_uncles, 0) AS BIGINT) FROM s
UNION ALL SELECT 'transactions_root', CAST(coalesce(transactions_root, 0) AS BIGINT) FROM s
UNION ALL SELECT 'state_root', CAST(coalesce(state_root, 0) AS BIGINT) FROM s
UNION ALL SELECT 'receipts_root', CAST(coalesce(receipts_root, 0) AS BIGINT) FROM s
