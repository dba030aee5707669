-- Payload bits of the five hash columns of each block row.
SELECT number, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at, CAST(
    CASE WHEN logs_bloom IS NULL OR length(logs_bloom) = 0 THEN 0 ELSE (length(logs_bloom) - 2) * 4 END
  + CASE WHEN sha3_uncles IS NULL OR length(sha3_uncles) = 0 THEN 0 ELSE (length(sha3_uncles) - 2) * 4 END
  + CASE WHEN transactions_root IS NULL OR length(transactions_root) = 0 THEN 0 ELSE (length(transactions_root) - 2) * 4 END
  + CASE WHEN state_root IS NULL OR length(state_root) = 0 THEN 0 ELSE (length(state_root) - 2) * 4 END
  + CASE WHEN receipts_root IS NULL OR length(receipts_root) = 0 THEN 0 ELSE (length(receipts_root) - 2) * 4 END
  AS BIGINT) AS bits
FROM chain_blocks
