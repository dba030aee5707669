-- The latest landing of each block number.
SELECT number, hash, miner, size, timestamp, transaction_count, logs_bloom, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM chain_blocks
QUALIFY row_number() OVER (PARTITION BY number ORDER BY loaded_at DESC) = 1
