-- The latest landing of each transaction hash.
SELECT hash, block_number, transaction_index, to_address, value, gas, gas_price, block_timestamp, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM chain_txs
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at DESC) = 1
