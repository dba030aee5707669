-- Rows kept and dropped by each validity rule.
WITH b AS (
    SELECT number, hash, miner, sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, loaded_at,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size,
           CASE WHEN regexp_full_match(timestamp, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS transaction_count
    FROM chain_blocks
)
, t AS (
    SELECT hash, loaded_at,
           regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS value,
           TRY_CAST(CASE WHEN regexp_full_match(gas, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                    THEN TRY_CAST(trim(gas) AS DECIMAL(38,0)) END AS BIGINT) IS NOT NULL AS gas,
           regexp_full_match(gas_price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS gas_price,
           regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS block_timestamp
    FROM chain_txs
)
SELECT 'block_time_count' AS rule, 'chain_blocks' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND transaction_count IS NOT NULL) AS rows_kept,
       count(*) FILTER (WHERE NOT (timestamp IS NOT NULL AND transaction_count IS NOT NULL)) AS rows_dropped FROM b
UNION ALL
SELECT 'block_size', 'chain_blocks', count(*), count(*) FILTER (WHERE size IS NOT NULL), count(*) FILTER (WHERE size IS NULL) FROM b
UNION ALL
SELECT 'tx_value', 'chain_txs', count(*), count(*) FILTER (WHERE value), count(*) - count(*) FILTER (WHERE value) FROM t
UNION ALL
SELECT 'tx_value_time', 'chain_txs', count(*), count(*) FILTER (WHERE value AND block_timestamp),
       count(*) - count(*) FILTER (WHERE value AND block_timestamp) FROM t
UNION ALL
SELECT 'tx_value_gas_time', 'chain_txs', count(*), count(*) FILTER (WHERE value AND gas AND gas_price AND block_timestamp),
       count(*) - count(*) FILTER (WHERE value AND gas AND gas_price AND block_timestamp) FROM t
