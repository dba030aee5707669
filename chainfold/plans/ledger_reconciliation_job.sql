-- Exported transactions of every block against the block's own count.
WITH latest AS (
    SELECT DISTINCT ON (hash) * FROM chain_txs ORDER BY hash, loaded_at DESC
), b AS (
    SELECT DISTINCT ON (number) number, hash, CASE WHEN regexp_full_match(transaction_count, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END AS expected_txs
    FROM chain_blocks ORDER BY number, loaded_at DESC
), t AS (
    SELECT block_number, block_hash FROM latest
)
SELECT coalesce(b.number, t.block_number) AS number,
       any_value(b.expected_txs) AS expected_txs,
       count(t.block_number) AS exported_txs,
       count(*) FILTER (t.block_hash <> b.hash) AS other_hash_txs,
       coalesce(any_value(b.expected_txs) = count(t.block_number) AND count(*) FILTER (t.block_hash <> b.hash) = 0, false) AS reconciled
FROM b FULL JOIN t ON b.number = t.block_number
GROUP BY 1
