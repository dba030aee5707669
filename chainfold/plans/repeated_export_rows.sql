-- Blocks and transactions exported more than once, with copies and distinct versions.
SELECT 'chain_blocks' AS table_name, CAST(number AS VARCHAR) AS row_key, count(*) AS copies,
       count(DISTINCT chain_blocks) AS versions
FROM chain_blocks GROUP BY number HAVING count(*) > 1
UNION ALL
SELECT 'chain_txs', hash, count(*), count(DISTINCT chain_txs)
FROM chain_txs GROUP BY hash HAVING count(*) > 1
