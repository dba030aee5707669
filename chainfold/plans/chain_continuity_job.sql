-- Unbroken runs of blocks, latest landing per number.
WITH b AS (
    SELECT DISTINCT ON (number) number, hash, parent_hash FROM chain_blocks ORDER BY number, loaded_at DESC
), marked AS (
    SELECT number,
           coalesce(lag(number) OVER w = number - 1 AND lag(hash) OVER w = parent_hash, false) AS continues
    FROM b WINDOW w AS (ORDER BY number)
), runs AS (
    SELECT number, sum(CASE WHEN continues THEN 0 ELSE 1 END) OVER (ORDER BY number) AS run FROM marked
), spans AS (
    SELECT min(number) AS first_number, max(number) AS last_number, count(*) AS blocks FROM runs GROUP BY run
)
SELECT first_number, last_number, blocks,
       first_number - lag(last_number) OVER (ORDER BY first_number) - 1 AS missing_before
FROM spans
ORDER BY first_number
