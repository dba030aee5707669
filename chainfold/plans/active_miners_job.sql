-- Stored answer of the active miners job: the ten miners with the most block bytes.
WITH b AS (
    SELECT miner,
           TRY_CAST(CASE WHEN regexp_full_match(size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                         THEN TRY_CAST(trim(size) AS DECIMAL(38,0)) END AS BIGINT) AS size
    FROM chain_blocks
)
SELECT miner, CAST(sum(size) AS BIGINT) AS total_size
FROM b
WHERE size IS NOT NULL
GROUP BY miner
ORDER BY total_size DESC, miner ASC NULLS FIRST
LIMIT 10
