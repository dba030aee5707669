-- Value and transactions that every account received and sent, latest landing per hash.
WITH latest AS (
    SELECT DISTINCT ON (hash) * FROM chain_txs ORDER BY hash, loaded_at DESC
), t AS (
    SELECT from_address, to_address, CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value FROM latest
), entries AS (
    SELECT to_address AS address, value AS received, 0 AS sent, 1 AS incoming FROM t WHERE value IS NOT NULL
    UNION ALL
    SELECT from_address, 0, value, 0 FROM t WHERE value IS NOT NULL
)
SELECT address, sum(received)::DECIMAL(38,0) AS received, sum(sent)::DECIMAL(38,0) AS sent,
       (sum(received) - sum(sent))::DECIMAL(38,0) AS net_value,
       sum(incoming)::BIGINT AS in_txs, sum(1 - incoming)::BIGINT AS out_txs
FROM entries
WHERE address IS NOT NULL
GROUP BY address
