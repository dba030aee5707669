-- Reports joined by shared addresses, and the payments to each such campaign.
WITH RECURSIVE latest AS (
    SELECT DISTINCT ON (hash) * FROM chain_txs ORDER BY hash, loaded_at DESC
), listed AS (
    SELECT DISTINCT id, address FROM (SELECT id, unnest(addresses) AS address FROM scam_reports) WHERE address IS NOT NULL
), links AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM listed x JOIN listed y USING (address)
), reached AS (
    SELECT id AS a, id AS b FROM scam_reports
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), members AS (
    SELECT a AS id, min(b) AS campaign_id FROM reached GROUP BY a
), places AS (
    SELECT DISTINCT address, campaign_id FROM listed JOIN members USING (id)
), payments AS (
    SELECT to_address, from_address, CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(floor(TRY_CAST(trim(block_timestamp) AS DECIMAL(38,24))) AS BIGINT) END AS ts FROM latest
), totals AS (
    SELECT campaign_id, count(*) AS payments, count(DISTINCT from_address) AS payers, sum(value) AS total_value
    FROM payments JOIN places ON to_address = address
    WHERE value IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
    GROUP BY campaign_id
), sizes AS (
    SELECT campaign_id, count(*) AS reports FROM members GROUP BY campaign_id
), widths AS (
    SELECT campaign_id, count(*) AS addresses FROM places GROUP BY campaign_id
)
SELECT campaign_id, reports, coalesce(addresses, 0) AS addresses, coalesce(payments, 0) AS payments,
       coalesce(payers, 0) AS payers, coalesce(total_value, 0)::DECIMAL(38,0) AS total_value
FROM sizes LEFT JOIN widths USING (campaign_id) LEFT JOIN totals USING (campaign_id)
