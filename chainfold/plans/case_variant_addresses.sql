-- Addresses written in more than one letter case across recipients, contracts and reports.
WITH sp AS (
    SELECT to_address AS spelling FROM chain_txs
    UNION ALL SELECT address FROM chain_contracts
    UNION ALL SELECT unnest(addresses) FROM scam_reports
), g AS (
    SELECT translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           count(DISTINCT spelling) AS spellings
    FROM sp WHERE spelling IS NOT NULL AND spelling <> ''
    GROUP BY 1 HAVING count(DISTINCT spelling) >= 2
)
SELECT g.address, g.spellings,
       (SELECT count(*) FROM chain_txs t
        WHERE translate(t.to_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = g.address) AS tx_rows
FROM g
