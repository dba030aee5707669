-- One row per listed address of each scam report, null labels as empty text.
SELECT unnest(addresses) AS address, coalesce(id, '') AS id, coalesce(category, '') AS category, coalesce(status, '') AS status
FROM scam_reports
