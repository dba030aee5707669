-- The flat scam list written by the conversion job.
SELECT unnest(addresses) AS address, coalesce(id, '') AS id, coalesce(category, '') AS category, coalesce(status, '') AS status
FROM scam_reports
