-- The flat scam list under its file header.
SELECT unnest(addresses) AS Address, coalesce(id, '') AS Id, coalesce(category, '') AS Cat, coalesce(status, '') AS Status
FROM scam_reports
