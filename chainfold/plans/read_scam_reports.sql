-- Scam reports as written.
SELECT id, category, status, addresses FROM scam_reports
