-- Senders of each month's cohort that send in each later month.
WITH t AS (
    SELECT from_address, CASE WHEN regexp_full_match(block_timestamp, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(floor(TRY_CAST(trim(block_timestamp) AS DECIMAL(38,24))) AS BIGINT) END AS ts FROM chain_txs WHERE from_address IS NOT NULL
), active AS (
    SELECT DISTINCT from_address, strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month FROM t WHERE ts BETWEEN -62135596800 AND 253402300799
), cohorts AS (
    SELECT from_address, min(month) AS cohort_month FROM active GROUP BY from_address
), sizes AS (
    SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, month, count(*) AS senders, count(*) / any_value(size)::DOUBLE AS retention
FROM active JOIN cohorts USING (from_address) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
ORDER BY cohort_month, month
