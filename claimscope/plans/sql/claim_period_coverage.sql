-- claim_period_coverage: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT 'subsidy_claims' AS tbl, min(claim_month) AS first_month, max(claim_month) AS last_month,
       count(DISTINCT claim_month) AS distinct_months, count(DISTINCT facility_id) AS facilities
FROM subsidy_claims
UNION ALL
SELECT 'enrollment', min(enrollment_month), max(enrollment_month), count(DISTINCT enrollment_month),
       count(DISTINCT facility_id)
FROM enrollment
