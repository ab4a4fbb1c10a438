-- raw_row_counts: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT 'enrollment' AS tbl, count(*) AS row_count FROM enrollment
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'operators', count(*) FROM operators
UNION ALL SELECT 'subsidy_claims', count(*) FROM subsidy_claims
ORDER BY tbl
