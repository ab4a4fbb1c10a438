-- orphan_facilities: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT facility_id, operator_id, facility_name FROM facilities f
WHERE NOT EXISTS (SELECT 1 FROM operators o WHERE o.operator_id = f.operator_id)
ORDER BY facility_id
