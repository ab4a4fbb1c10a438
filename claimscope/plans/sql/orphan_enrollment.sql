-- orphan_enrollment: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT enrollment_id, facility_id, enrollment_month FROM enrollment e
WHERE NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = e.facility_id)
