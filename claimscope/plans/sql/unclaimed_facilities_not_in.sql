-- unclaimed_facilities_not_in: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH e AS (
    SELECT facility_id, count(DISTINCT enrollment_month) AS months_with_enrollment,
           sum(CASE WHEN regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END) AS total_subsidized_children
    FROM enrollment GROUP BY facility_id
), q AS (
    SELECT f.facility_id, f.facility_name, o.operator_name,
           CAST(e.months_with_enrollment AS BIGINT) AS months_with_enrollment,
           CAST(e.total_subsidized_children AS BIGINT) AS total_subsidized_children
    FROM facilities f JOIN e ON e.facility_id = f.facility_id
    LEFT JOIN operators o ON o.operator_id = f.operator_id
    WHERE f.facility_id NOT IN (SELECT facility_id FROM subsidy_claims WHERE facility_id IS NOT NULL)
)
SELECT * FROM q WHERE NOT EXISTS (SELECT 1 FROM subsidy_claims WHERE facility_id IS NULL)
