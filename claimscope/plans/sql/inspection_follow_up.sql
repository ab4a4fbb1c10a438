-- inspection_follow_up: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH d AS (
    SELECT *, CAST((CASE WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(inspection_date, '%Y-%m-%d') WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(inspection_date, '%m/%d/%Y') WHEN regexp_full_match(inspection_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(inspection_date, '%Y/%m/%d') WHEN regexp_full_match(inspection_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(inspection_date, '%d-%m-%Y') END) AS DATE) AS day FROM inspections
), latest AS (
    SELECT operator_id, max(day) AS last_day FROM d WHERE day IS NOT NULL GROUP BY operator_id
)
SELECT d.operator_id, inspection_id, inspection_date, result, finding_summary
FROM d JOIN latest l ON l.operator_id = d.operator_id
WHERE d.day IS NOT NULL AND d.day = l.last_day AND upper(regexp_replace(follow_up_required, '^ +| +$', '', 'g')) = 'Y'
ORDER BY inspection_date, inspection_id
