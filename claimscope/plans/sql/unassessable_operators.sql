-- unassessable_operators: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT operator_id, regexp_replace(operator_name, '^ +| +$', '', 'g') AS operator_name, licensed_capacity,
       CASE WHEN licensed_capacity IS NULL THEN 'MISSING' ELSE 'UNREADABLE' END AS reason
FROM operators WHERE CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(licensed_capacity, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END IS NULL
ORDER BY operator_id
