-- regional_rollup: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH j AS (
    SELECT upper(regexp_replace(o.region, '^ +| +$', '', 'g')) AS region, o.operator_type, o.operator_id, f.facility_id,
           CASE WHEN regexp_full_match(regexp_replace(c.claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(c.claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children, CASE WHEN regexp_full_match(regexp_replace(o.licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(o.licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS cap
    FROM subsidy_claims c JOIN facilities f ON f.facility_id = c.facility_id
    JOIN operators o ON o.operator_id = f.operator_id
)
SELECT region, operator_type, count(DISTINCT operator_id) AS operators,
       count(DISTINCT facility_id) AS facilities, CAST(sum(children) AS BIGINT) AS total_children_claimed,
       CAST((20 * sum(cap) + count(cap)) // (2 * count(cap)) AS DOUBLE) / 10 AS avg_licensed_capacity
FROM j GROUP BY region, operator_type
ORDER BY total_children_claimed DESC NULLS LAST, region NULLS LAST, operator_type NULLS LAST
