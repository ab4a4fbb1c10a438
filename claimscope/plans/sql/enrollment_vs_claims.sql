-- enrollment_vs_claims: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH c AS (
    SELECT facility_id, claim_month AS month, sum(CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END) AS children_claimed
    FROM subsidy_claims GROUP BY 1, 2
), e AS (
    SELECT facility_id, enrollment_month AS month, sum(CASE WHEN regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END) AS subsidized_enrolled
    FROM enrollment GROUP BY 1, 2
)
SELECT c.facility_id, c.month AS claim_month, CAST(children_claimed AS BIGINT) AS children_claimed,
       CAST(subsidized_enrolled AS BIGINT) AS subsidized_enrolled,
       CAST(children_claimed - subsidized_enrolled AS BIGINT) AS excess_children
FROM c JOIN e ON c.facility_id = e.facility_id AND c.month = e.month
WHERE children_claimed > subsidized_enrolled
