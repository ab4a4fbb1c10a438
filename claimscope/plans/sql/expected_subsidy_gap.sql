-- expected_subsidy_gap: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH sums AS (
    SELECT facility_id, claim_month AS month,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS claimed,
           0 AS expected
    FROM subsidy_claims
    UNION ALL
    SELECT facility_id, enrollment_month, 0,
           CASE WHEN regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END
           * CASE lower(regexp_replace(age_band, '^ +| +$', '', 'g')) WHEN 'infant' THEN 1100 WHEN 'toddler' THEN 900
                  WHEN 'preschool' THEN 700 WHEN 'kindergarten' THEN 500 WHEN 'school-age' THEN 300 END
    FROM enrollment
)
SELECT operator_id, month, coalesce(sum(claimed), 0) AS claimed_amount,
       coalesce(sum(expected), 0) AS expected_amount, claimed_amount - expected_amount AS gap
FROM sums JOIN facilities USING (facility_id) JOIN operators USING (operator_id)
GROUP BY operator_id, month
ORDER BY gap DESC, operator_id, month
