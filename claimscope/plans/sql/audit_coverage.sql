-- audit_coverage: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH c AS (
    SELECT facility_id, coalesce(regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false) AS counted,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims
), j AS (
    SELECT c.amount, o.operator_id,
           CASE WHEN f.facility_id IS NULL THEN 1 WHEN o.operator_id IS NULL THEN 2
                WHEN NOT coalesce(regexp_full_match(regexp_replace(o.licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false) THEN 3
                WHEN NOT c.counted THEN 4 ELSE 5 END AS place
    FROM c LEFT JOIN facilities f USING (facility_id) LEFT JOIN operators o ON o.operator_id = f.operator_id
), g AS (
    SELECT place, count(*) AS claims, count(DISTINCT operator_id) AS operators, sum(amount) AS amount, count(*) - count(amount) AS unreadable
    FROM j GROUP BY place
), a AS (
    SELECT place, coalesce(claims, 0) AS claims, coalesce(operators, 0) AS operators, coalesce(amount, 0) AS claimed_amount, coalesce(unreadable, 0) AS unreadable_amounts
    FROM range(1, 6) r(place) LEFT JOIN g USING (place)
)
SELECT ['NO_FACILITY', 'NO_OPERATOR', 'NO_CAPACITY', 'NO_COUNT', 'ASSESSED'][place] AS outcome, claims, operators, claimed_amount, unreadable_amounts,
       CAST((CAST(claimed_amount * 100 AS HUGEINT) * 20000 + CAST(sum(claimed_amount) OVER () * 100 AS HUGEINT))
            // nullif(CAST(sum(claimed_amount) OVER () * 200 AS HUGEINT), 0) AS DECIMAL(38,4)) / 10000 AS amount_share
FROM a ORDER BY place
