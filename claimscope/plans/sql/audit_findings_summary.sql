-- audit_findings_summary: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH o AS (
    SELECT operator_id, regexp_replace(operator_name, '^ +| +$', '', 'g') AS operator_name, operator_type,
           upper(regexp_replace(region, '^ +| +$', '', 'g')) AS region, license_status, licensed_capacity AS cap_raw,
           CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS cap
    FROM operators
), c AS (
    SELECT facility_id, claim_month, CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims
), u AS (
    SELECT o.operator_id, o.operator_name, o.operator_type, o.region, o.license_status,
           o.cap_raw, o.cap, c.claim_month, sum(c.children) AS children_claimed,
           sum(c.amount) AS amount
    FROM c JOIN facilities f ON f.facility_id = c.facility_id
           JOIN o ON o.operator_id = f.operator_id
    GROUP BY ALL
), b AS (
    SELECT *, children_claimed - cap AS excess,
           CASE WHEN cap <> 0 THEN (children_claimed * 200 + cap) // (2 * cap) END AS ratio_cents
    FROM u
    WHERE cap_raw IS NOT NULL AND children_claimed > cap
)
SELECT 'CONFIRMED' AS severity, 'persistent_breach' AS topic, 'Operators over licensed capacity in at least three months' AS finding, CAST((SELECT count(*) FROM (SELECT operator_id FROM b GROUP BY operator_id HAVING count(*) >= 3)) AS BIGINT) AS num_operators, 'Recover the excess payments and schedule inspections' AS recommendation
UNION ALL SELECT 'QUESTION' AS severity, 'short_breach' AS topic, 'Operators over licensed capacity in one or two months' AS finding, CAST((SELECT count(*) FROM (SELECT operator_id FROM b GROUP BY operator_id HAVING count(*) < 3)) AS BIGINT) AS num_operators, 'Ask the operators to explain before acting' AS recommendation
UNION ALL SELECT 'BLOCKED' AS severity, 'no_capacity' AS topic, 'Operators with no readable licensed capacity, so they cannot be audited' AS finding, CAST((SELECT count(*) FROM operators WHERE CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(licensed_capacity, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END IS NULL) AS BIGINT) AS num_operators, 'Obtain the licensed capacity from the licensing office' AS recommendation
UNION ALL SELECT 'INTEGRITY' AS severity, 'orphan_facility' AS topic, 'Facilities that point at an operator that does not exist' AS finding, CAST((SELECT count(*) FROM facilities f WHERE NOT EXISTS (SELECT 1 FROM operators o WHERE o.operator_id = f.operator_id)) AS BIGINT) AS num_operators, 'Correct the operator reference of these facilities' AS recommendation
UNION ALL SELECT 'INTEGRITY' AS severity, 'duplicate_claim' AS topic, 'Facility-months claimed more than once' AS finding, CAST((SELECT count(*) FROM (SELECT 1 FROM subsidy_claims GROUP BY facility_id, claim_month HAVING count(*) > 1)) AS BIGINT) AS num_operators, 'Check for double billing before paying' AS recommendation
UNION ALL SELECT 'INTEGRITY' AS severity, 'orphan_enrollment' AS topic, 'Facility ids in enrollment that match no facility' AS finding, CAST((SELECT count(DISTINCT facility_id) FROM enrollment e WHERE facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = e.facility_id)) AS BIGINT) AS num_operators, 'Correct the facility reference in enrollment submissions' AS recommendation
UNION ALL SELECT 'UNDER-CLAIMING' AS severity, 'under_claiming' AS topic, 'Facilities with enrolled children that never submitted a claim' AS finding, CAST((SELECT count(*) FROM facilities f WHERE EXISTS (SELECT 1 FROM enrollment e WHERE e.facility_id = f.facility_id) AND NOT EXISTS (SELECT 1 FROM subsidy_claims c WHERE c.facility_id = f.facility_id)) AS BIGINT) AS num_operators, 'Contact the facilities about unclaimed subsidies' AS recommendation
ORDER BY severity, topic
