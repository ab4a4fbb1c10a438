-- operator_verdicts: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
-- Values are cut to 13 decimals; the 100 added to the half cent makes up for what sums lose by that.
WITH o AS (
    SELECT operator_id, regexp_replace(operator_name, '^ +| +$', '', 'g') AS operator_name,
           CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS cap
    FROM operators
), c AS (
    SELECT facility_id, claim_month,
           CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims
), u AS (
    SELECT operator_id, cap, claim_month, sum(children) AS children, sum(amount) AS amount
    FROM c JOIN facilities USING (facility_id) JOIN o USING (operator_id)
    GROUP BY ALL
), b AS (
    SELECT operator_id, count(*) AS months,
           CAST((coalesce(sum(CAST(amount * 100 AS HUGEINT) * (children - cap) * CAST(100000000000 AS HUGEINT) // nullif(children, 0)), 0) + 50000000100) // 100000000000 AS DECIMAL(38,2)) / 100 AS value
    FROM u WHERE children > cap GROUP BY operator_id
), i AS (
    SELECT operator_id, count(*) FILTER (lower(regexp_replace(finding_summary, '^ +| +$', '', 'g')) = 'capacity exceeded') AS findings
    FROM inspections GROUP BY operator_id
), v AS (
    SELECT operator_id, operator_name, coalesce(months, 0) AS months_in_breach,
           CASE WHEN cap IS NULL THEN 3 WHEN months >= 3 THEN 1 WHEN months > 0 THEN 2 ELSE 4 END AS rank,
           coalesce(value, 0) AS est_excess_claim_value, coalesce(findings, 0) AS capacity_findings
    FROM o LEFT JOIN b USING (operator_id) LEFT JOIN i USING (operator_id)
)
SELECT operator_id, operator_name, ['CONFIRMED', 'QUESTION', 'BLOCKED', 'NONE'][rank] AS severity,
       months_in_breach, est_excess_claim_value, capacity_findings,
       CASE WHEN capacity_findings >= 2 THEN 'strong' WHEN capacity_findings = 1 THEN 'good' ELSE 'none' END AS grade,
       ['Escalate: recover the excess payments and inspect', 'Ask the operator to explain; do not accuse',
        'Obtain the licensed capacity before judging', 'No action'][rank] AS recommendation
FROM v ORDER BY rank, est_excess_claim_value DESC, operator_id
