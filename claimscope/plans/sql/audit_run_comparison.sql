-- audit_run_comparison: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
-- Values are cut to 13 decimals; the 100 added to the half cent makes up for what sums lose by that.
WITH claims AS (
    SELECT row_number() OVER () AS row_id, claim_id, operator_id, claim_month, c._loaded_at,
           CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS cap,
           CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims c JOIN facilities USING (facility_id) JOIN operators USING (operator_id)
), earlier AS (
    SELECT * FROM claims WHERE _loaded_at <= TIMESTAMP '2025-12-01'
      AND NOT EXISTS (SELECT 1 FROM claim_deletions d
                      WHERE d.claim_id = claims.claim_id AND d.deleted_at <= TIMESTAMP '2025-12-01')
), later AS (
    SELECT * FROM claims WHERE _loaded_at <= TIMESTAMP '2026-01-01'
      AND NOT EXISTS (SELECT 1 FROM claim_deletions d
                      WHERE d.claim_id = claims.claim_id AND d.deleted_at <= TIMESTAMP '2026-01-01')
), earlier_audit AS (
    SELECT operator_id, count(*) AS months,
           CAST((coalesce(sum(CAST(amount * 100 AS HUGEINT) * (children - cap) * CAST(100000000000 AS HUGEINT) // nullif(children, 0)), 0) + 50000000100) // 100000000000 AS DECIMAL(38,2)) / 100 AS value
    FROM (SELECT operator_id, cap, claim_month, sum(children) AS children, sum(amount) AS amount
          FROM earlier GROUP BY ALL)
    WHERE children > cap GROUP BY operator_id
), later_audit AS (
    SELECT operator_id, count(*) AS months,
           CAST((coalesce(sum(CAST(amount * 100 AS HUGEINT) * (children - cap) * CAST(100000000000 AS HUGEINT) // nullif(children, 0)), 0) + 50000000100) // 100000000000 AS DECIMAL(38,2)) / 100 AS value
    FROM (SELECT operator_id, cap, claim_month, sum(children) AS children, sum(amount) AS amount
          FROM later GROUP BY ALL)
    WHERE children > cap GROUP BY operator_id
), added AS (
    SELECT operator_id, count(*) AS n FROM later
    WHERE row_id NOT IN (SELECT row_id FROM earlier) GROUP BY operator_id
), removed AS (
    SELECT operator_id, count(*) AS n FROM earlier
    WHERE row_id NOT IN (SELECT row_id FROM later) GROUP BY operator_id
)
SELECT operator_id, coalesce(e.months, 0) AS months_before, coalesce(l.months, 0) AS months_after,
       coalesce(e.value, 0) AS value_before, coalesce(l.value, 0) AS value_after,
       round(value_after - value_before, 2) AS value_change,
       coalesce(added.n, 0) AS claims_added, coalesce(removed.n, 0) AS claims_removed
FROM earlier_audit e FULL JOIN later_audit l USING (operator_id)
     LEFT JOIN added USING (operator_id) LEFT JOIN removed USING (operator_id)
ORDER BY abs(value_change) DESC, operator_id
