-- audit_backtest: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
-- Every run sums the claims that it sees anew. Values are cut to 13 decimals, as in operator_verdicts.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS run
), o AS (
    SELECT operator_id, CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS cap
    FROM operators
), c AS (
    SELECT claim_id, facility_id, claim_month, _loaded_at,
           CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims
), b AS (
    SELECT run, operator_id, cap, claim_month, sum(children) AS children, sum(amount) AS amount
    FROM runs JOIN c ON _loaded_at <= run JOIN facilities USING (facility_id) JOIN o USING (operator_id)
    WHERE NOT EXISTS (FROM claim_deletions d WHERE d.claim_id = c.claim_id AND d.deleted_at <= run)
    GROUP BY ALL HAVING sum(children) > cap
), n AS (
    SELECT run, operator_id, count(*) AS months FROM b GROUP BY ALL
), f AS (
    SELECT operator_id, min(run) AS first_run, arg_min(months, run) AS months_then FROM n WHERE months >= 3 GROUP BY operator_id
), l AS (
    SELECT * FROM b WHERE run = (SELECT max(run) FROM runs)
)
SELECT operator_id, CAST(first_run AS DATE) AS first_run, months_then, count(l.run) AS months_now,
       CAST((coalesce(sum(CAST(amount * 100 AS HUGEINT) * (children - cap) * CAST(100000000000 AS HUGEINT) // nullif(children, 0))
                      FILTER (claim_month >= strftime(first_run, '%Y-%m')), 0) + 50000000100) // 100000000000 AS DECIMAL(38,2)) / 100 AS avoidable_value
FROM f LEFT JOIN l USING (operator_id)
GROUP BY operator_id, first_run, months_then ORDER BY avoidable_value DESC, operator_id
