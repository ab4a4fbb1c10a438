-- breach_histogram: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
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
), per_op AS (
    SELECT operator_id, count(*) AS months_in_breach FROM b GROUP BY operator_id
)
SELECT months_in_breach, count(*) AS num_operators, repeat('█', CAST(count(*) AS BIGINT)) AS histogram
FROM per_op GROUP BY months_in_breach ORDER BY months_in_breach
