-- claims_per_child_rate: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH c AS (
    SELECT facility_id, claim_month,
           CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS children,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS amount
    FROM subsidy_claims
), u AS (
    SELECT operator_id, claim_month,
           CASE upper(regexp_replace(region, '^ +| +$', '', 'g')) WHEN 'RIVERSDE' THEN 'RIVERSIDE' WHEN 'LAKESHOR' THEN 'LAKESHORE'
             WHEN 'PRARIE' THEN 'PRAIRIE' WHEN 'HIGLAND' THEN 'HIGHLAND' WHEN 'CAPTIAL' THEN 'CAPITAL'
             ELSE upper(regexp_replace(region, '^ +| +$', '', 'g')) END AS region,
           CAST(sum(children) AS BIGINT) AS children_claimed, sum(amount) AS claimed_amount
    FROM c JOIN facilities USING (facility_id) JOIN operators USING (operator_id)
    WHERE children IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, CAST(abs(claimed_amount) * 100 AS HUGEINT) AS cents,
           CASE WHEN children_claimed > 0
                THEN sign(claimed_amount) * ((2 * cents + children_claimed) // (2 * children_claimed)) END AS rate_cents
    FROM u
), m AS (
    SELECT *, round(median(CAST(rate_cents AS DOUBLE)) OVER (PARTITION BY region, claim_month)) AS median_cents
    FROM r
)
SELECT operator_id, claim_month, region, children_claimed, claimed_amount,
       rate_cents / 100 AS rate_per_child, median_cents / 100 AS regional_median,
       rate_cents * 4 > median_cents * 5 AS is_implausible
FROM m
