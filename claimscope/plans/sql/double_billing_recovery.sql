-- double_billing_recovery: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH paid AS (
    SELECT facility_id, claim_month, claim_id, coalesce(max(
               CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                    THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END), 0) AS amount
    FROM subsidy_claims
    WHERE claim_status = 'Approved' AND facility_id IS NOT NULL AND claim_month IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id, claim_month, any_value(operator_id) AS operator_id, count(*) AS paid_claims, sum(amount) AS paid_amount,
       sum(amount) - max(amount) AS recoverable_amount, list(claim_id ORDER BY claim_id) AS claim_ids
FROM paid LEFT JOIN facilities USING (facility_id)
GROUP BY facility_id, claim_month HAVING count(*) > 1
ORDER BY recoverable_amount DESC, facility_id, claim_month
