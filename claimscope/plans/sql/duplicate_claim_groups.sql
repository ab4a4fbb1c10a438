-- duplicate_claim_groups: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT facility_id, claim_month, count(*) AS claim_count,
       string_agg(claim_id, ', ' ORDER BY claim_id) AS claim_ids
FROM subsidy_claims GROUP BY facility_id, claim_month HAVING count(*) > 1
