-- duplicate_claim_rows: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT c.* FROM subsidy_claims c
JOIN (SELECT facility_id, claim_month FROM subsidy_claims
      WHERE facility_id IS NOT NULL AND claim_month IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1) d
  ON d.facility_id = c.facility_id AND d.claim_month = c.claim_month
ORDER BY c.facility_id, c.claim_month, c.claim_id
