-- delete_claims_where: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT * FROM subsidy_claims
WHERE NOT coalesce(claim_status = 'Rejected' AND claim_month <= '2024-06', false)
