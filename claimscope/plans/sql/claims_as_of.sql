-- claims_as_of: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT c.* FROM subsidy_claims c
WHERE c._loaded_at <= TIMESTAMP '2025-12-01 00:30:00'
  AND NOT EXISTS (SELECT 1 FROM claim_deletions d
                  WHERE d.claim_id = c.claim_id AND d.deleted_at <= TIMESTAMP '2025-12-01 00:30:00')
