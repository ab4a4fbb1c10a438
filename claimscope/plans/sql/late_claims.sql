-- late_claims: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH r AS (
    SELECT claim_month,
           greatest((year(_loaded_at) * 12 + month(_loaded_at) - 1) - ((CAST(substr(claim_month, 1, 4) AS INTEGER) * 12 + CAST(substr(claim_month, 6, 2) AS INTEGER) - 1) + 1), 0)
               AS months_late
    FROM subsidy_claims WHERE regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND _loaded_at IS NOT NULL
)
SELECT claim_month, count(*) AS claims, count(*) FILTER (WHERE months_late > 0) AS late_claims,
       CAST(max(months_late) AS BIGINT) AS max_months_late,
       round(CAST(count(*) FILTER (WHERE months_late > 0) AS DOUBLE) / count(*), 4) AS late_share
FROM r GROUP BY claim_month ORDER BY claim_month
