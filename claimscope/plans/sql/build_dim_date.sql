-- build_dim_date: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT DISTINCT CAST(replace(claim_month, '-', '') AS INTEGER) AS date_key, claim_month,
       CAST(substr(claim_month, 1, 4) AS INTEGER) AS year, CAST(substr(claim_month, 6, 2) AS INTEGER) AS month_num,
       strftime(CAST(claim_month || '-01' AS DATE), '%b') AS month_name,
       'Q' || CAST(CAST(ceil(CAST(substr(claim_month, 6, 2) AS INTEGER) / 3.0) AS INTEGER) AS VARCHAR) AS quarter
FROM subsidy_claims WHERE regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])')
