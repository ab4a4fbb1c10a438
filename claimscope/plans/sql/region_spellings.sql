-- region_spellings: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT region, count(*) AS operators FROM operators GROUP BY region
ORDER BY operators DESC, region ASC NULLS LAST
