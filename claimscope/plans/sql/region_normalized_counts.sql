-- region_normalized_counts: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT upper(regexp_replace(region, '^ +| +$', '', 'g')) AS region, count(*) AS operators FROM operators
GROUP BY 1 ORDER BY operators DESC, region ASC NULLS LAST
