-- standardize_regions: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT operator_id, region AS region_raw,
       CASE upper(regexp_replace(region, '^ +| +$', '', 'g')) WHEN 'RIVERSDE' THEN 'RIVERSIDE' WHEN 'LAKESHOR' THEN 'LAKESHORE'
         WHEN 'PRARIE' THEN 'PRAIRIE' WHEN 'HIGLAND' THEN 'HIGHLAND' WHEN 'CAPTIAL' THEN 'CAPITAL'
         ELSE upper(regexp_replace(region, '^ +| +$', '', 'g')) END AS region_clean
FROM operators
