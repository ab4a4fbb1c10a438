-- build_dim_operator: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT row_number() OVER (ORDER BY operator_id) AS operator_key, operator_id,
       regexp_replace(operator_name, '^ +| +$', '', 'g') AS operator_name, operator_type,
       CASE upper(regexp_replace(region, '^ +| +$', '', 'g')) WHEN 'RIVERSDE' THEN 'RIVERSIDE' WHEN 'LAKESHOR' THEN 'LAKESHORE'
         WHEN 'PRARIE' THEN 'PRAIRIE' WHEN 'HIGLAND' THEN 'HIGHLAND' WHEN 'CAPTIAL' THEN 'CAPITAL'
         ELSE upper(regexp_replace(region, '^ +| +$', '', 'g')) END AS region,
       license_number, license_status, CASE WHEN regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS licensed_capacity,
       DATE '2024-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM operators
