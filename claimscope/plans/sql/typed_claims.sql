-- typed_claims: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT claim_id, facility_id, claim_month, CASE WHEN regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS claimed_children,
       CAST(CASE WHEN regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g') AS DECIMAL(38,2)) END AS DECIMAL(12,2)) AS claim_amount, CAST((CASE WHEN regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submitted_date, '%Y-%m-%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(submitted_date, '%m/%d/%Y') WHEN regexp_full_match(submitted_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(submitted_date, '%Y/%m/%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(submitted_date, '%d-%m-%Y') END) AS DATE) AS submitted_date,
       claim_status, _source_file, _loaded_at
FROM subsidy_claims
WHERE NOT (claimed_children IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0*)?'), false))
  AND NOT (claim_amount IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false))
  AND NOT (submitted_date IS NOT NULL AND (CASE WHEN regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submitted_date, '%Y-%m-%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(submitted_date, '%m/%d/%Y') WHEN regexp_full_match(submitted_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(submitted_date, '%Y/%m/%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(submitted_date, '%d-%m-%Y') END) IS NULL)
  AND NOT (claim_month IS NOT NULL AND NOT regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])'))
