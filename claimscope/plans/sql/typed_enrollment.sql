-- typed_enrollment: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT enrollment_id, facility_id, enrollment_month, age_band,
       CASE WHEN regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS enrolled_count, CASE WHEN regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS subsidized_count,
       CAST((CASE WHEN regexp_full_match(record_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(record_created, '%Y-%m-%d') WHEN regexp_full_match(record_created, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(record_created, '%m/%d/%Y') WHEN regexp_full_match(record_created, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(record_created, '%Y/%m/%d') WHEN regexp_full_match(record_created, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(record_created, '%d-%m-%Y') END) AS DATE) AS record_created, _source_file, _loaded_at
FROM enrollment
WHERE NOT (enrolled_count IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0*)?'), false))
  AND NOT (subsidized_count IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0*)?'), false))
  AND NOT (record_created IS NOT NULL AND (CASE WHEN regexp_full_match(record_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(record_created, '%Y-%m-%d') WHEN regexp_full_match(record_created, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(record_created, '%m/%d/%Y') WHEN regexp_full_match(record_created, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(record_created, '%Y/%m/%d') WHEN regexp_full_match(record_created, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(record_created, '%d-%m-%Y') END) IS NULL)
  AND NOT (enrollment_month IS NOT NULL AND NOT regexp_full_match(enrollment_month, '[0-9]{4}-(0[1-9]|1[0-2])'))
