-- unparseable_values: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT 'operators' AS table_name, 'licensed_capacity' AS column_name, count(licensed_capacity) AS non_null, count(*) FILTER (WHERE licensed_capacity IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(licensed_capacity, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM operators
UNION ALL SELECT 'operators' AS table_name, 'license_start_date' AS column_name, count(license_start_date) AS non_null, count(*) FILTER (WHERE license_start_date IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(license_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(license_start_date, '%Y-%m-%d') WHEN regexp_full_match(license_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(license_start_date, '%m/%d/%Y') WHEN regexp_full_match(license_start_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(license_start_date, '%Y/%m/%d') WHEN regexp_full_match(license_start_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(license_start_date, '%d-%m-%Y') END) IS NOT NULL, false)) AS unparseable FROM operators
UNION ALL SELECT 'facilities' AS table_name, 'room_count' AS column_name, count(room_count) AS non_null, count(*) FILTER (WHERE room_count IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(room_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM facilities
UNION ALL SELECT 'facilities' AS table_name, 'opened_date' AS column_name, count(opened_date) AS non_null, count(*) FILTER (WHERE opened_date IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(opened_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(opened_date, '%Y-%m-%d') WHEN regexp_full_match(opened_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(opened_date, '%m/%d/%Y') WHEN regexp_full_match(opened_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(opened_date, '%Y/%m/%d') WHEN regexp_full_match(opened_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(opened_date, '%d-%m-%Y') END) IS NOT NULL, false)) AS unparseable FROM facilities
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claimed_children' AS column_name, count(claimed_children) AS non_null, count(*) FILTER (WHERE claimed_children IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'claim_amount' AS column_name, count(claim_amount) AS non_null, count(*) FILTER (WHERE claim_amount IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM subsidy_claims
UNION ALL SELECT 'subsidy_claims' AS table_name, 'submitted_date' AS column_name, count(submitted_date) AS non_null, count(*) FILTER (WHERE submitted_date IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submitted_date, '%Y-%m-%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(submitted_date, '%m/%d/%Y') WHEN regexp_full_match(submitted_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(submitted_date, '%Y/%m/%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(submitted_date, '%d-%m-%Y') END) IS NOT NULL, false)) AS unparseable FROM subsidy_claims
UNION ALL SELECT 'enrollment' AS table_name, 'enrolled_count' AS column_name, count(enrolled_count) AS non_null, count(*) FILTER (WHERE enrolled_count IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'subsidized_count' AS column_name, count(subsidized_count) AS non_null, count(*) FILTER (WHERE subsidized_count IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) AS unparseable FROM enrollment
UNION ALL SELECT 'enrollment' AS table_name, 'record_created' AS column_name, count(record_created) AS non_null, count(*) FILTER (WHERE record_created IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(record_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(record_created, '%Y-%m-%d') WHEN regexp_full_match(record_created, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(record_created, '%m/%d/%Y') WHEN regexp_full_match(record_created, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(record_created, '%Y/%m/%d') WHEN regexp_full_match(record_created, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(record_created, '%d-%m-%Y') END) IS NOT NULL, false)) AS unparseable FROM enrollment
