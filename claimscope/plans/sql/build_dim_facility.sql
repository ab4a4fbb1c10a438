-- build_dim_facility: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT row_number() OVER (ORDER BY facility_id) AS facility_key, facility_id, operator_id,
       regexp_replace(facility_name, '^ +| +$', '', 'g') AS facility_name,
       CASE WHEN city IS NULL THEN NULL ELSE
         array_to_string(list_transform(string_split(lower(regexp_replace(city, '^ +| +$', '', 'g')), ' '),
                         lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS city,
       CASE WHEN regexp_full_match(regexp_replace(room_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(round(CAST(regexp_extract(regexp_replace(room_count, '^ +| +$', '', 'g'), '^[+-]?[0-9]+(\.[0-9])?', 0) AS DECIMAL(38,1))) AS BIGINT) END AS room_count
FROM facilities
