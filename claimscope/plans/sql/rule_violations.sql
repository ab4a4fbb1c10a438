-- rule_violations: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT 'negative enrolled_count' AS issue, count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(enrolled_count, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END < 0) AS row_count FROM enrollment
UNION ALL SELECT 'zero enrolled_count', count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(enrolled_count, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END = 0) FROM enrollment
UNION ALL SELECT 'subsidized > enrolled', count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(subsidized_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(subsidized_count, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END > CASE WHEN regexp_full_match(regexp_replace(enrolled_count, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_replace(enrolled_count, '^ +| +$', '', 'g') AS DECIMAL(38,12)) END) FROM enrollment
UNION ALL SELECT 'claim_amount not numeric', count(*) FILTER (WHERE claim_amount IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(claim_amount, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false)) FROM subsidy_claims
