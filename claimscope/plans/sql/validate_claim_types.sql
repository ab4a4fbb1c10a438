-- validate_claim_types: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH r AS (
    SELECT claim_id, _source_file, _loaded_at, list_filter([
        CASE WHEN claimed_children IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(claimed_children, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0*)?'), false) THEN 'BAD_CHILDREN' END,
        CASE WHEN claim_amount IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(replace(replace(claim_amount, '$', ''), ',', ''), '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?'), false) THEN 'BAD_AMOUNT' END,
        CASE WHEN submitted_date IS NOT NULL AND (CASE WHEN regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submitted_date, '%Y-%m-%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(submitted_date, '%m/%d/%Y') WHEN regexp_full_match(submitted_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(submitted_date, '%Y/%m/%d') WHEN regexp_full_match(submitted_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(submitted_date, '%d-%m-%Y') END) IS NULL THEN 'BAD_DATE' END,
        CASE WHEN claim_month IS NOT NULL AND NOT regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'BAD_MONTH' END,
        CASE WHEN claimed_children IS NULL THEN 'MISSING_CHILDREN' END], lambda x: x IS NOT NULL) AS reasons
    FROM subsidy_claims
)
SELECT * FROM r WHERE len(reasons) > 0
