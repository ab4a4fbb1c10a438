-- claim_status_mix: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH j AS (
    SELECT f.operator_id, c.claim_status FROM subsidy_claims c JOIN facilities f ON f.facility_id = c.facility_id
)
SELECT operator_id, count(*) AS claims,
       count(*) FILTER (WHERE claim_status = 'Approved') AS approved,
       count(*) FILTER (WHERE claim_status = 'Pending') AS pending,
       count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected,
       count(*) - count(*) FILTER (WHERE claim_status IN ('Approved', 'Pending', 'Rejected')) AS other,
       round(CAST(count(*) FILTER (WHERE claim_status = 'Rejected') AS DOUBLE) / count(*), 4) AS rejected_share
FROM j GROUP BY operator_id ORDER BY rejected_share DESC, operator_id
