-- quota_crossings: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH wh AS (
    SELECT warehouse_name, start_time, strftime(start_time, '%Y-%m') AS month,
           sum(credits_used) AS credits, max(end_time) AS end_time
    FROM metering_log GROUP BY warehouse_name, start_time
), wr AS (
    SELECT *, sum(credits) OVER (PARTITION BY warehouse_name, month ORDER BY start_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM wh
), wt(pct, action) AS (VALUES (50, 'NOTIFY'), (75, 'NOTIFY'), (90, 'SUSPEND_IMMEDIATE')),
ac AS (
    SELECT start_time, strftime(start_time, '%Y-%m') AS month, sum(credits_used) AS credits,
           max(end_time) AS end_time
    FROM metering_log GROUP BY start_time
), ar AS (
    SELECT *, sum(credits) OVER (PARTITION BY month ORDER BY start_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM ac
), acct_t(pct, action) AS (VALUES (60, 'NOTIFY'), (85, 'NOTIFY'), (100, 'SUSPEND'), (105, 'SUSPEND_IMMEDIATE')),
nwh AS (SELECT count(DISTINCT warehouse_name) AS n FROM metering_log)
SELECT 'warehouse' AS scope, warehouse_name AS name, month, CAST(pct AS INTEGER) AS threshold_pct, action,
       arg_min(end_time, start_time) AS crossed_at
FROM wr JOIN wt ON wr.running >= 400.0 * wt.pct / 100.0
GROUP BY warehouse_name, month, pct, action
UNION ALL
SELECT 'account', 'ACCOUNT', month, CAST(pct AS INTEGER), action, arg_min(end_time, start_time)
FROM ar, nwh JOIN acct_t ON ar.running >= 400.0 * nwh.n * acct_t.pct / 100.0
GROUP BY month, pct, action
