-- statement_costs: reference result in DuckDB SQL over the compute logs, used to check the Spark job.
WITH s AS (
    SELECT warehouse_name, query_id, left(query_text, 60) AS query_preview, start_time AS began, start_time + to_milliseconds(total_elapsed_time) AS ended
    FROM query_log
), p AS (
    SELECT m.warehouse_name, m.start_time, m.credits_used, s.query_id, s.query_preview,
           epoch_us(least(s.ended, m.end_time)) - epoch_us(greatest(s.began, m.start_time)) AS running
    FROM metering_log m JOIN s ON s.warehouse_name = m.warehouse_name AND s.began < m.end_time AND s.ended > m.start_time
    WHERE least(s.ended, m.end_time) > greatest(s.began, m.start_time)
), shares AS (
    SELECT *, credits_used * running / sum(running) OVER (PARTITION BY warehouse_name, start_time) AS share FROM p
), r AS (
    SELECT warehouse_name, query_id, query_preview, sum(running) / 1000000 AS running_seconds, sum(share) AS credits
    FROM shares GROUP BY ALL
    UNION ALL
    SELECT warehouse_name, NULL, NULL, 0, sum(credits_used)
    FROM metering_log m WHERE NOT EXISTS (FROM p WHERE p.warehouse_name = m.warehouse_name AND p.start_time = m.start_time)
    GROUP BY warehouse_name
)
SELECT *, credits * 4.0 AS cost FROM r ORDER BY cost DESC, warehouse_name, query_id
