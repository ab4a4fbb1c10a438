-- recent_query_activity: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
WITH n AS (SELECT max(start_time) AS now FROM query_log)
SELECT query_id, left(query_text, 60) AS query_preview, warehouse_size, execution_status,
       total_elapsed_time / 1000.0 AS seconds, bytes_scanned, rows_produced
FROM query_log, n
WHERE start_time > n.now - INTERVAL 2 HOUR AND start_time <= n.now
ORDER BY start_time DESC, query_id LIMIT 30
