-- warehouse_usage_cost: reference result in DuckDB SQL over the raw tables, used to check the Spark job.
SELECT warehouse_name, round(sum(credits_used::DECIMAL(28,9)), 4)::DOUBLE AS credits_used,
       round(sum(credits_used::DECIMAL(28,9)) * 4, 2)::DOUBLE AS approx_cost
FROM metering_log
WHERE start_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
  AND start_time < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY warehouse_name ORDER BY credits_used DESC, warehouse_name
