"""Usage reports over compute logs: credits and cost, quota crossings, recent statements.

The logs are the warehouse metering log (credits per warehouse and hour) and
the statement log. Time parameters are explicit so reports repeat exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimscope.operators.history import timestamp_literal

# Monthly quota triggers: (percentage of quota, action when reached).
WAREHOUSE_TRIGGERS = ((50, "NOTIFY"), (75, "NOTIFY"), (90, "SUSPEND_IMMEDIATE"))
ACCOUNT_TRIGGERS = ((60, "NOTIFY"), (85, "NOTIFY"), (100, "SUSPEND"), (105, "SUSPEND_IMMEDIATE"))


def usage_cost(log: DataFrame, now: dt.datetime | str, days: int = 7,
               rate: float = 4.0) -> DataFrame:
    """Credits per warehouse over the ``days`` before ``now``, and their cost at ``rate``.

    Credits are added as decimals, so a sum that ends in an exact half is always rounded up.
    """
    end = timestamp_literal(now)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    window = log.where((F.col("start_time") >= start) & (F.col("start_time") < end))
    total = F.sum(F.col("credits_used").cast("decimal(28,9)")).cast("decimal(28,9)")
    return (window.groupBy("warehouse_name")
            .agg(F.round(total, 4).cast("double").alias("credits_used"),
                 F.round(total * F.lit(rate).cast("decimal(10,4)"), 2).cast("double").alias("approx_cost"))
            .orderBy(F.desc("credits_used"), "warehouse_name"))


def _crossings(hourly: DataFrame, keys: Sequence[str], quota: Column,
               triggers: Sequence[tuple[int, str]]) -> DataFrame:
    """First hour at which each group's running monthly total reaches each trigger.

    ``hourly`` has one row per group and hour (``start_time``, ``end_time``,
    ``credits``). The running total is a window per group and month, which is
    bounded by the hours in a month; each trigger is then a conditional minimum
    in one aggregate, so no join against the trigger list is needed.
    """
    w = (Window.partitionBy(*keys, "month").orderBy("start_time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = hourly.withColumn("running", F.sum("credits").over(w)).withColumn("quota", quota)
    firsts = [F.min(F.when(F.col("running") * 100 >= F.col("quota").cast("decimal(18,4)") * pct,
                           F.struct("start_time", "end_time"))).alias(f"t{pct}")
              for pct, _ in triggers]
    per_month = running.groupBy(*keys, "month").agg(*firsts)
    rows = F.inline(F.array(*[
        F.struct(F.lit(pct).alias("threshold_pct"), F.lit(action).alias("action"),
                 F.col(f"t{pct}.end_time").alias("crossed_at"))
        for pct, action in triggers]))
    return per_month.select(*keys, "month", rows).where(F.col("crossed_at").isNotNull())


def quota_crossings(log: DataFrame, warehouse_quota: float = 400,
                    warehouse_triggers: Sequence[tuple[int, str]] = WAREHOUSE_TRIGGERS,
                    account_triggers: Sequence[tuple[int, str]] = ACCOUNT_TRIGGERS) -> DataFrame:
    """When each warehouse, and the account, first reaches each share of its monthly quota.

    The account quota is the warehouse quota times the number of warehouses in
    the log; account usage adds up all warehouses' rows of the same hour.
    """
    month = F.date_format("start_time", "yyyy-MM")
    per_wh = (log.groupBy("warehouse_name", "start_time")
              .agg(F.sum(F.col("credits_used").cast("decimal(28,9)")).alias("credits"), F.max("end_time").alias("end_time"))
              .withColumn("month", month))
    wh = _crossings(per_wh, ["warehouse_name"], F.lit(float(warehouse_quota)), warehouse_triggers)
    per_hour = (log.groupBy("start_time")
                .agg(F.sum(F.col("credits_used").cast("decimal(28,9)")).alias("credits"), F.max("end_time").alias("end_time"))
                .withColumn("month", month))
    warehouses = log.agg(F.count_distinct("warehouse_name")).scalar()
    acct = _crossings(per_hour, [], F.lit(float(warehouse_quota)) * warehouses, account_triggers)
    return (wh.select(F.lit("warehouse").alias("scope"), F.col("warehouse_name").alias("name"),
                      "month", "threshold_pct", "action", "crossed_at")
            .unionByName(acct.select(F.lit("account").alias("scope"), F.lit("ACCOUNT").alias("name"),
                                     "month", "threshold_pct", "action", "crossed_at"))
            .withColumn("threshold_pct", F.col("threshold_pct").cast("int")))


def recent_activity(log: DataFrame, now: dt.datetime | str | None = None, hours: int = 2,
                    n: int = 30, preview: int = 60) -> DataFrame:
    """The latest ``n`` statements of the ``hours`` before ``now`` (default: latest start)."""
    end = log.agg(F.max("start_time")).scalar() if now is None else timestamp_literal(now)
    start = F.timestamp_add("HOUR", F.lit(-hours), end)
    return (log.where((F.col("start_time") > start) & (F.col("start_time") <= end))
            .orderBy(F.desc("start_time"), "query_id").limit(n)
            .select("query_id", F.left("query_text", F.lit(preview)).alias("query_preview"),
                    "warehouse_size", "execution_status",
                    (F.col("total_elapsed_time") / 1000.0).alias("seconds"),
                    "bytes_scanned", "rows_produced"))


def _micros(t: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    seconds = F.unix_date(F.to_date(t)) * F.lit(86400).cast("bigint") + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def statement_costs(metering: DataFrame, statements: DataFrame, rate: float = 4.0, preview: int = 60) -> DataFrame:
    """Each warehouse's metered credits, charged to the statements that ran meanwhile, and what burned idle.

    A metered span's credits are split by running time within it. Spans and statements are cut at full
    hours and joined on warehouse and hour, so that none is compared with all others of its warehouse.
    """
    hour = 3_600_000_000
    start, end = F.col("start"), F.col("end")

    def by_hour(rows: DataFrame, prefix: str) -> DataFrame:
        hours = F.explode(F.sequence(F.floor(start / hour), F.floor((end - 1) / hour)))
        return rows.where(start < end).withColumn("hour", hours).withColumnsRenamed({"start": f"{prefix}_start", "end": f"{prefix}_end"})

    spans = (metering.groupBy("warehouse_name", _micros(F.col("start_time")).alias("start"), _micros(F.col("end_time")).alias("end"))
             .agg(F.sum("credits_used").alias("credits")))
    began = _micros(F.col("start_time"))
    ran = statements.select("warehouse_name", "query_id", F.left("query_text", F.lit(preview)).alias("query_preview"),
                            began.alias("start"), (began + F.col("total_elapsed_time") * 1000).cast("bigint").alias("end"))
    from_, to = F.greatest("s_start", "m_start", F.col("hour") * hour), F.least("s_end", "m_end", (F.col("hour") + 1) * hour)
    pieces = (by_hour(ran, "s").join(by_hour(spans.drop("credits"), "m"), ["warehouse_name", "hour"])
              .withColumn("running", to - from_).where("running > 0")
              .select("warehouse_name", "query_id", "query_preview", F.col("m_start").alias("start"), F.col("m_end").alias("end"), "running"))
    span = ["warehouse_name", "start", "end"]
    metered = spans.join(pieces.groupBy(*span).agg(F.sum("running").alias("total")), span, "left")
    charged = (pieces.join(metered.where("total is not null"), span)
               .groupBy("warehouse_name", "query_id", "query_preview")
               .agg((F.sum("running") / 1_000_000).alias("running_seconds"),
                    F.sum(F.col("credits") * (F.col("running") / F.col("total"))).alias("credits")))
    idle = (metered.where("total is null").groupBy("warehouse_name").agg(F.sum("credits").alias("credits"))
            .select("warehouse_name", F.lit(None).cast("string").alias("query_id"), F.lit(None).cast("string").alias("query_preview"),
                    F.lit(0.0).alias("running_seconds"), "credits"))
    return (charged.unionByName(idle).withColumn("cost", F.col("credits") * float(rate))
            .orderBy(F.desc("cost"), "warehouse_name", "query_id"))
