"""Landed claims that arrived broken and never arrived whole, to ask their sources for corrected files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.validation import claim_rules, with_reasons
from claimscope.sources.tables import RAW_COLUMNS


def correction_requests(parsed: DataFrame, claims: DataFrame) -> DataFrame:
    """One request for each broken line text whose claim never arrived whole, at its first occurrence.

    ``parsed`` are the claims lines as split for loading. A line is broken if its field count is wrong or
    a field breaks a type rule. A whole line, or a whole row of ``claims``, with the same claim id
    settles it. Only ids of broken lines are kept of the many whole claims, so those needn't be shuffled.
    """
    fields = [F.try_element_at("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(RAW_COLUMNS["subsidy_claims"])]
    rules = claim_rules(required=True)
    lines = (with_reasons(parsed.select("file_path", "line_number", "line_text", "is_valid", *fields), rules)
             .withColumn("reasons", F.when(F.col("is_valid"), F.col("reasons")).otherwise(F.array(F.lit("WRONG_FIELD_COUNT")))))
    broken = (lines.where(F.size("reasons") > 0).groupBy("line_text")
              .agg(F.min(F.struct("file_path", "line_number")).alias("first"), F.first("claim_id").alias("claim_id"),
                   F.count("*").alias("copies"), F.first("reasons").alias("reasons")))
    whole = (lines.where(F.size("reasons") == 0).select("claim_id")
             .union(with_reasons(claims, rules).where(F.size("reasons") == 0).select("claim_id")))
    settled = whole.join(broken.select("claim_id"), "claim_id", "left_semi").distinct()
    return (broken.join(settled, "claim_id", "left_anti")
            .select("first.file_path", "first.line_number", "claim_id", "copies", "reasons", "line_text"))
