"""Type checks that turn raw text rows into typed rows, holding back the rows that fail.

Each rule is a boolean expression tested only on non-NULL values: a NULL passes
(missing is not mistyped) and a wrong but well-typed value such as ``-1`` passes
(it is a rule breach, reported by profiling, not a type error). Failing rows keep
every broken rule, in a fixed order, so a quarantine explains itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import (
    is_decimal_text,
    is_month_key,
    is_whole_number_text,
    parse_mixed_date,
    read_money,
    read_whole_number,
)


def _broken(value: Column, is_ok: Column) -> Column:
    return value.isNotNull() & ~F.coalesce(is_ok, F.lit(False))


def _too_large(is_ok: Column, value: Column) -> Column:
    """Text that is a number by its shape but doesn't fit the type it is read into."""
    return F.coalesce(is_ok, F.lit(False)) & value.isNull()


def claim_rules(required: bool = False, stored: bool = False) -> list[tuple[str, Column]]:
    """Rule code and failure condition for each claim column, in reporting order.

    ``required`` adds the values that must be there, ``stored`` the numbers that the typed table can't hold.
    """
    children, amount = F.col("claimed_children"), F.col("claim_amount")
    submitted, month = F.col("submitted_date"), F.col("claim_month")
    rules = [
        ("BAD_CHILDREN", _broken(children, is_whole_number_text(children))),
        ("BAD_AMOUNT", _broken(amount, is_decimal_text(F.translate(amount, "$,", "")))),
        ("BAD_DATE", _broken(submitted, parse_mixed_date(submitted).isNotNull())),
        ("BAD_MONTH", _broken(month, is_month_key(month))),
    ]
    if required:
        rules.append(("MISSING_CHILDREN", children.isNull()))
    if stored:
        rules += [("CHILDREN_TOO_LARGE", _too_large(is_whole_number_text(children), read_whole_number(children))),
                  ("AMOUNT_TOO_LARGE", _too_large(is_decimal_text(F.translate(amount, "$,", "")), read_money(amount, 2, 12)))]
    return rules


def enrollment_rules() -> list[tuple[str, Column]]:
    """Rule code and failure condition for each enrollment column."""
    enrolled, subsidized = F.col("enrolled_count"), F.col("subsidized_count")
    created, month = F.col("record_created"), F.col("enrollment_month")
    return [
        ("BAD_ENROLLED", _broken(enrolled, is_whole_number_text(enrolled))),
        ("BAD_SUBSIDIZED", _broken(subsidized, is_whole_number_text(subsidized))),
        ("BAD_DATE", _broken(created, parse_mixed_date(created).isNotNull())),
        ("BAD_MONTH", _broken(month, is_month_key(month))),
        ("ENROLLED_TOO_LARGE", _too_large(is_whole_number_text(enrolled), read_whole_number(enrolled))),
        ("SUBSIDIZED_TOO_LARGE", _too_large(is_whole_number_text(subsidized), read_whole_number(subsidized))),
    ]


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``reasons``: the codes of the broken rules, in rule order (empty when none)."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return df.withColumn("reasons", F.filter(codes, lambda c: c.isNotNull()))


def failing_claims(claims: DataFrame, required: bool = True) -> DataFrame:
    """Claim rows that break a type rule, with every broken rule."""
    return (with_reasons(claims, claim_rules(required))
            .where(F.size("reasons") > 0)
            .select("claim_id", "_source_file", "_loaded_at", "reasons"))


def _checked(raw: DataFrame, rules: Sequence[tuple[str, Column]], typed: dict[str, Column]) -> DataFrame:
    """Every raw row once: its typed values where it passes, else the row as it came (``raw``).

    ``outcome`` is ``typed`` or ``failed``, and ``reasons`` lists the broken rules.
    """
    passes = F.size("reasons") == 0
    return with_reasons(raw, rules).select(
        F.when(passes, "typed").otherwise("failed").alias("outcome"),
        *(F.when(passes, value).alias(name) for name, value in typed.items()),
        F.when(~passes, F.struct(*raw.columns)).alias("raw"), "reasons")


def check_claims(claims: DataFrame) -> DataFrame:
    """Raw claims with their typed values, or with the reasons why they have none."""
    return _checked(claims, claim_rules(stored=True), {
        "claim_id": F.col("claim_id"), "facility_id": F.col("facility_id"), "claim_month": F.col("claim_month"),
        "claimed_children": read_whole_number("claimed_children"),
        "claim_amount": read_money("claim_amount", 2, 12),
        "submitted_date": parse_mixed_date("submitted_date"),
        "claim_status": F.col("claim_status"), "_source_file": F.col("_source_file"), "_loaded_at": F.col("_loaded_at")})


def check_enrollment(enrollment: DataFrame) -> DataFrame:
    """Raw enrollment with its typed values, or with the reasons why it has none."""
    return _checked(enrollment, enrollment_rules(), {
        "enrollment_id": F.col("enrollment_id"), "facility_id": F.col("facility_id"),
        "enrollment_month": F.col("enrollment_month"), "age_band": F.col("age_band"),
        "enrolled_count": read_whole_number("enrolled_count"), "subsidized_count": read_whole_number("subsidized_count"),
        "record_created": parse_mixed_date("record_created"),
        "_source_file": F.col("_source_file"), "_loaded_at": F.col("_loaded_at")})


def typed_rows(checked: DataFrame) -> DataFrame:
    """The rows that passed."""
    return checked.where("outcome = 'typed'").drop("outcome", "raw", "reasons")


def failed_rows(checked: DataFrame) -> DataFrame:
    """The rows that failed, as they came, with every broken rule."""
    return checked.where("outcome = 'failed'").select("raw.*", "reasons")
