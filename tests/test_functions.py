"""Readers of dirty text and the CSV line splitter, on hand-made and generated values."""

from __future__ import annotations

import csv
import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimscope.functions import (
    clean_region,
    csv_fields,
    is_month_key,
    is_whole_number_text,
    month_start,
    normalize_region,
    parse_mixed_date,
    read_decimal,
    read_money,
    read_number,
    read_whole_number,
    title_words,
)


def evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_numbers_round_half_away_from_zero(spark):
    values = [" 12 ", "12.5", "-12.5", "12.49", "12.", "+7", "0.5", "-0.5", "12.4999999999999999999",
              "99999999999999999999999", "1e3", "1,200", "twelve", ".5", "\t12", "", None, "12.0"]
    want = [12, 13, -13, 12, 12, 7, 1, -1, 12, None, None, None, None, None, None, None, None, 12]
    assert evaluate(spark, read_whole_number, values) == want


def test_whole_number_text_allows_only_zero_fractions(spark):
    values = ["12", "12.0", " 12.00 ", "12.5", "twelve", "1,200", "-1", None]
    assert evaluate(spark, is_whole_number_text, values) == [True, True, True, False, False,
                                                             False, True, None]


def test_money_removes_dollar_signs_and_commas(spark):
    values = ["$1,234.565", "1,200", " 12.345 ", "see attached", "$", None, "-3.5"]
    want = [decimal.Decimal("1234.57"), decimal.Decimal("1200.00"), decimal.Decimal("12.35"),
            None, None, None, decimal.Decimal("-3.50")]
    assert evaluate(spark, read_money, values) == want


def test_plain_number_keeps_fraction(spark):
    assert evaluate(spark, read_number, ["12.0", "-0.25", "TBD"]) == [
        decimal.Decimal("12"), decimal.Decimal("-0.25"), None]


@settings(max_examples=40, deadline=None)
@given(st.decimals(min_value=-10**12, max_value=10**12, allow_nan=False, places=4))
def test_decimal_reading_matches_half_up_rounding(spark, value):
    text = f"{value:f}"
    want = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    whole = value.quantize(decimal.Decimal("1"), rounding=decimal.ROUND_HALF_UP)
    got = evaluate(spark, lambda c: F.struct(read_decimal(c), read_whole_number(c)), [text])[0]
    assert got[0] == want and got[1] == int(whole)


def test_dates_in_four_layouts_must_be_real(spark):
    values = ["2024-02-29", "02/29/2024", "2024/02/29", "29-02-2024", "2023-02-29", "2024-2-5",
              "13/01/2024", "unknown", " 2024-02-29", None]
    d = dt.date(2024, 2, 29)
    assert evaluate(spark, parse_mixed_date, values) == [d, d, d, d, None, None, None, None,
                                                         None, None]


def test_month_keys(spark):
    values = ["2025-07", "2025-13", "2025-00", "2025-7", "25-07", None]
    assert evaluate(spark, is_month_key, values) == [True, False, False, False, False, None]
    assert evaluate(spark, month_start, ["2025-07", "2025-13"]) == [dt.date(2025, 7, 1), None]


def test_regions_trim_only_plain_spaces_and_fix_known_typos(spark):
    nbsp = " Riverside"
    values = [" riverside ", "Riversde", "PRARIE", nbsp, "Captial ", None, "Lakeshor"]
    assert evaluate(spark, normalize_region, values) == [
        "RIVERSIDE", "RIVERSDE", "PRARIE", nbsp.upper(), "CAPTIAL", None, "LAKESHOR"]
    assert evaluate(spark, clean_region, values) == [
        "RIVERSIDE", "RIVERSIDE", "PRAIRIE", nbsp.upper(), "CAPITAL", None, "LAKESHORE"]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=" aeiRSDHLPCNXE -", max_size=12))
def test_cleaning_a_cleaned_region_changes_nothing(spark, region):
    once = evaluate(spark, clean_region, [region])[0]
    assert evaluate(spark, clean_region, [once])[0] == once


def test_city_words_are_capitalised(spark):
    assert evaluate(spark, title_words, ["  red-deer cITY ", "PRAIRIE", None]) == [
        "Red-deer City", "Prairie", None]


def test_csv_lines_split_like_a_csv_reader(spark):
    lines = ['a,b', '"x,y",z', 'a,', ',', '"Birch ""Annex""",3', 'NULL,null,N/A,\\N,,x',
             '"ab"c,d', ' a , b ']
    got = evaluate(spark, csv_fields, lines)
    assert got[0] == ["a", "b"]
    assert got[1] == ["x,y", "z"]
    assert got[2] == ["a", None]
    assert got[3] == [None, None]
    assert got[4] == ['Birch "Annex"', "3"]
    assert got[5] == [None, None, None, None, None, "x"]
    assert got[6] == ['"ab"c', "d"]
    assert got[7] == [" a ", " b "]


field = st.one_of(
    st.text(alphabet=st.characters(blacklist_characters=',"\r\n', blacklist_categories=("Cs",)),
            max_size=6),
    st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)),
            max_size=6).map(lambda t: '"' + t.replace('"', '""') + '"'),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(field, min_size=1, max_size=9))
def test_generated_csv_lines_agree_with_python_csv(spark, fields):
    line = ",".join(fields)
    want = next(csv.reader([line])) if line else [""]
    got = evaluate(spark, lambda c: csv_fields(c, null_tokens=False), [line])[0]
    assert got == want
