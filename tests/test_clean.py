"""Cleaning: names, trimming, strict dates and numbers, typing, the schema gate."""

import datetime

import pytest

from helpers import fact, filing, raw_table
from quarterlens.functions.columns import strip_text
from quarterlens.operators import clean as C


def test_normalize_name_keeps_runs_of_spaces():
    assert C.normalize_name("  Column A ") == "column_a"
    assert C.normalize_name("Column  D") == "column__d"
    assert C.clean_name("ADSH", "sub") == "filing_id"
    assert C.clean_name("tag", "num") == "financial_tag"
    assert C.clean_name("source_quarter", "pre") == "source_quarter"


def test_strip_any_white_space_and_keep_null(spark):
    # Padded values, one with a tab and one with a non-breaking space.
    sub = raw_table(spark, "sub", [filing(" a1 ", name="\tACME  CORP "), filing("a2", name=None)])
    rows = {r.filing_id: r for r in C.clean_filings(sub).collect()}
    assert rows["a1"].company_name == "ACME  CORP"
    assert rows["a2"].company_name is None


def test_only_values_with_outer_white_space_are_trimmed(spark):
    texts = ["a", " a", "a\u3000", "\u00a0a b\x1f", "\u00e9a", "a\u00e9", "\x7fa\x7f", "", " \t", "~", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = frame.select("t", strip_text("t").alias("s"))
    assert [r.s for r in found.collect()] == [t if t is None else t.strip() for t in texts]
    # Trimming is the slow branch of a choice.
    assert "CASE WHEN" in found._jdf.queryExecution().optimizedPlan().toString()


def test_dates_need_eight_digits_of_a_real_day(spark):
    sub = raw_table(
        spark,
        "sub",
        [
            filing("a", period="20260415"),
            filing("b", period="invalid_date"),
            filing("c", period=None),
            filing("d", period="2026331"),
            filing("e", period="20230231"),
            filing("f", period="2023-06-30"),
        ],
    )
    got = {r.filing_id: r.report_period for r in C.clean_filings(sub).collect()}
    assert got == {"a": datetime.date(2026, 4, 15), "b": None, "c": None, "d": None, "e": None, "f": None}


def test_accepted_is_a_timestamp(spark):
    sub = raw_table(spark, "sub", [filing("a", accepted="2021-03-04 15:09:14.0"), filing("b", accepted="2021-02-30 1")])
    got = {r.filing_id: r.accepted for r in C.clean_filings(sub).collect()}
    assert got["a"] == datetime.datetime(2021, 3, 4, 15, 9, 14)
    assert got["b"] is None


def test_numbers_are_decimal_or_scientific(spark):
    # Deliberately malformed values, made up for the test.
    values = ["1.5E+07", "(1,234,000)", "nan", "1e999", "-0.0001", " 42 ", "Infinity", None]
    num = raw_table(spark, "num", [fact("a", f"T{i}", v) for i, v in enumerate(values)])
    got = {r.financial_tag: r.reported_value for r in C.clean_facts(num).collect()}
    assert got == {"T0": 15000000.0, "T1": None, "T2": None, "T3": None, "T4": -0.0001, "T5": 42.0, "T6": None,
                   "T7": None}


def test_one_row_per_raw_row_and_contract_columns(spark):
    rows = [fact("a", "Assets", 1), fact("a", "Assets", 1)]
    out = C.clean_facts(raw_table(spark, "num", rows))
    assert out.count() == 2
    assert out.columns[:4] == ["filing_id", "financial_tag", "taxonomy_version", "report_date"]
    assert dict(out.dtypes)["quarters"] == "bigint"


def test_missing_contract_column_fails(spark):
    df = spark.createDataFrame([("x",)], "something string")
    with pytest.raises(ValueError):
        C.clean_table(df, "sub")
