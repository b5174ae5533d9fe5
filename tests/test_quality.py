"""Quality checks on small tables with injected faults."""

from helpers import fact, filing, raw_table
from quarterlens.operators import clean as C
from quarterlens.operators import quality as V


def _one(df, **where):
    rows = [r for r in df.collect() if all(getattr(r, k) == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return rows[0]


def test_null_profile_percentages(spark):
    sub = C.clean_filings(raw_table(spark, "sub", [filing("a", bas2="x"), filing("b"), filing("c")]))
    prof = V.null_profile({"sub": sub})
    assert _one(prof, column_name="address_line2").null_pct == 66.67
    assert _one(prof, column_name="address_line1").null_pct == 100.0
    assert _one(prof, column_name="filing_id").null_count == 0


def test_duplicate_rows_and_keys(spark):
    sub = C.clean_filings(raw_table(spark, "sub", [filing("a"), filing("a"), filing("b"), filing("c"), filing("c", fy=1)]))
    assert _one(V.duplicate_rows({"sub": sub})).duplicate_rows == 1
    # a twice and c twice: four rows share a key.
    assert _one(V.duplicate_keys({"sub": sub})).duplicate_key_rows == 4


def test_absent_key_column_fails_with_null(spark):
    df = spark.createDataFrame([("2023q1", "x")], "source_quarter string, financial_tag string")
    row = _one(V.duplicate_keys({"tag": df}))
    assert row.duplicate_key_rows is None and row.passed is False


def test_invalid_dates_and_numbers(spark):
    sub = raw_table(spark, "sub", [filing("a"), filing("b", period="2023-06-30")])
    num = raw_table(spark, "num", [fact("a", "Assets", "(1,234,000)"), fact("a", "Revenue", "1.5E+07")])
    renamed = {"sub": C.renamed_raw(sub, "sub"), "num": C.renamed_raw(num, "num")}
    d = V.invalid_dates(renamed)
    assert _one(d, column_name="report_period").invalid_count == 1
    assert _one(d, column_name="filing_date").invalid_count == 0
    n = V.invalid_numerics(renamed)
    assert _one(n, column_name="reported_value").invalid_count == 1


def test_categorical_and_cardinality(spark):
    sub = C.clean_filings(
        raw_table(spark, "sub", [filing("a", countryba="US"), filing("b", countryba="CA"), filing("c", countryba="US"),
                                 filing("d", countryba="US")])
    )
    cat = V.categorical_profile({"sub": sub})
    row = _one(cat, column_name="country")
    assert (row.distinct_values, row.null_count) == (2, 0)
    card = V.cardinality_profile({"sub": sub})
    assert _one(card, column_name="country").flagged is True
    assert _one(card, column_name="form_type").flagged is True


def test_cardinality_not_flagged_when_all_distinct(spark):
    sub = C.clean_filings(raw_table(spark, "sub", [filing(x, countryba=x) for x in "abcd"]))
    assert _one(V.cardinality_profile({"sub": sub}), column_name="country").flagged is False


def test_narrow_types(spark):
    pre = spark.createDataFrame(
        [("2023q1", 1, 1.1, 2026), ("2023q1", 100, 2.2, 2026), ("2023q1", 5, 3.3, 2026)],
        "source_quarter string, line_number bigint, report_number double, is_parenthetical bigint",
    )
    got = {r.column_name: r.narrow_type for r in V.narrow_numeric_types({"pre": pre}).collect()}
    assert got == {"line_number": "tinyint", "report_number": "float", "is_parenthetical": "smallint"}
    wide = spark.createDataFrame([("2023q1", 123456789.5)], "source_quarter string, reported_value double")
    assert V.narrow_numeric_types({"num": wide}).first().narrow_type == "double"


def test_integrity_statuses(spark):
    sub = C.clean_filings(raw_table(spark, "sub", [filing("a", quarter="q"), filing("a", quarter="q"),
                                                  filing("b", quarter="r"), filing("c", quarter="s")]))
    num = C.clean_facts(raw_table(spark, "num", [fact("a", "Assets", 1, quarter="q"), fact("b", "Assets", 1, quarter="r"),
                                                 fact("x", "Assets", 1, quarter="r"), fact("c", "Assets", 1, quarter="s")]))
    pre = C.clean_presentation(raw_table(spark, "pre", [
        {"adsh": "a", "report": 1, "line": 1, "stmt": "BS", "tag": "Assets", "source_quarter": "q"},
        {"adsh": "b", "report": 1, "line": 1, "stmt": "BS", "tag": "Assets", "source_quarter": "r"},
    ]))
    st = {r.source_quarter: r for r in V.quarter_integrity(sub, num, pre).collect()}
    assert st["q"].status == "FAIL" and st["q"].duplicate_ids == 1
    assert st["r"].status == "FAIL" and st["r"].orphan_num == 1
    assert st["s"].status == "SKIPPED" and st["s"].missing_tables == ["pre"] and st["s"].duplicate_ids is None
    clean = V.quarter_integrity(sub.filter("source_quarter = 'r'"), num.filter("filing_id = 'b'"), pre.filter(
        "filing_id = 'b'"))
    assert clean.first().status == "PASS"


def test_schema_check_lists_missing_and_unexpected(spark):
    sub = raw_table(spark, "sub", [filing("a")]).drop("countryinc").withColumn("extra", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(1))
    row = V.schema_check({"sub": sub}).first()
    assert row.missing == ["countryinc"] and "extra" in row.unexpected and row.passed is False
