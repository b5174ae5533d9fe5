"""The fused validation report agrees with the single-purpose checks it combines."""

import os

from helpers import data_root
from quarterlens.operators import quality as V
from quarterlens.plans import quality_jobs


def test_report_matches_individual_checks(spark):
    folder = os.path.join(data_root(), "odd")
    raw = quality_jobs.raw_tables(spark, folder)
    renamed = quality_jobs.renamed_tables(spark, folder)
    clean = quality_jobs.clean_tables(spark, folder)
    report = {
        (r.source_quarter, r.table_name, r.stage, r.check_name, r.column_name): (r.value, r.passed)
        for r in V.validation_report(raw).collect()
    }
    for stage, tables in (("raw", renamed), ("clean", clean)):
        for r in V.null_profile(tables).collect():
            assert report[(r.source_quarter, r.table_name, stage, "null_count", r.column_name)][0] == r.null_count
        for r in V.duplicate_rows(tables).collect():
            assert report[(r.source_quarter, r.table_name, stage, "duplicate_rows", None)] == (r.duplicate_rows, r.passed)
        for r in V.duplicate_keys(tables).collect():
            got = report[(r.source_quarter, r.table_name, stage, "duplicate_key_rows", None)]
            assert got == (r.duplicate_key_rows, r.passed)
        for r in V.invalid_dates(tables).collect():
            assert report[(r.source_quarter, r.table_name, stage, "invalid_dates", r.column_name)][0] == r.invalid_count
        for r in V.invalid_numerics(tables).collect():
            got = report[(r.source_quarter, r.table_name, stage, "invalid_numerics", r.column_name)][0]
            assert got == r.invalid_count
        for r in V.categorical_profile(tables).collect():
            got = report[(r.source_quarter, r.table_name, stage, "distinct_values", r.column_name)][0]
            assert got == r.distinct_values
    clean_dates = [v for k, v in report.items() if k[2] == "clean" and k[3] == "invalid_dates"]
    assert clean_dates and all(v[0] is not None for v in clean_dates)


def test_stored_clean_tables_give_the_same_report(spark):
    folder = os.path.join(data_root(), "odd")
    raw, clean = quality_jobs.raw_tables(spark, folder), quality_jobs.clean_tables(spark, folder)
    stored = V.validation_report({"sub": raw["sub"]}, clean)
    assert sorted(map(str, stored.collect())) == sorted(map(str, V.validation_report({"sub": raw["sub"]}).collect()))


def test_each_row_sends_its_digests_once(spark):
    rows = spark.createDataFrame([("q", "a", 1), ("q", "a", 1), ("q", "a", 2), ("q", "b", 1), ("q", None, 1)], "source_quarter string, filing_id string, n int")
    (found,) = V.table_summary({"sub": rows}).collect()
    assert (found.row_count, found.duplicate_rows, found.duplicate_key_rows) == (5, 1, 3)
    # Neither a copy per check nor a count of nearly unique rows stands before the shuffle.
    plan = V.duplicate_rows({"sub": rows})._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "RepartitionByExpression" in plan


def test_summary_matches_individual_checks(spark):
    folder = os.path.join(data_root(), "odd")
    clean = quality_jobs.clean_tables(spark, folder)
    summary = {(r.source_quarter, r.table_name): r for r in V.table_summary(clean).collect()}
    for r in V.duplicate_rows(clean).collect():
        assert summary[(r.source_quarter, r.table_name)].duplicate_rows == r.duplicate_rows
    for r in V.duplicate_keys(clean).collect():
        assert summary[(r.source_quarter, r.table_name)].duplicate_key_rows == r.duplicate_key_rows
    nulls = {}
    for r in V.null_profile(clean).collect():
        nulls[(r.source_quarter, r.table_name)] = nulls.get((r.source_quarter, r.table_name), 0) + r.null_count
    for k, v in nulls.items():
        assert summary[k].null_cells == v


def test_approx_cardinality_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    clean = quality_jobs.clean_tables(spark, folder)
    exact = {(r.source_quarter, r.table_name, r.column_name): r for r in V.cardinality_profile(clean).collect()}
    approx = V.approx_cardinality_profile(clean).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.source_quarter, r.table_name, r.column_name)]
        assert r.row_count == e.row_count
        assert abs(r.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values
