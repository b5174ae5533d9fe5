"""Stored tables: what a commit makes live, and what a failed or repeated run leaves."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from helpers import fact, filing, raw_table
from quarterlens.operators import distress as L
from quarterlens.plans import company_jobs, market_jobs, model_jobs, panel_jobs, quality_jobs, release
from quarterlens.plans.store import Store, store_of
from quarterlens.sources.files import create_text, names_in


def test_one_commit_makes_all_changes_live(spark, tmp_path):
    store = Store(spark, f"file://{tmp_path}/store")
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "n int, kind string")
    first, parts = store.write("whole", rows), store.write_parts("parts", rows, "kind")
    assert store.live() == {} and store.read("whole") is None
    store.commit(first, parts)
    assert sorted(r.n for r in store.read("whole").collect()) == [1, 2, 3]
    assert sorted(r.n for r in store.read("parts", parts=["x", "none"]).collect()) == [1, 3]
    # A part is replaced alone, even by nothing; another key or no named parts replace the table.
    store.commit(store.write_parts("parts", rows.where("n = 9"), "kind", ["x"]))
    assert sorted(r.n for r in store.read("parts").collect()) == [2, 3]
    store.commit(store.write_parts("parts", rows.where("n = 1"), "kind", ["x"], key="other"))
    assert [r.n for r in store.read("parts").collect()] == [1] and store.read("parts", "") is None
    assert len(store.superseded()) == 2 and names_in(spark, f"{store.root}/absent") == []


def test_rows_are_dealt_to_their_parts_without_a_sort(spark, tmp_path, monkeypatch):
    key, used, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **kw: (used.append(int(spark.conf.get(key))), write(*args, **kw)))
    store = Store(spark, f"{tmp_path}/store")
    rows = spark.range(400, numPartitions=1).selectExpr("id", "cast(id % 40 as string) as part_of")
    for change in (store.write("whole", rows, partition_by=["part_of"]), store.write_parts("parts", rows, "part_of")):
        assert {(r.id, r.part_of) for r in store.open(change).collect()} == {(i, str(i % 40)) for i in range(400)}
    # Spark sorts a task's rows by part unless it may keep several files open.
    assert len(used) == 2 and min(used) > 12 and spark.conf.get(key) == before


def test_a_file_is_created_once(spark, tmp_path):
    assert create_text(spark, f"file://{tmp_path}/a/1.json", "one") and not create_text(spark, f"{tmp_path}/a/1.json", "two")
    assert (tmp_path / "a" / "1.json").read_text() == "one" and names_in(spark, f"{tmp_path}/a") == ["1.json"]


def test_simultaneous_commits_both_count(spark, tmp_path, monkeypatch):
    store, other = Store(spark, f"{tmp_path}/store"), Store(spark, f"{tmp_path}/store")
    newest, late = store._newest, []

    def overtaken():
        found = newest()
        if not late:
            late.append(other.commit({"b": {"key": "2"}}))
        return found

    monkeypatch.setattr(store, "_newest", overtaken)
    store.commit({"a": {"key": "1"}})
    assert other.live() == {"a": {"key": "1"}, "b": {"key": "2"}}


def release_folder(spark, path, companies=40):
    """Filings and facts made up for the test, with all three risk classes."""
    subs, nums = [], []
    for k in range(companies):
        for quarter, period in (("2023q1", "20221231"), ("2023q2", "20230331")):
            own = f"{k}-{quarter}"
            subs.append(filing(own, name=f"COMPANY {k}", quarter=quarter, period=period))
            figures = {
                "Assets": 1000, "Liabilities": 100 + 23 * k, "StockholdersEquity": 900 - 23 * k,
                "Revenues": 500 + k, "NetIncomeLoss": 90 - 5 * k, "OperatingIncomeLoss": 100 - 5 * k,
                "NetCashProvidedByUsedInOperatingActivities": 80 - 4 * k,
            }
            for tag, value in figures.items():
                flow = tag in ("Revenues", "NetIncomeLoss", "OperatingIncomeLoss") or tag.startswith("NetCash")
                nums.append(fact(own, tag, value, quarter=quarter, ddate=period, qtrs=1 if flow else 0))
    for name, rows in (("sub", subs), ("num", nums)):
        raw_table(spark, name, rows).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def test_a_release_is_published_as_a_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    folder = release_folder(spark, tmp_path / "in")
    counts = {r["output"]: r["rows"] for r in release.publish_quarter_release(spark, folder).collect()}
    queries = {
        "clean_filings": quality_jobs.clean_filings, "clean_facts": quality_jobs.clean_facts,
        "clean_taxonomy": quality_jobs.clean_taxonomy, "clean_presentation": quality_jobs.clean_presentation,
        "quarter_integrity": quality_jobs.quarter_integrity, "consolidate_kpi_panel": panel_jobs.consolidate_kpi_panel,
        "coverage_profile": panel_jobs.coverage_profile, "company_history": company_jobs.company_history,
        "score_latest_filings": model_jobs.score_latest_filings, "market_overview": market_jobs.market_overview,
    }
    assert counts == {name: query(spark, folder).count() for name, query in queries.items()}
    assert counts["consolidate_kpi_panel"] == 80 and counts["clean_taxonomy"] == 0

    before = store_of(spark, folder).live()
    release_folder(spark, tmp_path / "in", companies=50)
    with monkeypatch.context() as patched:
        patched.setattr(release.R, "market_overview", lambda *_: 1 / 0)  # the last output fails
        with pytest.raises(ZeroDivisionError):
            release.publish_quarter_release(spark, folder)
    assert store_of(spark, folder).live() == before
    again = {r["output"]: r["rows"] for r in release.publish_quarter_release(spark, folder).collect()}
    assert again["consolidate_kpi_panel"] == 100
    summary = panel_jobs.consolidation_summary(spark, folder).first()
    assert (summary.rows_before, summary.rows_removed, summary.companies) == (100, 0, 50)


def test_a_model_that_changes_when_stored_does_not_go_live(spark, tmp_path, monkeypatch):
    folder = release_folder(spark, tmp_path / "in")
    model_jobs.train_distress_model(spark, folder)
    store = store_of(spark, folder)
    live = store.live()
    assert store.read("distress_model_evaluation").where("row_name = 'accuracy'").count() == 1
    assert 0 < store.read("distress_model_reference").count() <= model_jobs.REFERENCE_ROWS
    other = L.fit_distress_model(model_jobs.split_rows(spark, folder).withColumn("risk_label", (L.F.col("risk_label") + 1) % 3))
    monkeypatch.setattr(L, "load_model", lambda *_: (other, L.FEATURES, L.CLASS_NAMES))
    with pytest.raises(RuntimeError):
        model_jobs.train_distress_model(spark, folder)
    assert json.dumps(store.live()) == json.dumps(live)


def test_compact_tables_keep_every_value(spark, tmp_path):
    # Made up for the test: years, a null, a repeated row, and amounts that single precision can't hold.
    subs = [filing("a", fy=2023), filing("b", fy=None, quarter="2023q1"), filing("b", fy=None, quarter="2023q1")]
    nums = [fact("a", "Revenues", "123456789.5"), fact("b", "Assets", -1, qtrs=0, quarter="2023q1"), fact("b", "Assets", None)]
    pres = [{"adsh": "a", "report": 200, "line": 1, "inpth": 0, "source_quarter": "2023q2"}]
    for name, rows in (("sub", subs), ("num", nums), ("pre", pres)):
        raw_table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.column_name: tuple(r)[2:] for r in quality_jobs.store_compact_tables(spark, str(tmp_path)).collect()}
    assert found == {
        "fiscal_year": ("smallint", 3, 2, 2023.0, 2023.0),
        "reported_value": ("double", 3, 1, -1.0, 123456789.5),
        "quarters": ("tinyint", 3, 0, 0.0, 1.0),
        "report_number": ("smallint", 1, 0, 200.0, 200.0),
        "line_number": ("tinyint", 1, 0, 1.0, 1.0),
        "is_parenthetical": ("tinyint", 1, 0, 0.0, 0.0),
    }
    stored, clean = store_of(spark, str(tmp_path)).read("compact/num"), quality_jobs.clean_facts(spark, str(tmp_path))
    assert sorted(map(str, stored.select(clean.columns).collect())) == sorted(map(str, clean.collect()))
