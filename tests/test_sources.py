"""Sources and sinks: write, then read back, in fresh temporary folders."""

import os
import tempfile

from helpers import fact, filing, raw_table
from quarterlens.operators import clean as C
from quarterlens.plans import panel_jobs
from quarterlens.sources import delimited, sinks, tables


def test_tsv_release_reads_as_text_with_quarter_from_folder(spark):
    root = tempfile.mkdtemp(prefix="tsv-")
    qdir = os.path.join(root, "2023Q1")
    os.makedirs(qdir)
    with open(os.path.join(qdir, "num.txt"), "w") as fh:
        fh.write("adsh\ttag\tversion\tddate\tqtrs\tuom\tsegments\tcoreg\tvalue\tfootnote\n")
        fh.write("a\tRevenues\tus-gaap/2022\t20230331\t1\tUSD\t\t\t1.5E+07\t\n")
        fh.write("a\tNA\tus-gaap/2022\t20230331\t0\tUSD\t\t\tNA\t\n")
    df = delimited.read_text_tables(spark, [os.path.join(qdir, "num.txt")])
    assert dict(df.dtypes)["qtrs"] == "string"
    rows = {r.financial_tag: r for r in C.clean_facts(df).collect()}
    assert rows["Revenues"].reported_value == 15000000.0 and rows["Revenues"].source_quarter == "2023q1"
    # Only empty fields are NULL: the text NA stays a value (and is not a number).
    assert rows["NA"].reported_value is None and rows["NA"].segment is None


def test_optional_tables_may_be_absent(spark):
    root = tempfile.mkdtemp(prefix="release-")
    raw_table(spark, "sub", [filing("a")]).write.parquet(os.path.join(root, "sub.parquet"))
    raw_table(spark, "num", [fact("a", "Revenues", 5)]).write.parquet(os.path.join(root, "num.parquet"))
    t = tables.read_clean_tables(spark, root)
    assert t.presentation.count() == 0 and t.taxonomy.count() == 0
    from quarterlens.operators.consolidate import consolidate

    assert consolidate(t.filings, t.facts, t.presentation, t.taxonomy).first().revenue == 5


def test_union_of_quarter_folders(spark):
    parts = []
    for q in ("2023q1", "2023q2"):
        sub = C.clean_filings(raw_table(spark, "sub", [filing("a" + q, quarter=q)]))
        num = C.clean_facts(raw_table(spark, "num", [fact("a" + q, "Revenues", 1, quarter=q)]))
        empty_pre = C.clean_presentation(raw_table(spark, "pre", []))
        empty_tag = C.clean_taxonomy(raw_table(spark, "tag", []))
        parts.append(tables.ReleaseTables(sub, num, empty_tag, empty_pre))
    u = tables.union_releases(parts)
    assert u.filings.count() == 2 and u.facts.select("source_quarter").distinct().count() == 2


def test_coverage_csv_round_trip(spark):
    from helpers import panel_row
    from quarterlens.operators.coverage import coverage_profile
    from quarterlens.rules.concepts import KPIS

    rows = [{**{k: 1.0 for k in KPIS}, "company_name": "A", "report_period": "2023-03-31", "capex": None},
            {**{k: None for k in KPIS}, "company_name": "B", "report_period": "2023-03-31"}]
    cov = coverage_profile(panel_row(spark, rows))
    path = os.path.join(tempfile.mkdtemp(prefix="cov-"), "coverage")
    sinks.write_coverage_csv(cov, path)
    back = {r.company_name: r for r in sinks.read_coverage_csv(spark, path).collect()}
    assert back["A"].always_missing == ["capex"] and back["A"].partially_missing == []
    assert len(back["B"].always_missing) == 18


def test_history_export_folders(spark):
    hist = spark.createDataFrame(
        [("ACME CORP", "2023-03-31", 1.0), ("ACME CORP", "2022-12-31", 2.0), ("Acme corp", "2023-03-31", 3.0)],
        "company_name string, period string, revenue double",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "history")
    counts = {r.company_name: (r.company_slug, r.rows) for r in sinks.export_history_csv(hist, out).collect()}
    assert counts == {"ACME CORP": ("acme_corp", 2), "Acme corp": ("acme_corp", 1)}
    assert os.listdir(out).count("company_slug=acme_corp") == 1
    back = spark.read.option("header", "true").csv(os.path.join(out, "company_slug=acme_corp"))
    assert back.count() == 3


def test_many_company_folders_are_shared_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "EXPORT_ROWS_PER_TASK", 5)
    hist = spark.createDataFrame([(f"COMPANY {i}", "2023-03-31") for i in range(40)], "company_name string, period string")
    sinks.export_history_csv(hist, str(tmp_path / "history"))
    files = list((tmp_path / "history").glob("company_slug=*/part-*"))
    assert len(files) == 40
    assert len({f.name.split("-")[1] for f in files}) > 4


def test_files_with_different_headers_are_unioned_by_name(spark):
    root = tempfile.mkdtemp(prefix="tsv-many-")
    paths = []
    for q, header, row in [
        ("2023q1", "adsh\ttag\tvalue", "a\tRevenues\t5"),
        ("2023q2", "tag\tadsh\tvalue\tcoreg", "Assets\tb\t7\t"),
    ]:
        os.makedirs(os.path.join(root, q))
        p = os.path.join(root, q, "num.txt")
        with open(p, "w") as fh:
            fh.write(header + "\n" + row + "\n")
        paths.append(p)
    df = delimited.read_text_tables(spark, paths)
    rows = {r.adsh: r for r in df.collect()}
    assert rows["a"].tag == "Revenues" and rows["a"].coreg is None and rows["a"].source_quarter == "2023q1"
    assert rows["b"].tag == "Assets" and rows["b"].value == "7" and rows["b"].source_quarter == "2023q2"


def test_a_tree_of_text_quarters_gives_the_same_panel(spark, tmp_path):
    # Filings and facts made up for the test; each quarter writes its columns in another order and case.
    rows = {
        "sub": [filing(f"{q}-{k}", name=f"COMPANY {k}", quarter=q) for q in ("2023q1", "2023q2") for k in range(3)],
        "num": [fact(f"{q}-{k}", "Revenues", 5 + k, quarter=q) for q in ("2023q1", "2023q2") for k in range(3)],
    }
    for table, given in rows.items():
        raw = raw_table(spark, table, given)
        raw.write.parquet(f"{tmp_path}/parquet/{table}.parquet")
        for turn, quarter in enumerate(("2023q1", "2023Q2")):
            (tmp_path / "text" / quarter).mkdir(parents=True, exist_ok=True)
            own = raw.where(f"source_quarter = '{quarter.lower()}'").drop("source_quarter")
            columns = own.columns[:: -1 if turn else 1]
            lines = [["" if r[c] is None else str(r[c]) for c in columns] for r in own.collect()]
            head = [f" {c.upper()} " if turn else c for c in columns]
            text = "\n".join("\t".join(line) for line in [head, *lines]) + "\n\n"
            (tmp_path / "text" / quarter / f"{table}.txt").write_text(text.replace("\n", "\r\n" if turn else "\n"))
    panels = [panel_jobs.consolidate_kpi_panel(spark, f"file://{tmp_path}/{kind}").collect() for kind in ("parquet", "text")]
    assert len(panels[0]) == 3 and sorted(map(str, panels[0])) == sorted(map(str, panels[1]))


def test_missing_values_report_from_csv(spark, tmp_path):
    from helpers import panel_row
    from quarterlens.operators import coverage as M
    from quarterlens.rules.concepts import KPIS
    from quarterlens.sources.sinks import read_coverage_csv, write_coverage_csv

    # Names made up for the test, with everything that CSV treats specially.
    names = ['A, "B" \\ C\\', "LINE\nBREAK\r\nTWICE", "", '"', " padded ", "#hash"]
    days = ("2022-12-31", "2023-03-31", "2023-06-30")
    rows = [
        {"company_name": n, "report_period": d, "revenue": 1.0, "capex": 2.0 if d == days[0] else None}
        for n in names
        for d in days
    ]
    path = str(tmp_path / "coverage")
    coverage = M.coverage_profile(panel_row(spark, rows))
    write_coverage_csv(coverage, path)
    back = read_coverage_csv(spark, path)
    assert sorted(map(str, back.collect())) == sorted(map(str, coverage.collect()))
    report = M.missing_values_report(back).collect()
    assert sorted(r["company_name"] for r in report) == sorted(names)
    for r in report:
        assert r["partially_missing"] == ["capex: missing in 2/3 filings (66.67%)"]
        assert r["complete"] == ["revenue"]
        assert r["always_missing"] == [k for k in KPIS if k not in ("revenue", "capex")]


def test_history_folders_read_back_as_written(spark, tmp_path):
    # Names made up for the test, with everything that CSV and folder names treat specially.
    names = ['A, "B" \\ C\\', "LINE\nBREAK", "007", "X/Y=Z", "TWO  SPACES", "two__spaces"]
    schema = "company_name string, period string, revenue double"
    history = spark.createDataFrame([(n, p, None) for n in names for p in ("2022-12-31", "2023-03-31")], schema)
    out = str(tmp_path / "history")
    sinks.export_history_csv(history, out)
    found = {r["folder"]: tuple(r)[1:] for r in sinks.history_folders(spark, out, history.schema).collect()}
    expected = {"company_slug=" + n.lower().replace(" ", "_"): ([n], 2, "2022-12-31", "2023-03-31") for n in names}
    expected["company_slug=two__spaces"] = (["TWO  SPACES", "two__spaces"], 4, "2022-12-31", "2023-03-31")
    assert found == expected
