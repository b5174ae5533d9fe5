"""Market rankings on a hand-made panel."""

import pytest

from helpers import panel_row
from quarterlens.operators import market as R
from quarterlens.rules.concepts import KPIS


def _row(name, period, **kw):
    base = {k: 1.0 for k in KPIS}
    base.update(company_name=name, report_period=period, **kw)
    return base


def _metrics(spark, rows):
    return R.market_metrics(panel_row(spark, rows))


def test_calendar_defaults(spark):
    m = _metrics(spark, [_row("A", d) for d in ("2022-03-31", "2022-06-30", "2022-09-30", "2022-12-31", "2023-03-31")])
    cal = {r.quarter_label: r for r in R.quarter_calendar(m).collect()}
    assert cal["2023Q1"].is_current and cal["2023Q1"].position == 1
    assert cal["2022Q4"].is_prior
    assert [q for q, r in sorted(cal.items()) if r.in_trailing] == ["2022Q2", "2022Q3", "2022Q4", "2023Q1"]
    early = {r.quarter_label: r for r in R.quarter_calendar(m, current="2022Q1").collect()}
    assert early["2022Q4"].is_prior  # nothing before the oldest: the second-newest label
    single = R.quarter_calendar(_metrics(spark, [_row("A", "2023-03-31")])).first()
    assert single.is_current and single.is_prior


def test_revenue_delta_rules(spark):
    rows = [
        _row("EXACT", "2022-12-31", revenue=1000.0), _row("EXACT", "2023-03-31", revenue=5000.0),
        _row("BIG", "2022-12-31", revenue=2000.0), _row("BIG", "2023-03-31", revenue=100000.0),
        _row("NEG", "2022-12-31", revenue=-2000.0), _row("NEG", "2023-03-31", revenue=-1000.0),
        _row("ONE", "2023-03-31", revenue=5.0),
    ]
    d = {r.company_name: r for r in R.quarter_deltas(_metrics(spark, rows), "revenue").collect()}
    assert "EXACT" not in d and "ONE" not in d
    assert d["BIG"].delta == 999
    assert d["NEG"].delta == pytest.approx(50)


def test_quarter_means_and_other_metrics(spark):
    rows = [_row("A", "2022-10-31", roa_pct=None, net_income=10.0, total_assets=100.0),
            _row("A", "2022-12-31", net_income=30.0, total_assets=100.0),
            _row("A", "2023-03-31", net_income=50.0, total_assets=100.0)]
    d = R.quarter_deltas(_metrics(spark, rows), "roa_pct").first()
    assert (d.prior_value, d.current_value, d.delta) == pytest.approx((20, 50, 30))


def test_all_pairs_uses_market_wide_prior(spark):
    rows = [_row("A", "2022-06-30", revenue=2000.0), _row("A", "2023-03-31", revenue=4000.0),
            _row("B", "2022-12-31", revenue=3000.0), _row("B", "2023-03-31", revenue=6000.0)]
    got = {(r.metric, r.quarter_label, r.company_name): r.delta
           for r in R.quarter_deltas_all_pairs(_metrics(spark, rows)).collect()}
    assert got[("revenue", "2023Q1", "B")] == pytest.approx(100)
    assert ("revenue", "2023Q1", "A") not in got  # A has no row in 2022Q4, the market-wide prior


def test_consistency_needs_four_quarters(spark):
    periods = ["2022-06-30", "2022-09-30", "2022-12-31", "2023-03-31"]
    rows = [_row("FULL", p, revenue=2e5 + i * 1000) for i, p in enumerate(periods)]
    rows += [_row("THREE", p, revenue=2e5) for p in periods[1:]]
    rows += [_row("SMALL", p, revenue=10.0 + i) for i, p in enumerate(periods)]
    got = {r.company_name: r.std_dev for r in R.metric_consistency(_metrics(spark, rows), "revenue").collect()}
    assert set(got) == {"FULL"}
    assert got["FULL"] == pytest.approx(1290.994, rel=1e-5)


def test_top_ten_per_metric_with_name_ties(spark):
    rows = []
    for i in range(12):
        rows += [_row(f"C{i:02d}", "2022-12-31", revenue=2000.0), _row(f"C{i:02d}", "2023-03-31", revenue=4000.0)]
    top = R.top_rising_companies(_metrics(spark, rows)).filter("metric = 'revenue'").orderBy("rank").collect()
    assert [r.company_name for r in top] == [f"C{i:02d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_matrix_cells(spark):
    rows = [_row("ACME HOLDINGS INC", "2023-03-31", revenue=1234567.0, total_liabilities=3.0, equity=1.0),
            _row("ACME HOLDINGS INC", "2022-12-31", revenue=1000000.0)]
    m = _metrics(spark, rows)
    ranked = R.top_rising_companies(m).filter("metric = 'revenue'").select("rank", "company_name", "delta")
    cells = {r.metric: r for r in R.metric_matrix(ranked, R.company_snapshot(m), "revenue").collect()}
    assert cells["revenue"].display == "$1.2M" and cells["revenue"].short_name == "Acme"
    assert cells["debt_to_equity"].signal == "bad"
    assert cells["delta"].display.startswith("+23.46")
    cash = spark.createDataFrame([(1, "ACME HOLDINGS INC", 2.5e6)], "rank int, company_name string, delta double")
    rows = {r.metric: r for r in R.metric_matrix(cash, R.company_snapshot(m), "ocf").collect()}
    assert (rows["delta"].display, rows["delta"].signal) == ("+$2.5M", "good")


def test_short_names(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("O'NEIL 3M HOLDINGS INC",), ("INC",), ("BIG  RIVER GROUP CO. LTD",)], "n string")
    got = [r[0] for r in df.select(R.short_name(F.col("n"))).collect()]
    assert got == ["O'Neil 3M", "Inc", "Big River"]
