"""Company analytics on a hand-made panel."""

import pytest

from helpers import panel_row
from quarterlens.operators import company as A
from quarterlens.operators import coverage as M
from quarterlens.rules.concepts import KPIS


def _full(**kw):
    base = {k: 1.0 for k in KPIS}
    base.update(kw)
    return base


def test_dupont_and_sloan(spark):
    p = panel_row(spark, [_full(company_name="ACME", report_period="2023-03-31", revenue=1e6, net_income=1e5,
                                total_assets=2e6, equity=5e5, operating_cash_flow=1.2e5)])
    d = A.dupont_analysis(p).first()
    assert (d.net_margin, d.asset_turnover, d.equity_multiplier, d.roe) == pytest.approx((10, 0.5, 4, 20))
    s = A.sloan_accruals(p).first()
    assert s.sloan_pct == pytest.approx(-1) and s.status == "SAFE"


@pytest.mark.parametrize("ni,status", [(1.1e5 + 2e5, "SAFE"), (1.2e5 + 2e5 + 1, "ACCRUAL WARNING"),
                                        (1.2e5 - 2e5 - 1, "CASH ACCRETIVE"), (None, "INSUFFICIENT DATA")])
def test_sloan_boundaries(spark, ni, status):
    p = panel_row(spark, [_full(company_name="A", report_period="2023-03-31", net_income=ni,
                                operating_cash_flow=1.2e5, total_assets=2e6)])
    assert A.sloan_accruals(p).first().status == status


def test_sloan_exactly_ten_is_safe(spark):
    p = panel_row(spark, [_full(company_name="A", report_period="2023-03-31", net_income=300.0,
                                operating_cash_flow=200.0, total_assets=1000.0)])
    assert A.sloan_accruals(p).first().status == "SAFE"


def test_dupont_defaults_for_missing_bases(spark):
    p = panel_row(spark, [_full(company_name="A", report_period="2023-03-31", revenue=0.0, total_assets=None,
                                equity=None, net_income=None)])
    d = A.dupont_analysis(p).first()
    assert (d.net_margin, d.asset_turnover, d.equity_multiplier, d.roe) == (0, 1, 1, 0)


def test_latest_and_previous_with_gaps(spark):
    p = panel_row(spark, [_full(company_name="A", report_period="2021-03-31", filing_id="x"),
                          _full(company_name="A", report_period="2023-03-31", filing_id="y"),
                          _full(company_name="B", report_period="2022-06-30", filing_id="z")])
    got = {r.company_name: r for r in A.latest_filings(p).collect()}
    assert got["A"].filing_id == "y" and got["A"].prev_filing_id == "x"
    assert got["B"].prev_filing_id is None


def test_alerts_and_lists(spark):
    p = panel_row(spark, [
        _full(company_name="A", report_period="2023-03-31", revenue=100.0, gross_profit=50.0, operating_income=20.0),
        _full(company_name="A", report_period="2023-06-30", revenue=90.0, gross_profit=30.0, operating_income=5.0),
    ])
    a = A.operating_alerts(p).first()
    assert a.alerts == ["gross_margin_compression", "negative_operating_leverage", "sales_contraction"]
    assert a.alert_count == 3 and a.margin_drop == pytest.approx(50 - 30 / 90 * 100)
    sc = A.strengths_concerns(p).first()
    assert sc.concerns[-3:] == a.alerts


def test_single_row_company_has_no_alerts(spark):
    p = panel_row(spark, [_full(company_name="A", report_period="2023-03-31")])
    a = A.operating_alerts(p).first()
    assert a.alerts == [] and a.revenue_growth is None


def test_entity_classes_and_missing_items(spark):
    p = panel_row(spark, [
        _full(company_name="NETFORGE SYSTEMS", report_period="2023-03-31"),
        _full(company_name="PLAIN INDUSTRIES", report_period="2023-03-31", form_type="20-F"),
        _full(company_name="BLANK CHECK ACQUISITION CORP", report_period="2023-03-31"),
        _full(company_name="FIRST BANK", report_period="2023-03-31", revenue=None),
        _full(company_name="SERVICES CO", report_period="2023-03-31", inventory=None),
        _full(company_name="WIDGETS CO", report_period="2023-03-31", capex=None),
    ])
    cls = {r.company_name: r.entity_class for r in A.classify_entities(p).collect()}
    assert cls == {"NETFORGE SYSTEMS": "fund", "PLAIN INDUSTRIES": "ifrs", "BLANK CHECK ACQUISITION CORP": "shell",
                   "FIRST BANK": "financial", "SERVICES CO": "service", "WIDGETS CO": "standard"}
    why = {r.company_name: (r.missing_items, r.reason) for r in A.explain_missing_items(p).collect()}
    assert why["FIRST BANK"] == (["revenue"], "financial")
    assert why["SERVICES CO"] == (["inventory"], "service")
    assert why["WIDGETS CO"] == (["capex"], "non-standard disclosure")
    assert why["NETFORGE SYSTEMS"] == ([], "complete")


def test_sparse_filter_boundary(spark):
    def row(name, missing):
        r = {k: (None if i < missing else 1.0) for i, k in enumerate(KPIS)}
        r.update(company_name=name, report_period="2023-03-31")
        return r

    p = panel_row(spark, [row("FOURTEEN", 14), row("FIFTEEN", 15), {"company_name": None, "report_period": "2023-03-31"}])
    kept = {r.company_name for r in M.sparse_company_filter(p).collect()}
    assert kept == {"FOURTEEN"}


def test_growth_and_ratios(spark):
    p = panel_row(spark, [
        _full(company_name="A", report_period="2023-03-31", net_income=-50.0),
        _full(company_name="A", report_period="2023-06-30", net_income=25.0, revenue=0.0, equity=0.0,
              operating_cash_flow=None, ebitda=None),
    ])
    g = {str(r.report_period): r for r in A.period_growth(p).collect()}
    assert g["2023-06-30"].net_income_growth == pytest.approx(150) and g["2023-06-30"].favourable is True
    assert g["2023-03-31"].net_income_growth is None and g["2023-03-31"].favourable is None
    r = {str(x.report_period): x for x in A.derived_ratios(p).collect()}["2023-06-30"]
    assert r.gross_margin is None and r.debt_to_equity is None and r.fcf == 0 and r.fcf_conversion is None


def test_overview_texts(spark):
    rows = panel_row(spark, [
        {"company_name": "OLD", "report_period": "2022-12-31", "revenue": 1.0},
        {"company_name": "OLD", "report_period": "2023-03-31", "revenue": 2.5e9, "gross_profit": 1.25e9,
         "total_assets": 4e6, "total_liabilities": 3e6, "equity": 2e6, "net_income": 4e5, "operating_cash_flow": 3.5e5},
        {"company_name": "FLAT", "report_period": "2023-03-31", "total_assets": -900.0, "net_income": 0.0,
         "operating_cash_flow": 0.0},
        {"company_name": "BARE", "report_period": "2023-03-31"},
    ])
    got = {r.company_name: r for r in A.company_overview(rows).collect()}
    old, flat, bare = got["OLD"], got["FLAT"], got["BARE"]
    assert (old.revenue, old.total_assets, old.gross_margin) == ("$2.50 B", "$4.00 M", "50.0%")
    assert (old.debt_to_equity, old.sloan, old.roe) == ("1.50x", "+1.25%", "20.00%")
    assert (flat.total_assets, flat.sloan, flat.roe) == ("-$900", "+0.00%", "N/A")
    assert (bare.revenue, bare.sloan, bare.roe) == ("N/A", "N/A", "N/A")
