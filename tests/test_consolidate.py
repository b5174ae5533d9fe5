"""Consolidation: tag tiers, duration choice, derivations and deduplication."""

import pytest

from helpers import fact, filing, raw_table
from quarterlens.operators import clean as C
from quarterlens.operators import consolidate as K


def _tables(spark, subs, nums, pres=(), tags=()):
    sub = C.clean_filings(raw_table(spark, "sub", list(subs)))
    num = C.clean_facts(raw_table(spark, "num", list(nums)))
    pre = C.clean_presentation(raw_table(spark, "pre", list(pres)))
    tag = C.clean_taxonomy(raw_table(spark, "tag", list(tags)))
    return sub, num, pre, tag


def _rows(spark, subs, nums, pres=(), tags=()):
    sub, num, pre, tag = _tables(spark, subs, nums, pres, tags)
    return {r.filing_id: r for r in K.filing_kpi_rows(sub, num, pre, tag).collect()}


def test_synonyms_map_to_revenue(spark):
    rows = _rows(spark, [filing("a"), filing("b", name="OTHER INC")],
                 [fact("a", "Revenues", 500000), fact("b", "SalesRevenueNet", 600000)])
    assert rows["a"].revenue == 500000 and rows["b"].revenue == 600000


def test_only_parent_facts_count(spark):
    rows = _rows(spark, [filing("a")], [
        fact("a", "Revenues", 500000),
        fact("a", "Revenues", 100000, segments="BusinessSegmentAxis=East;"),
        fact("a", "Revenues", 200000, coreg="SUBSIDIARY LLC"),
        fact("a", "Revenues", 900000, ddate="20220331"),
    ])
    assert rows["a"].revenue == 500000


def test_identities_fill_gaps(spark):
    rows = _rows(spark, [filing("a")], [
        fact("a", "Revenues", 500000), fact("a", "CostOfRevenue", 300000),
        fact("a", "Assets", 1000000, qtrs=0), fact("a", "Liabilities", 600000, qtrs=0),
        fact("a", "OperatingIncomeLoss", 800000), fact("a", "DepreciationDepletionAndAmortization", 20000),
    ])
    r = rows["a"]
    assert (r.gross_profit, r.equity, r.ebitda, r.income_before_tax) == (200000, 400000, 820000, 800000)


def test_no_cost_and_no_gross_profit(spark):
    r = _rows(spark, [filing("a")], [fact("a", "Revenues", 500)])["a"]
    assert (r.gross_profit, r.cost_of_revenue) == (500, 0)


def test_preferred_duration_beats_preferred_tag(spark):
    # A 10-Q prefers one quarter: a lower-ranked element with qtrs=1 beats Revenues with qtrs=2.
    rows = _rows(spark, [filing("a")], [fact("a", "Revenues", 1, qtrs=2), fact("a", "SalesRevenueNet", 2, qtrs=1)])
    assert rows["a"].revenue == 2
    annual = _rows(spark, [filing("k", form="10-K", fp="FY")],
                   [fact("k", "Revenues", 1, qtrs=1), fact("k", "SalesRevenueNet", 2, qtrs=4)])
    assert annual["k"].revenue == 2
    # 10-K/A is not exactly 10-K, so it prefers one quarter; a NULL form too.
    amended = _rows(spark, [filing("m", form="10-K/A"), filing("n", form=None, name="N")],
                    [fact("m", "Revenues", 4, qtrs=4), fact("m", "Revenues", 1, qtrs=1),
                     fact("n", "Revenues", 4, qtrs=4), fact("n", "Revenues", 1, qtrs=1)])
    assert amended["m"].revenue == 1 and amended["n"].revenue == 1


def test_null_value_can_win_and_ties_are_ordered(spark):
    rows = _rows(spark, [filing("a")], [fact("a", "Revenues", None), fact("a", "SalesRevenueNet", 7)])
    assert rows["a"].revenue is None
    tie = _rows(spark, [filing("a")], [fact("a", "Revenues", 9, uom="USD"), fact("a", "Revenues", 3, uom="EUR")])
    assert tie["a"].revenue == 3


def test_instants_need_zero_quarters(spark):
    rows = _rows(spark, [filing("a")], [fact("a", "Assets", 10, qtrs=1), fact("a", "AssetsTotal", 11, qtrs=0),
                                        fact("a", "Revenues", 5, qtrs=None)])
    assert rows["a"].total_assets == 11 and rows["a"].revenue is None


def test_label_tiers_and_name_rules(spark):
    subs = [filing("a", quarter="2023q2"), filing("b", quarter="2023q3", name="B CO")]
    nums = [
        fact("a", "MyDepreciationLine", 5), fact("a", "CustomTotalSales", 100),
        fact("a", "CostOfSalesOtherThanProducts", 7), fact("a", "IncreaseDecreaseInAccountsReceivable", 9),
        fact("b", "MyDepreciationLine", 6, quarter="2023q3"),
    ]
    pres = [
        {"adsh": "a", "report": 2, "line": 1, "stmt": "IS", "tag": "MyDepreciationLine", "plabel": "Depreciation",
         "source_quarter": "2023q2"},
        {"adsh": "b", "report": 2, "line": 1, "stmt": "BS", "tag": "MyDepreciationLine", "plabel": "Depreciation",
         "source_quarter": "2023q3"},
    ]
    sub, num, pre, tag = _tables(spark, subs, nums, pres)
    pcf = K.parent_current_facts(num, sub)
    m = {(r.source_quarter, r.financial_tag): (r.kpi, r.tag_priority, r.tier)
         for r in K.kpi_tag_map(pcf, pre, tag).collect()}
    assert m[("2023q2", "MyDepreciationLine")] == ("depreciation_amortization", 90, "presentation")
    # A balance-sheet line does not satisfy the IS/CF rule; the name rules do not match either.
    assert ("2023q3", "MyDepreciationLine") not in m
    assert m[("2023q2", "CustomTotalSales")] == ("revenue", 99, "pattern")
    assert m[("2023q2", "CostOfSalesOtherThanProducts")][0] == "revenue"
    assert ("2023q2", "IncreaseDecreaseInAccountsReceivable") not in m


def test_taxonomy_label_tier(spark):
    subs = [filing("a")]
    nums = [fact("a", "XyzOtherIncome", 42)]
    tags = [{"tag": "XyzOtherIncome", "version": "a", "custom": 1, "abstract": 0,
             "tlabel": "Total Revenues of the group", "source_quarter": "2023q2"}]
    sub, num, pre, tag = _tables(spark, subs, nums, tags=tags)
    row = K.filing_kpi_rows(sub, num, pre, tag).first()
    assert row.revenue == 42


def test_dedupe_prefers_completeness_then_form(spark):
    subs = [filing("q", form="10-Q"), filing("k", form="8-K"), filing("z", form="10-Q", name="ZED")]
    nums = [fact("q", "Revenues", 1), fact("k", "Revenues", 2), fact("k", "NetIncomeLoss", 1),
            fact("z", "Revenues", 3)]
    sub, num, pre, tag = _tables(spark, subs, nums)
    panel = {r.company_name: r for r in K.consolidate(sub, num, pre, tag).collect()}
    assert panel["ACME CORP"].filing_id == "k"
    equal = _tables(spark, [filing("q1", form="10-Q"), filing("q2", form="10-K")],
                    [fact("q1", "Revenues", 1), fact("q2", "Revenues", 2, qtrs=1)])
    p = K.consolidate(*equal).collect()
    assert len(p) == 1 and p[0].filing_id == "q2"


def test_null_names_form_one_group(spark):
    subs = [filing("a", name=None), filing("b", name=None)]
    nums = [fact("a", "Revenues", 1), fact("b", "Revenues", 2)]
    sub, num, pre, tag = _tables(spark, subs, nums)
    p = K.consolidate(sub, num, pre, tag).collect()
    assert len(p) == 1 and p[0].filing_id == "b"


def test_summary_counts(spark):
    subs = [filing("a"), filing("b"), filing("c", name="OTHER")]
    nums = [fact(x, "Revenues", 1) for x in "abc"]
    sub, num, pre, tag = _tables(spark, subs, nums)
    rows = K.filing_kpi_rows(sub, num, pre, tag)
    s = K.consolidation_summary(rows, K.dedupe_filings(rows)).first()
    assert (s.rows_before, s.rows_kept, s.rows_removed, s.companies) == (3, 2, 1, 2)


def test_results_ignore_partitioning(spark, sf001):
    from quarterlens.sources.tables import read_clean_tables

    t = read_clean_tables(spark, sf001)
    a = K.consolidate(t.filings, t.facts, t.presentation, t.taxonomy)
    b = K.consolidate(t.filings.repartition(3), t.facts.repartition(17), t.presentation.repartition(5),
                      t.taxonomy.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("quarter", ["2022q3", "2023q4"])
def test_incremental_refresh_equals_full_rebuild(spark, sf001, quarter):
    from quarterlens.plans import incremental, panel_jobs

    got = incremental.refresh_panel(spark, sf001, quarter)
    again = incremental.refresh_panel(spark, sf001, quarter)
    full = panel_jobs.build_panel(spark, sf001)
    for df in (got, again):
        assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0
