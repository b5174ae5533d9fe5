"""Restatements, single-quarter amounts and segment breakdowns."""

import datetime
import os

import pytest

from helpers import data_root
from helpers import assert_same, duck, fact, filing, raw_table
from quarterlens.operators import reported
from quarterlens.operators.clean import clean_table
from quarterlens.plans import reported_jobs
from quarterlens.plans.oracle import reference_sql

JOBS = {
    "restated_facts": reported_jobs.restated_facts,
    "standalone_quarter_flows": reported_jobs.standalone_quarter_flows,
    "segment_breakdown": reported_jobs.segment_breakdown,
    "trailing_year_kpis": reported_jobs.trailing_year_kpis,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same(JOBS[name](spark, folder), duck(folder), reference_sql()[name])


def clean(spark, filings, facts):
    return clean_table(raw_table(spark, "sub", filings), "sub"), clean_table(raw_table(spark, "num", facts), "num")


def test_restatement_compares_first_and_last_filing(spark):
    filings, facts = clean(
        spark,
        [
            filing("a", accepted="2023-05-01 10:00:00.0"),
            filing("a", accepted="2023-09-01 10:00:00.0"),  # repeated: the earliest acceptance counts
            filing("b", accepted="2023-06-01 10:00:00.0"),
            filing("c", accepted="2023-07-01 10:00:00.0"),
            filing("d", accepted=None),
        ],
        [
            fact("a", "Assets", -100), fact("b", "Assets", 7), fact("c", "Assets", -150), fact("d", "Assets", 1),
            fact("a", "Cash", 5), fact("b", "Cash", 6), fact("c", "Cash", 5),  # changed and changed back
            fact("a", "Debt", 0), fact("b", "Debt", 2), fact("c", "Debt", 3), fact("c", "Debt", 4),
            fact("a", "Equity", 1), fact("b", "Equity", 2, segments="Region=North;"),
        ],
    )
    found = {r["financial_tag"]: r for r in reported.restated_facts(filings, facts).collect()}
    assert set(found) == {"Assets", "Debt"}
    assets, debt = found["Assets"], found["Debt"]
    assert (assets["filings"], assets["first_filing_id"], assets["last_filing_id"]) == (3, "a", "c")
    assert assets["change_pct"] == -50.0
    assert (debt["last_value"], debt["change_pct"]) == (2.0, None)  # "c" contradicts itself


def test_quarter_amounts_come_from_year_to_date_figures(spark):
    filings, facts = clean(
        spark,
        [filing("a")],
        [
            fact("a", "Capex", 20, "20230331", 1),
            fact("a", "Capex", 50, "20230630", 2),
            fact("a", "Capex", 90, "20230930", 3),
            fact("a", "Capex", 90, "20231231", 4),
            fact("a", "Capex", 9, "20221231", 4),  # nothing to subtract
            fact("a", "Eps", 3, "20230331", 1, uom="USD/Shares"),
        ],
    )
    rows = reported.standalone_quarter_flows(filings, facts).collect()
    assert {(r["report_date"], r["amount"], r["basis"]) for r in rows} == {
        (datetime.date(2023, 3, 31), 20.0, "reported"),
        (datetime.date(2023, 6, 30), 30.0, "derived"),
        (datetime.date(2023, 9, 30), 40.0, "derived"),
        (datetime.date(2023, 12, 31), 0.0, "derived"),
    }


def test_breakdown_takes_single_axes_and_shares(spark):
    filings, facts = clean(
        spark,
        [filing("a"), filing("a")],
        [
            fact("a", "Revenues", 200), fact("a", "Revenues", 50, segments="Region=North;"),
            fact("a", "Revenues", 50, segments="Region=North;"), fact("a", "Revenues", -10, segments="Region=a=b"),
            fact("a", "Revenues", 5, segments="Region=North;Product=Tea;"),
            fact("a", "Revenues", 5, ddate="20220331", segments="Region=South;"),
            fact("a", "Costs", 5, segments="Region=North;", qtrs=None),
        ],
    )
    rows = reported.segment_breakdown(filings, facts).collect()
    assert {(r["financial_tag"], r["axis"], r["member"], r["value"], r["total"], r["share_pct"]) for r in rows} == {
        ("Revenues", "Region", "North", 50.0, 200.0, 25.0),
        ("Revenues", "Region", "a=b", -10.0, 200.0, -5.0),
        ("Costs", "Region", "North", 5.0, None, None),
    }
    assert len(rows) == 3
