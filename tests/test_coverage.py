"""The coverage table: its buckets and searching companies in it."""

import pytest

from helpers import panel_row
from quarterlens.operators.coverage import coverage_buckets, coverage_profile, search_companies
from quarterlens.rules.concepts import KPIS


def test_search_ignores_the_case_of_every_letter(spark):
    names = ["Société Générale", "SOCIÉTÉ DU NORD", "SOCIETE", "OTHER"]
    panel = panel_row(spark, [{"company_name": n, "report_period": "2023-03-31", "revenue": 1.0} for n in names])
    found = search_companies(coverage_profile(panel), " société ").collect()
    assert [(r.company_name, r.match_count) for r in found] == [("SOCIÉTÉ DU NORD", 2), ("Société Générale", 2)]


def test_coverage_buckets_list_the_first_companies_and_count_all(spark):
    # Companies made up for the test: name and how many of the 18 KPIs they never report.
    missing = {f"FULL {k:02}": 0 for k in range(33)} | {f"EMPTY {k:02}": 18 for k in range(12)}
    missing |= {f"THIN {k:02}": 15 for k in range(11)} | {"BARE": 17, "ENOUGH": 14}
    rows = [
        {"company_name": name, "report_period": day} | {k: 1.0 for k in KPIS[n:]}
        for name, n in missing.items()
        for day in ("2022-12-31", "2023-03-31")
    ]
    coverage = coverage_profile(panel_row(spark, rows)).cache()

    def found(bucket):
        return sorted(map(tuple, coverage_buckets(coverage, bucket).collect()))

    assert found("complete") == [("complete", f"FULL {k:02}", 2, 0, 33) for k in range(30)]
    empty = [("empty", f"EMPTY {k:02}", 2, 18, 12) for k in range(12)]
    assert found("empty") == empty
    thin = [("high", f"THIN {k:02}", 2, 15, 11) for k in range(10)]
    assert found("high") == [("high", "BARE", 2, 17, 1), *[("high", *r[1:]) for r in empty[:10]], *thin]
    with pytest.raises(ValueError):
        coverage_buckets(coverage, "other")
