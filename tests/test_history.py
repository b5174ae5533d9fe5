"""The panel over time, and forecasts from it."""

import datetime

from helpers import panel_row
from quarterlens.operators import distress as L
from quarterlens.operators.consolidate import PANEL_COLUMNS, dedupe_filings
from quarterlens.operators.history import company_identity_conflicts, panel_versions


def filings_at(spark, times):
    """When each filing was accepted; the filings are made up for the test."""
    rows = [("2023q2", k, None if t is None else datetime.datetime(2023, 1, t)) for k, ts in times.items() for t in ts]
    return spark.createDataFrame(rows, "source_quarter string, filing_id string, accepted timestamp")


def test_versions_are_the_panels_of_all_moments(spark):
    entry = {"company_name": "A", "report_period": "2022-12-31"}
    figures = {
        "b": {"revenue": 1.0}, "a": {"revenue": 2.0},  # at once: the greater id stands
        "c": {"revenue": 3.0, "equity": 1.0},
        "d": {"revenue": 4.0},  # ranks lower and changes nothing
        "e": {"revenue": 5.0, "equity": 1.0, "capex": 1.0}, "never": {k: 1.0 for k in PANEL_COLUMNS[8:]},
    }
    rows = [{**entry, "filing_id": k, **f} for k, f in figures.items()]
    rows += [{**entry, "filing_id": "a", "company_name": "B", "revenue": 1.0}, {**entry, "filing_id": "a", "company_name": None}]
    rows = panel_row(spark, rows)
    accepted = {"a": [3, 9], "b": [3], "c": [5], "d": [6], "e": [7, 8], "never": [None]}
    versions = panel_versions(rows, filings_at(spark, accepted)).collect()
    found = {(r.company_name, r.version): (r.filing_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions}
    assert found == {("A", 1): ("b", 3, 5), ("A", 2): ("c", 5, 7), ("A", 3): ("e", 7, None), ("B", 1): ("a", 3, None)}
    for day in range(1, 10):
        known = [k for k, days in accepted.items() if days[0] and min(days) <= day]
        panel = dedupe_filings(rows.where(rows.filing_id.isin(known)).where("company_name is not null")).collect()
        held = [r for r in versions if r.valid_from.day <= day and (r.valid_to is None or day < r.valid_to.day)]
        assert sorted((r.company_name, r.filing_id, r.revenue) for r in panel) == sorted(
            (r.company_name, r.filing_id, r.revenue) for r in held
        )


def test_shared_and_changed_names(spark):
    of = lambda cik, name, day, **figures: {"company_id": cik, "company_name": name, "report_period": day, **figures}
    rows = [
        of(1, "TRUST", "2022-12-31", revenue=1.0), of(2, "TRUST", "2022-12-31", revenue=1.0, equity=1.0),
        of(1, "TRUST", "2023-03-31", revenue=1.0), of(1, "TRUST", "2023-03-31", revenue=2.0),
        of(3, "OLD", "2022-12-31"), of(3, "NEW", "2023-03-31"), of(4, "ALONE", "2023-03-31"), of(5, None, "2023-03-31"),
    ]
    found = {(r[0], r[1]): tuple(r)[2:4] + tuple(r)[6:] for r in company_identity_conflicts(panel_row(spark, rows)).collect()}
    assert found == {(1, "TRUST"): (1, 2, 2, 1), (2, "TRUST"): (1, 2, 1, 0), (3, "OLD"): (2, 1, 1, 0), (3, "NEW"): (2, 1, 1, 0)}


def test_pairs_are_a_year_apart(spark):
    days = ["2021-12-31", "2022-03-31", "2022-12-20", "2022-12-31", "2023-04-20", None]
    labelled = L.labelled_rows(panel_row(spark, [{"company_name": "A", "report_period": d, "revenue": 1.0} for d in days]))
    found = {str(r.report_period): r.later_period and str(r.later_period) for r in L.year_ahead_pairs(labelled).collect()}
    assert found == {"2021-12-31": "2022-12-31", "2022-03-31": None, "2022-12-20": None, "2022-12-31": None, "2023-04-20": None}
