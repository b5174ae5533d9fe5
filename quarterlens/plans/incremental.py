"""The stored KPI panel, rebuilt as a whole or kept up to date quarter by quarter.

Two tables of a store belong together:

* ``filing_rows``: per-filing KPI rows in parts by release quarter. A quarter's
  rows depend only on that quarter's filings, facts and labels.
* ``kpi_panel``: the deduplicated panel in parts by the calendar quarter of the
  report period. A release mostly holds filings for one or two of them.

A refresh replaces the part of its release quarter, ranks the filings of the
report quarters that the release touches, or touched before, and replaces those
parts of the panel. Both go live in one commit, so a refresh that stops on the
way changes nothing, and one that is repeated changes nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import consolidate as K
from quarterlens.operators.clean import clean_table
from quarterlens.plans.store import Store, code_fingerprint, input_signature, store_of
from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES
from quarterlens.sources.tables import ReleaseTables, read_raw_tables

Q = PARTITION_COLUMN
PERIOD = "report_quarter"

# So many elements take some tens of megabytes in each executor.
BROADCAST_ELEMENTS = 300_000


def with_period(rows: DataFrame) -> DataFrame:
    """Adds the calendar quarter of the report period, such as ``2023q1``."""
    quarter = F.concat(F.year("report_period"), F.lit("q"), F.quarter("report_period"))
    return rows.withColumn(PERIOD, F.coalesce(quarter, F.lit("none")))


def in_quarters(tables: ReleaseTables, quarters: Iterable[str]) -> ReleaseTables:
    """The rows of some release quarters."""
    chosen = F.lower(F.trim(Q)).isin(list(quarters))
    return ReleaseTables(*[t.where(chosen) for t in (tables.filings, tables.facts, tables.taxonomy, tables.presentation)])


def known_tag_map(tables: ReleaseTables) -> DataFrame:
    """The tag map of non-standard elements, made once; facts meet it without a shuffle unless it is very large."""
    tag_map = K.other_tag_map(tables.facts, tables.presentation, tables.taxonomy).checkpoint()
    return F.broadcast(tag_map) if tag_map.count() <= BROADCAST_ELEMENTS else tag_map


def filing_rows(store: Store, tables: ReleaseTables, quarters: list[str] | None = None) -> dict[str, dict]:
    """Write the per-filing rows of ``tables``, which replace those of ``quarters`` or all."""
    rows = K.filing_kpi_rows(tables.filings, tables.facts, tables.presentation, tables.taxonomy, known_tag_map(tables))
    return store.write_parts("filing_rows", rows.hint("rebalance", Q), Q, quarters, code_fingerprint())


def ranked_panel(store: Store, rows: DataFrame, periods: list[str] | None = None) -> dict[str, dict]:
    """Write the panel rows that per-filing rows give, which replace those of ``periods`` or all."""
    panel = with_period(K.dedupe_filings(rows)).hint("rebalance", PERIOD)
    return store.write_parts("kpi_panel", panel, PERIOD, periods, code_fingerprint())


def rebuild_panel(store: Store, tables: ReleaseTables, key: str = "") -> list[dict]:
    """Write per-filing rows, panel and the summary of both; returns the changes to commit.

    ``key`` says which input the panel stands for.
    """
    rows = filing_rows(store, tables)
    panel = ranked_panel(store, store.open(rows))
    summary = store.write("consolidation_summary", K.consolidation_summary(store.open(rows), store.open(panel)))
    return [rows, panel, summary, {"panel_input": {"key": key}}]


def apply_quarters(store: Store, tables: ReleaseTables, quarters: list[str], *also: dict[str, dict]) -> DataFrame:
    """Fold the rows of some release quarters into the stored panel; ``also`` goes live with it. Returns the panel."""
    rows = filing_rows(store, in_quarters(tables, quarters), quarters)
    new = with_period(store.open(rows))
    others = set(store.live().get("filing_rows", {}).get("parts", {})) - set(quarters)
    stored = store.read("filing_rows", code_fingerprint(), others)
    before = store.read("kpi_panel", code_fingerprint())
    touched = new.select(PERIOD)
    if before is not None:
        touched = touched.union(before.where(F.col(Q).isin(quarters)).select(PERIOD))
    periods = sorted(r[0] for r in touched.distinct().collect())  # bounded by the calendar
    candidates = new if stored is None else new.union(with_period(stored))
    panel = ranked_panel(store, candidates.where(F.col(PERIOD).isin(periods)).drop(PERIOD), periods)
    store.commit(rows, panel, *also)
    return store.read("kpi_panel").select(*K.PANEL_COLUMNS)


def refresh_panel(spark: SparkSession, folder: str, quarter: str | None = None) -> DataFrame:
    """Fold ``quarter`` (default: the newest release quarter) into the folder's stored panel.

    Only that quarter's raw rows are cleaned and consolidated. Without a stored
    panel, one of all other quarters is built first.
    """
    store = store_of(spark, folder)
    raw = read_raw_tables(spark, folder)
    quarters = {r[0] for r in raw["sub"].select(F.lower(F.trim(Q))).distinct().collect() if r[0]}
    quarter = (quarter or max(quarters)).strip().lower()
    clean = {name: clean_table(raw[name], name) for name in TABLES}
    tables = ReleaseTables(clean["sub"], clean["num"], clean["tag"], clean["pre"])
    if store.read("filing_rows", code_fingerprint()) is None:
        store.commit(*rebuild_panel(store, in_quarters(tables, quarters - {quarter})))
    known = set(store.live()["filing_rows"]["parts"]) | {quarter}
    current = {"panel_input": {"key": input_signature(spark, folder) if quarters <= known else ""}}
    return apply_quarters(store, tables, [quarter], current)
