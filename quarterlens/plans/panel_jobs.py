"""Consolidation jobs: each takes a session and a folder of release tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.tasks import task_count
from quarterlens.operators import consolidate as K
from quarterlens.operators import coverage as M
from quarterlens.operators import history as H
from quarterlens.operators.clean import clean_table
from quarterlens.plans.incremental import known_tag_map, rebuild_panel, refresh_panel
from quarterlens.plans.store import input_signature, store_of
from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES
from quarterlens.sources.sinks import read_coverage_csv, write_coverage_csv
from quarterlens.sources.tables import ReleaseTables, read_raw_tables

Q = PARTITION_COLUMN


def tables(spark: SparkSession, folder: str) -> ReleaseTables:
    """Clean release tables of a folder, stored once per input and partitioned by release quarter.

    Cleaning parses every text value; doing it once per load and reading
    typed Parquet afterwards is the load-then-analyse split of a quarterly
    pipeline. The partitioning lets a job about one quarter read only it.
    """
    store, signature = store_of(spark, folder), input_signature(spark, folder)
    raw = read_raw_tables(spark, folder)
    clean = {
        name: store.get_or_build(f"clean/{name}", signature, lambda name=name: clean_table(raw[name], name), [Q])
        for name in TABLES
    }
    return ReleaseTables(clean["sub"], clean["num"], clean["tag"], clean["pre"])


def parent_current_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    # Dealt by the keys of the join with filings, whose sorting then takes no more memory when tables grow.
    facts = t.facts.repartition(task_count(t.facts), Q, "filing_id", "report_date")
    return K.parent_current_facts(facts, t.filings)


def kpi_tag_map(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    pcf = K.parent_current_facts(t.facts, t.filings)
    return K.kpi_tag_map(pcf, t.presentation, t.taxonomy)


def presentation_label_matches(spark: SparkSession, folder: str) -> DataFrame:
    return K.presentation_label_matches(tables(spark, folder).presentation)


def taxonomy_label_matches(spark: SparkSession, folder: str) -> DataFrame:
    return K.taxonomy_label_matches(tables(spark, folder).taxonomy)


def fallback_tag_matches(spark: SparkSession, folder: str) -> DataFrame:
    return K.fallback_tag_matches(tables(spark, folder).facts)


def best_kpi_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return K.best_kpi_facts(K.scored_facts(t.filings, t.facts, t.presentation, t.taxonomy, known_tag_map(t)))


def filing_kpi_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return K.filing_kpi_rows(t.filings, t.facts, t.presentation, t.taxonomy, known_tag_map(t))


def filing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return K.filing_completeness(filing_kpi_rows(spark, folder))


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI panel, computed from the release tables (not stored)."""
    t = tables(spark, folder)
    return K.consolidate(t.filings, t.facts, t.presentation, t.taxonomy)


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The stored KPI panel of a folder, rebuilt when its input tables changed."""
    store = store_of(spark, folder)
    if store.live().get("panel_input", {}).get("key") != input_signature(spark, folder):
        return consolidate_kpi_panel(spark, folder)
    return store.read("kpi_panel").select(*K.PANEL_COLUMNS)


def consolidate_kpi_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel and write it with its summary, replacing the previous ones."""
    store = store_of(spark, folder)
    store.commit(*rebuild_panel(store, tables(spark, folder), input_signature(spark, folder)))
    return store.read("kpi_panel").select(*K.PANEL_COLUMNS)


def consolidation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Filing rows before and after deduplication, and companies, as stored with the panel."""
    panel(spark, folder)
    return store_of(spark, folder).read("consolidation_summary")


def stored_filing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The per-filing rows that the stored panel was made from."""
    panel(spark, folder)
    return store_of(spark, folder).read("filing_rows")


def panel_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What the panel said at any past moment."""
    return H.panel_versions(stored_filing_rows(spark, folder), tables(spark, folder).filings)


def company_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with several names, and names that several companies share."""
    return H.company_identity_conflicts(stored_filing_rows(spark, folder))


def refresh_panel_with_new_quarter(spark: SparkSession, folder: str, quarter: str | None = None) -> DataFrame:
    """Fold one more release quarter into the stored panel, which then equals a full rebuild (see ``incremental``)."""
    return refresh_panel(spark, folder, quarter)


def analysable(spark: SparkSession, folder: str) -> DataFrame:
    return M.analysable_companies(panel(spark, folder))


def analysable_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    return M.sparse_company_filter(panel(spark, folder))


def analysable_companies(spark: SparkSession, folder: str) -> DataFrame:
    return analysable(spark, folder).select(*K.PANEL_COLUMNS)


def coverage_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored coverage table of a folder (written for bucket and search queries)."""
    found = store_of(spark, folder).read("coverage", input_signature(spark, folder))
    return coverage_profile(spark, folder) if found is None else found


def coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    profile = M.coverage_profile(panel(spark, folder))
    return store_of(spark, folder).publish("coverage", profile, input_signature(spark, folder))


def coverage_buckets(spark: SparkSession, folder: str, bucket: str | None = None) -> DataFrame:
    """One bucket, or all three buckets one after another when none is named."""
    cov = coverage_table(spark, folder)
    if bucket is not None:
        return M.coverage_buckets(cov, bucket)
    out = None
    for b in ("empty", "high", "complete"):
        part = M.coverage_buckets(cov, b)
        out = part if out is None else out.unionByName(part)
    return out


def search_companies(spark: SparkSession, folder: str, query: str = "TRUST") -> DataFrame:
    return M.search_companies(coverage_table(spark, folder), query)


def kpi_status(spark: SparkSession, folder: str) -> DataFrame:
    return M.kpi_status(coverage_table(spark, folder))


def missing_values_report(spark: SparkSession, folder: str, csv_dir: str | None = None) -> DataFrame:
    """Write the coverage table as CSV (``csv_dir`` must not exist yet) and report missing KPIs from that file alone."""
    store = store_of(spark, folder)
    csv_dir = csv_dir or f"{store.root}/{store.new_folder('exports/coverage')}"
    write_coverage_csv(coverage_table(spark, folder), csv_dir)
    return M.missing_values_report(read_coverage_csv(spark, csv_dir))


def list_panel_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return panel(spark, folder).select(Q).distinct().orderBy(F.col(Q))
