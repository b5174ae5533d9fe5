"""Jobs on reported figures: restatements, single-quarter amounts and segment breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import reported
from quarterlens.plans.panel_jobs import tables


def restated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures that a company later reported differently."""
    t = tables(spark, folder)
    return reported.restated_facts(t.filings, t.facts)


def standalone_quarter_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts of single quarters, from quarterly, year-to-date and annual figures."""
    t = tables(spark, folder)
    return reported.standalone_quarter_flows(t.filings, t.facts)


def trailing_year_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow KPI over the twelve months up to every report date."""
    t = tables(spark, folder)
    return reported.trailing_year_kpis(t.filings, t.facts)


def segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing's current figures by product, region or other axis."""
    t = tables(spark, folder)
    return reported.segment_breakdown(t.filings, t.facts)
