"""Market-page jobs over the analysable panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import market as R
from quarterlens.plans.panel_jobs import analysable, tables


def market_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.market_metrics(analysable(spark, folder))


def quarter_calendar(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    return R.quarter_calendar(market_metrics(spark, folder), current)


def quarter_deltas(spark: SparkSession, folder: str, metric: str = "revenue", current: str | None = None,
                   prior: str | None = None) -> DataFrame:
    return R.quarter_deltas(market_metrics(spark, folder), metric, current, prior)


def quarter_deltas_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.quarter_deltas_all_pairs(market_metrics(spark, folder))


def metric_consistency(spark: SparkSession, folder: str, metric: str = "revenue",
                       current: str | None = None) -> DataFrame:
    return R.metric_consistency(market_metrics(spark, folder), metric, current)


def top_rising_companies(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_rising_companies(market_metrics(spark, folder))


def top_consistent_companies(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_consistent_companies(market_metrics(spark, folder))


def company_snapshot(spark: SparkSession, folder: str, quarter: str | None = None,
                     companies: list[str] | None = None) -> DataFrame:
    """Mean market figures in one calendar quarter, of all companies or of those named."""
    named = None if companies is None else spark.createDataFrame([(c,) for c in companies], "company_name string")
    return R.company_snapshot(market_metrics(spark, folder), quarter, named)


def industry_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's market metrics next to those of its industry, per calendar quarter."""
    return R.industry_position(analysable(spark, folder), tables(spark, folder).filings)


def top_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Ten companies with the highest quarter-on-quarter revenue growth, from raw filings and facts."""
    return R.top_revenue_growth(market_metrics(spark, folder))


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    return R.market_overview(market_metrics(spark, folder))


def metric_matrix(spark: SparkSession, folder: str, metric: str = "revenue") -> DataFrame:
    """Matrix of the current quarter's top risers by one metric, with their delta row."""
    m = market_metrics(spark, folder)
    ranked = R.top_rising_companies(m).filter(F.col("metric") == metric).select("rank", "company_name", "delta")
    snap = R.company_snapshot(m, None, ranked)
    return R.metric_matrix(ranked, snap, metric)
