"""Company-page jobs for every analysable company at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions import formatting as fmt
from quarterlens.operators import company as A
from quarterlens.plans.panel_jobs import analysable, analysable_unfilled
from quarterlens.plans.store import store_of
from quarterlens.sources.sinks import export_history_csv, history_folders
from quarterlens.sources.tables import read_extra


def company_directory(spark: SparkSession, folder: str) -> DataFrame:
    return A.company_directory(analysable(spark, folder))


def latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_filings(analysable(spark, folder))


def classify_entities(spark: SparkSession, folder: str) -> DataFrame:
    return A.classify_entities(analysable_unfilled(spark, folder))


def explain_missing_items(spark: SparkSession, folder: str) -> DataFrame:
    return A.explain_missing_items(analysable_unfilled(spark, folder))


def derived_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return A.derived_ratios(analysable(spark, folder))


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.company_history(analysable(spark, folder))


def period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return A.period_growth(analysable(spark, folder))


def dupont_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return A.dupont_analysis(analysable(spark, folder))


def sloan_accruals(spark: SparkSession, folder: str) -> DataFrame:
    return A.sloan_accruals(analysable(spark, folder))


def operating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.operating_alerts(analysable(spark, folder))


def strengths_concerns(spark: SparkSession, folder: str) -> DataFrame:
    return A.strengths_concerns(analysable_unfilled(spark, folder))


def statement_series(spark: SparkSession, folder: str) -> DataFrame:
    return A.statement_series(analysable(spark, folder))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_extra(spark, folder, "peer_requests")
    return A.peer_comparison(requests, A.latest_history(analysable(spark, folder)))


def formatted_company_report(spark: SparkSession, folder: str) -> DataFrame:
    h = company_history(spark, folder)
    money = ["revenue", "total_assets", "total_liabilities", "equity", "operating_cash_flow", "fcf"]
    pct = ["gross_margin", "ebitda_margin", "net_margin", "fcf_conversion"]
    cols = []
    for c in A.HISTORY_COLUMNS:
        if c in money:
            cols.append(fmt.money(F.col(c)).alias(c))
        elif c in pct:
            cols.append(fmt.percent(F.col(c)).alias(c))
        elif c == "debt_to_equity":
            cols.append(fmt.multiple(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return h.select(*cols)


def company_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Nine headline figures of every analysable company's latest filing, as display text."""
    return A.company_overview(analysable(spark, folder))


def company_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.company_report(analysable_unfilled(spark, folder))


def export_company_history_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each company's history as a headed CSV folder named by its slug; return rows per company."""
    return export_history_csv(company_history(spark, folder), out_dir or new_export(spark, folder))


def export_company_history_csv_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same export, described by what its folders hold when read back.

    Every run writes to a folder of its own, so nothing of an earlier one mixes in.
    """
    out_dir = out_dir or new_export(spark, folder)
    history = company_history(spark, folder)
    export_history_csv(history, out_dir)
    return history_folders(spark, out_dir, history.schema)


def new_export(spark: SparkSession, folder: str) -> str:
    store = store_of(spark, folder)
    return f"{store.root}/{store.new_folder('exports/company_history')}"
