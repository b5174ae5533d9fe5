"""KPI coverage of the panel: how often each company leaves each KPI empty.

Everything here is a grouped aggregate keyed by company, with map-side
partial aggregation, or a filter and top-k over the one-row-per-company
coverage table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.rules.concepts import KPIS, SPARSE_KPI_LIMIT, ZERO_FILL_ITEMS


def coverage_profile(panel: DataFrame) -> DataFrame:
    """Per named company: rows, per-KPI missing counts and percentages, always/partly missing lists."""
    named = panel.filter(F.col("company_name").isNotNull())
    aggs = [F.count(F.lit(1)).alias("total_filings")]
    aggs += [F.count_if(F.col(k).isNull()).alias(f"{k}_missing_count") for k in KPIS]
    g = named.groupBy("company_name").agg(*aggs)
    total = F.col("total_filings")
    exprs = [F.col("company_name"), total]
    for k in KPIS:
        cnt = F.col(f"{k}_missing_count")
        exprs += [cnt, F.bround(cnt * 100.0 / total, 2).alias(f"{k}_missing_pct")]
    always = F.array_compact(F.array(*[F.when(F.col(f"{k}_missing_count") == total, F.lit(k)) for k in KPIS]))
    partly = F.array_compact(
        F.array(
            *[
                F.when((F.col(f"{k}_missing_count") > 0) & (F.col(f"{k}_missing_count") < total), F.lit(k))
                for k in KPIS
            ]
        )
    )
    return g.select(
        *exprs,
        F.size(always).cast("bigint").alias("fully_missing_kpis_count"),
        always.alias("always_missing"),
        partly.alias("partially_missing"),
    )


def _first_by_name(rows: DataFrame, k: int, cols: list[str]) -> DataFrame:
    """First k rows by company_name.

    row_number with a filter plans as a per-partition top-k ahead of the single
    final task, so only k rows per partition move.
    """
    w = Window.orderBy("company_name")
    return rows.select(*cols, F.row_number().over(w).alias("_rn")).filter(F.col("_rn") <= k).drop("_rn")


def coverage_buckets(coverage: DataFrame, bucket: str) -> DataFrame:
    """Companies of one coverage bucket: 'empty' (18 always missing), 'high' (15+) or 'complete' (0)."""
    n = F.col("fully_missing_kpis_count")
    base = ["company_name", "total_filings", "fully_missing_kpis_count"]
    if bucket in ("empty", "complete"):
        rows = coverage.filter(n == (len(KPIS) if bucket == "empty" else 0)).select(*base)
        size = rows.agg(F.count(F.lit(1))).scalar()
        listed = rows if bucket == "empty" else _first_by_name(rows, 30, base)
        return listed.select(F.lit(bucket).alias("bucket"), *base, size.alias("group_size"))
    if bucket == "high":
        rows = coverage.filter(n >= SPARSE_KPI_LIMIT).select(*base)
        # One row per missing count (at most four), so the lookup is bounded.
        sizes = rows.groupBy("fully_missing_kpis_count").agg(F.count(F.lit(1)).alias("group_size"))
        w = Window.partitionBy("fully_missing_kpis_count").orderBy("company_name")
        top = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 10).drop("_rn")
        return top.join(F.broadcast(sizes), "fully_missing_kpis_count").select(
            F.lit("high").alias("bucket"), *base, "group_size"
        )
    raise ValueError(f"unknown bucket {bucket!r}; use empty, high or complete")


def search_companies(coverage: DataFrame, query: str, limit: int = 15) -> DataFrame:
    """Companies whose name matches a regular expression, whatever the case of any letter; first 15 by name."""
    pattern = "(?iu)" + query.strip().upper()
    hits = coverage.filter(F.col("company_name").rlike(pattern)).select("company_name", "total_filings")
    count = hits.agg(F.count(F.lit(1))).scalar()
    return _first_by_name(hits, limit, ["company_name", "total_filings"]).select(
        "company_name", "total_filings", count.alias("match_count")
    )


def kpi_status(coverage: DataFrame) -> DataFrame:
    """One row per company and KPI with its missing count, percentage and status."""
    stack = ", ".join(f"'{k}', {k}_missing_count, {k}_missing_pct" for k in KPIS)
    long = coverage.selectExpr(
        "company_name", "total_filings", f"stack({len(KPIS)}, {stack}) as (kpi, missing_count, missing_pct)"
    )
    status = (
        F.when(F.col("missing_count") == F.col("total_filings"), F.lit("always missing"))
        .when(F.col("missing_count") > 0, F.lit("partially missing"))
        .otherwise(F.lit("complete"))
    )
    return long.select("company_name", "kpi", "missing_count", "missing_pct", status.alias("status"))


def sparse_company_filter(panel: DataFrame) -> DataFrame:
    """Panel rows of named companies with fewer than 15 KPIs missing in every row."""
    named = panel.filter(F.col("company_name").isNotNull())
    w = Window.partitionBy("company_name")
    empty_kpis = F.lit(0)
    for k in KPIS:
        empty_kpis = empty_kpis + (F.count(F.col(k)).over(w) == 0).cast("int")
    return named.withColumn("_empty", empty_kpis).filter(F.col("_empty") < SPARSE_KPI_LIMIT).drop("_empty")


def zero_fill(df: DataFrame) -> DataFrame:
    """Treat unreported receivables, inventory, payables and capex as zero."""
    return df.fillna(0.0, subset=ZERO_FILL_ITEMS)


def analysable_companies(panel: DataFrame) -> DataFrame:
    return zero_fill(sparse_company_filter(panel))


def missing_values_report(coverage: DataFrame) -> DataFrame:
    """Which KPIs each company of a coverage table misses always, in part (with the share) and never."""
    total = F.col("total_filings")

    def listed(condition, text) -> Column:
        return F.array_compact(F.array(*[F.when(condition(F.col(f"{k}_missing_count")), text(k)) for k in KPIS]))

    def share(k: str) -> Column:
        return F.format_string(
            f"{k}: missing in %s/%s filings (%s%%)",
            *[F.col(c).cast("string") for c in (f"{k}_missing_count", "total_filings", f"{k}_missing_pct")],
        )

    return coverage.select(
        "company_name",
        "total_filings",
        listed(lambda n: n == total, F.lit).alias("always_missing"),
        listed(lambda n: (n > 0) & (n < total), share).alias("partially_missing"),
        listed(lambda n: n == 0, F.lit).alias("complete"),
    )
