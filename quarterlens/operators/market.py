"""Market rankings: quarter-on-quarter movers, steadiest companies, snapshots.

The calendar of observed quarters is tiny (one row per calendar quarter in
the data), so it is the only side ever broadcast here; its size is bounded
by the time span, not by the number of rows. All eight metrics are ranked in
one plan by unpivoting the metric columns first, and every top-10 is a
``row_number`` filter that Spark plans as a per-partition group limit, so
only ten rows per metric and partition reach the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import div, quarter_label
from quarterlens.functions.formatting import compact, multiple, percent
from quarterlens.rules.contracts import PARTITION_COLUMN

RANK_METRICS = [
    "revenue",
    "gross_margin_pct",
    "ebitda_margin_pct",
    "net_margin_pct",
    "roa_pct",
    "ocf",
    "fcf",
    "debt_to_equity",
]

SNAPSHOT_METRICS = [
    "revenue", "gross_profit", "ebitda", "net_income", "total_assets", "total_liabilities", "equity", "ocf", "fcf",
    "gross_margin_pct", "ebitda_margin_pct", "net_margin_pct", "roa_pct", "debt_to_equity",
]


def market_metrics(analysable: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Margins, ROA, leverage, cash flows and calendar quarter of every analysable panel row, after columns to ``keep``."""
    return analysable.select(
        *(keep or []),
        "company_name",
        "report_period",
        quarter_label("report_period").alias("quarter_label"),
        "revenue", "gross_profit", "ebitda", "net_income", "total_assets", "total_liabilities", "equity",
        (div("gross_profit", "revenue") * 100).alias("gross_margin_pct"),
        (div("ebitda", "revenue") * 100).alias("ebitda_margin_pct"),
        (div("net_income", "revenue") * 100).alias("net_margin_pct"),
        (div("net_income", "total_assets") * 100).alias("roa_pct"),
        div("total_liabilities", "equity").alias("debt_to_equity"),
        (F.col("operating_cash_flow") - F.col("capex")).alias("fcf"),
        F.col("operating_cash_flow").alias("ocf"),
    )


# ---------------------------------------------------------------- calendar


def _labels(df: DataFrame) -> DataFrame:
    """Distinct non-NULL quarter labels of ``df``."""
    return df.select("quarter_label").filter(F.col("quarter_label").isNotNull()).distinct()


def quarter_calendar(metrics: DataFrame, current: str | None = None, prior: str | None = None) -> DataFrame:
    """Observed quarter labels, newest first, with current, prior and trailing-four flags.

    current defaults to the newest label; prior to the newest label before
    current, else the second-newest, else current itself. All of it is
    window arithmetic over the distinct labels, one row per calendar quarter,
    so the metrics are scanned once and no scalar subquery re-runs them.
    """
    labels = _labels(metrics)
    desc = Window.orderBy(F.col("quarter_label").desc())
    everything = Window.partitionBy(F.lit(1))
    label = F.col("quarter_label")
    cal = labels.withColumn("position", F.row_number().over(desc).cast("bigint"))
    cal = cal.withColumn("_cur", F.lit(current) if current is not None else F.max(label).over(everything))
    if prior is not None:
        cal = cal.withColumn("_pri", F.lit(prior))
    else:
        before = F.max(F.when(label < F.col("_cur"), label)).over(everything)
        second = F.max(F.when(F.col("position") == 2, label)).over(everything)
        cal = cal.withColumn("_pri", F.coalesce(before, second, F.col("_cur")))
    at_or_before = label <= F.col("_cur")
    running = F.sum(at_or_before.cast("int")).over(desc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cal.select(
        "quarter_label",
        "position",
        (label == F.col("_cur")).alias("is_current"),
        (label == F.col("_pri")).alias("is_prior"),
        (at_or_before & (running <= 4)).alias("in_trailing"),
    )


def _long_metrics(metrics: DataFrame, names: list[str]) -> DataFrame:
    return metrics.select("company_name", "quarter_label", *names).unpivot(
        ["company_name", "quarter_label"], names, "metric", "value"
    )


def _delta(metric: Column, cur: Column, prior: Column) -> Column:
    growth = (cur - prior) / F.abs(prior) * 100
    return F.when(metric == "revenue", F.least(F.greatest(growth, F.lit(-999.0)), F.lit(999.0))).otherwise(cur - prior)


def _qualifies(metric: Column, cur: Column, prior: Column) -> Column:
    base = cur.isNotNull() & prior.isNotNull()
    return base & F.when(metric == "revenue", F.abs(prior) > 1000).otherwise(F.lit(True))


def _quarter_means(metrics: DataFrame, names: list[str]) -> DataFrame:
    """(metric, company_name, quarter_label, mean): one grouped aggregate with map-side combining.

    The calendar is then derived from these means, so both branches of a
    ranking plan read the same exchange and the input is computed once.
    """
    return (
        _long_metrics(metrics, names)
        .groupBy("metric", "company_name", "quarter_label")
        .agg(F.avg("value").alias("mean"))
    )


def _deltas_long(metrics: DataFrame, names: list[str], current: str | None, prior: str | None) -> DataFrame:
    """(metric, company_name, current_value, prior_value, delta) for the chosen quarter pair."""
    means = _quarter_means(metrics, names)
    cal = quarter_calendar(means, current, prior).filter(F.col("is_current") | F.col("is_prior"))
    flags = F.broadcast(cal.select("quarter_label", "is_current", "is_prior"))
    g = means.join(flags, "quarter_label").groupBy("metric", "company_name").agg(
        F.max(F.when(F.col("is_current"), F.col("mean"))).alias("current_value"),
        F.max(F.when(F.col("is_prior"), F.col("mean"))).alias("prior_value"),
    )
    cur, pri, m = F.col("current_value"), F.col("prior_value"), F.col("metric")
    return g.filter(_qualifies(m, cur, pri)).withColumn("delta", _delta(m, cur, pri))


def quarter_deltas(metrics: DataFrame, metric: str, current: str | None = None, prior: str | None = None) -> DataFrame:
    """Per company, the change of one metric between the current and the prior quarter."""
    if metric not in RANK_METRICS:
        raise ValueError(f"metric must be one of {RANK_METRICS}")
    return _deltas_long(metrics, [metric], current, prior).select(
        "company_name", "current_value", "prior_value", "delta"
    )


def quarter_deltas_all_pairs(metrics: DataFrame) -> DataFrame:
    """Changes of all eight metrics for every company and every quarter that has an older one.

    Each quarter mean appears twice, once as the current value of its own
    quarter and once as the prior value of the next newer quarter; one
    grouped aggregate then pairs them, with no self-join.
    """
    means = _quarter_means(metrics, RANK_METRICS)
    labels = _labels(means)
    nxt = labels.withColumn("next_label", F.lead("quarter_label").over(Window.orderBy("quarter_label")))
    as_prior = means.join(F.broadcast(nxt), "quarter_label").filter(F.col("next_label").isNotNull()).select(
        "metric", "company_name", F.col("next_label").alias("quarter_label"), F.lit(None).cast("double").alias("cur"),
        F.col("mean").alias("pri"),
    )
    as_current = means.select("metric", "company_name", "quarter_label", F.col("mean").alias("cur"),
                              F.lit(None).cast("double").alias("pri"))
    paired = as_current.unionByName(as_prior).groupBy("metric", "quarter_label", "company_name").agg(
        F.max("cur").alias("current_value"), F.max("pri").alias("prior_value")
    )
    cur, pri, m = F.col("current_value"), F.col("prior_value"), F.col("metric")
    return paired.filter(_qualifies(m, cur, pri)).select(
        "metric", "quarter_label", "company_name", "current_value", "prior_value", _delta(m, cur, pri).alias("delta")
    )


def _consistency_long(metrics: DataFrame, names: list[str], current: str | None) -> DataFrame:
    means = _quarter_means(metrics, names)
    cal = quarter_calendar(means, current).filter(F.col("in_trailing")).select("quarter_label")
    per_q = means.join(F.broadcast(cal), "quarter_label")
    per_c = per_q.groupBy("metric", "company_name").agg(
        F.count("mean").alias("_n"),
        F.avg(F.abs("mean")).alias("_level"),
        F.stddev_samp("mean").alias("std_dev"),
    )
    threshold = F.when(F.col("metric") == "revenue", F.lit(1e5)).otherwise(F.lit(0.01))
    return per_c.filter((F.col("_n") == 4) & (F.col("_level") > threshold) & F.col("std_dev").isNotNull()).select(
        "metric", "company_name", "std_dev"
    )


def metric_consistency(metrics: DataFrame, metric: str, current: str | None = None) -> DataFrame:
    """Sample standard deviation of a company's quarter means over the trailing four quarters."""
    if metric not in RANK_METRICS:
        raise ValueError(f"metric must be one of {RANK_METRICS}")
    return _consistency_long(metrics, [metric], current).select("company_name", "std_dev")


def _top10(df: DataFrame, value: str, ascending: bool) -> DataFrame:
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy("metric").orderBy(order, F.col("company_name").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= 10)


def top_rising_companies(metrics: DataFrame) -> DataFrame:
    """Ten largest quarter-on-quarter changes for each of the eight metrics."""
    d = _deltas_long(metrics, RANK_METRICS, None, None)
    return _top10(d, "delta", ascending=False).select("metric", "rank", "company_name", "delta")


def top_consistent_companies(metrics: DataFrame) -> DataFrame:
    """Ten steadiest companies over the trailing four quarters for each of the eight metrics."""
    c = _consistency_long(metrics, RANK_METRICS, None)
    return _top10(c, "std_dev", ascending=True).select("metric", "rank", "company_name", "std_dev")


def top_revenue_growth(metrics: DataFrame) -> DataFrame:
    """Ten companies with the highest quarter-on-quarter revenue growth."""
    d = _deltas_long(metrics, ["revenue"], None, None)
    return _top10(d, "delta", ascending=False).select("rank", "company_name", "current_value", "prior_value", "delta")


def market_overview(metrics: DataFrame) -> DataFrame:
    """Rising and consistent top-ten lists for all eight metrics in one result."""
    rising = top_rising_companies(metrics).select(
        F.lit("rising").alias("mode"), "metric", "rank", "company_name", F.col("delta").alias("value")
    )
    steady = top_consistent_companies(metrics).select(
        F.lit("consistent").alias("mode"), "metric", "rank", "company_name", F.col("std_dev").alias("value")
    )
    return rising.unionByName(steady)


def company_snapshot(metrics: DataFrame, quarter: str | None = None, companies: DataFrame | None = None) -> DataFrame:
    """Each company's mean of fourteen market figures in one calendar quarter.

    ``companies`` optionally restricts the rows to the names in its company_name column.
    """
    rows = metrics.filter(F.col("quarter_label") == quarter) if quarter is not None else metrics
    if companies is not None:
        rows = rows.join(companies.select("company_name").distinct(), "company_name", "left_semi")
    snap = rows.groupBy("company_name", "quarter_label").agg(*[F.avg(c).alias(c) for c in SNAPSHOT_METRICS])
    if quarter is not None:
        return snap
    current = quarter_calendar(metrics).filter(F.col("is_current")).select("quarter_label")
    # The calendar has one row per calendar quarter: a bounded broadcast.
    return snap.join(F.broadcast(current), "quarter_label", "left_semi").select(
        "company_name", "quarter_label", *SNAPSHOT_METRICS
    )


# ---------------------------------------------------------------- matrix

MONEY = ["revenue", "gross_profit", "ebitda", "net_income", "total_assets", "total_liabilities", "equity", "ocf", "fcf"]
PERCENT = ["gross_margin_pct", "ebitda_margin_pct", "net_margin_pct", "roa_pct"]
SIGNED = ["net_income", "gross_profit", "ebitda", "ocf", "fcf"] + PERCENT
STOP_WORDS = ["INC", "INC.", "CORP", "CORP.", "LLC", "LTD", "LTD.", "CO.", "CO", "PLC", "GROUP", "HOLDINGS", "HOLDING"]


def title_case(text: Column) -> Column:
    """Capitalise each letter that follows a non-letter and lower-case the rest ("O'Neil 3M")."""
    chars = F.split(text, "")
    previous = F.concat(F.array(F.lit(" ")), F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))))
    cased = F.zip_with(
        chars, previous, lambda c, p: F.when(p.rlike(r"\p{L}"), F.lower(c)).otherwise(F.upper(c))
    )
    return F.array_join(cased, "")


def short_name(name: Column) -> Column:
    """Up to three words of the name without legal suffixes, title-cased."""
    words = F.split(F.trim(name), r"\s+")
    kept = F.filter(words, lambda w: ~F.upper(w).isin(*STOP_WORDS))
    chosen = F.when(F.size(kept) == 0, words).otherwise(kept)
    return title_case(F.array_join(F.slice(chosen, 1, 3), " "))


def _cell_text(metric: Column, value: Column) -> Column:
    return (
        F.when(metric.isin(*MONEY), compact(value))
        .when(metric.isin(*PERCENT), percent(value))
        .otherwise(multiple(value))
    )


def _cell_signal(metric: Column, value: Column) -> Column:
    signed = (
        F.when(value > 0, F.lit("good")).when(value < 0, F.lit("bad")).otherwise(F.lit("neutral"))
    )
    leverage = F.when(value > 2, F.lit("bad")).when(value < 0.5, F.lit("good")).otherwise(F.lit("neutral"))
    return (
        F.when(value.isNull(), F.lit("neutral"))
        .when(metric.isin(*SIGNED), signed)
        .when(metric == "debt_to_equity", leverage)
        .otherwise(F.lit("neutral"))
    )


def metric_matrix(ranked: DataFrame, snapshot: DataFrame, rank_metric: str | None = None) -> DataFrame:
    """Metric-by-company cells for a ranked list of companies.

    ``ranked`` has rank, company_name and optionally delta; ``snapshot`` is a
    company_snapshot. Output is long: one row per rank and metric (plus a
    'delta' row per company when ranked carries deltas), with the compact
    display text, a good/bad/neutral signal and the short company name.
    A company with no snapshot row shows '—'; a NULL value 'N/A'.
    """
    snap = snapshot.select("company_name", *SNAPSHOT_METRICS).withColumn("_has_row", F.lit(True))
    joined = ranked.join(snap, "company_name", "left")
    cells = joined.unpivot(
        ["rank", "company_name", "_has_row"], SNAPSHOT_METRICS, "metric", "value"
    )
    m, v = F.col("metric"), F.col("value")
    out = cells.select(
        "rank",
        "company_name",
        short_name(F.col("company_name")).alias("short_name"),
        "metric",
        "value",
        F.when(F.col("_has_row").isNull(), F.lit("—")).otherwise(_cell_text(m, v)).alias("display"),
        F.when(F.col("_has_row").isNull(), F.lit("neutral")).otherwise(_cell_signal(m, v)).alias("signal"),
    )
    if "delta" in ranked.columns:
        higher_better = rank_metric != "debt_to_equity"
        d = F.col("delta")
        texts = {"ocf": compact(d), "fcf": compact(d), "debt_to_equity": multiple(d)}
        good = (d > 0) if higher_better else (d < 0)
        bad = (d < 0) if higher_better else (d > 0)
        text = F.concat(F.when(d > 0, "+").otherwise(""), texts.get(rank_metric, percent(d, 2)))
        delta_rows = ranked.select(
            "rank",
            "company_name",
            short_name(F.col("company_name")).alias("short_name"),
            F.lit("delta").alias("metric"),
            d.alias("value"),
            F.when(d.isNull(), F.lit("—")).otherwise(text).alias("display"),
            F.when(good, F.lit("good")).when(bad, F.lit("bad")).otherwise(F.lit("neutral")).alias("signal"),
        )
        out = delta_rows.unionByName(out)
    return out


# ---------------------------------------------------------------- industries


def industry_position(analysable: DataFrame, filings: DataFrame) -> DataFrame:
    """Each company's metrics against the median and ranks of its industry, per calendar quarter.

    The industry is the first two digits of the four-digit code that the row's
    filing carries; rows without a code are left out. The percentile is the
    share of the other companies that have a smaller value. A window holds the
    companies of one industry in one quarter.
    """
    codes = filings.groupBy(PARTITION_COLUMN, "filing_id").agg(F.floor(F.min("sic_code") / 100).alias("industry"))
    rows = analysable.join(codes.where("industry is not null"), [PARTITION_COLUMN, "filing_id"])
    values = (
        market_metrics(rows, keep=["industry"])
        .unpivot(["company_name", "quarter_label", "industry"], RANK_METRICS, "metric", "value")
        .where("value is not null")
        .groupBy("company_name", "quarter_label", "industry", "metric")
        .agg(F.avg("value").alias("value"))
    )
    peers = Window.partitionBy("quarter_label", "industry", "metric")
    companies = F.count("*").over(peers)
    smaller = F.rank().over(peers.orderBy("value")) - 1
    return values.select(
        "*",
        companies.alias("companies"),
        F.median("value").over(peers).alias("industry_median"),
        (100 * div(smaller, companies - 1)).alias("percentile"),
    )
