"""Company analytics over the KPI panel, for every company at once.

Per-company questions (latest filing, previous filing, growth) use windows
partitioned by company_name. The panel holds one row per company and report
period, so a window partition is bounded by the number of distinct report
periods, however large the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import formatting as fmt
from quarterlens.functions.columns import contains_any, div, one_if_missing
from quarterlens.operators.coverage import zero_fill
from quarterlens.rules.concepts import FINANCIAL_WORDS, FUND_WORDS, IFRS_FORM_WORDS, SHELL_WORDS



def _by_period() -> Window:
    return Window.partitionBy("company_name").orderBy("report_period")


def _latest_first() -> Window:
    return Window.partitionBy("company_name").orderBy(F.col("report_period").desc())


CORE_ITEMS = ["revenue", "cost_of_revenue", "receivables", "payables", "inventory", "capex"]


def company_directory(analysable: DataFrame) -> DataFrame:
    """Distinct analysable company names with their number of panel rows."""
    return analysable.groupBy("company_name").agg(F.count(F.lit(1)).alias("filings"))


def with_previous(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add prev_<col> from the company's row just before, by report_period."""
    return df.select("*", *[F.lag(c).over(_by_period()).alias(f"prev_{c}") for c in cols])


def latest_rows(df: DataFrame, prev_cols: list[str] | None = None) -> DataFrame:
    """Each company's latest row, optionally with prev_<col> from the row before it."""
    cols = ["*"]
    if prev_cols:
        cols += [F.lead(c).over(_latest_first()).alias(f"prev_{c}") for c in prev_cols]
    ranked = df.select(*cols, F.row_number().over(_latest_first()).alias("_rn"))
    return ranked.filter(F.col("_rn") == 1).drop("_rn")


def latest_filings(analysable: DataFrame) -> DataFrame:
    rows = latest_rows(analysable, ["filing_id", "report_period"])
    return rows.select("company_name", "filing_id", "report_period", "prev_filing_id", "prev_report_period")


# ---------------------------------------------------------------- classes


def entity_class(name: Column, form: Column, inventory: Column) -> Column:
    n = F.upper(name)
    f = F.upper(form)
    return (
        F.when(contains_any(n, FUND_WORDS), F.lit("fund"))
        .when(contains_any(f, IFRS_FORM_WORDS), F.lit("ifrs"))
        .when(contains_any(n, SHELL_WORDS), F.lit("shell"))
        .when(contains_any(n, FINANCIAL_WORDS), F.lit("financial"))
        .when(inventory.isNull(), F.lit("service"))
        .otherwise(F.lit("standard"))
    )


def classify_entities(unfilled: DataFrame) -> DataFrame:
    """Entity class of each company from its latest row, before the zero fill."""
    latest = latest_rows(unfilled)
    return latest.select(
        "company_name",
        "report_period",
        entity_class(F.col("company_name"), F.col("form_type"), F.col("inventory")).alias("entity_class"),
    )


def explain_missing_items(unfilled: DataFrame) -> DataFrame:
    """Core items missing from each company's latest filing and the likely reason."""
    latest = latest_rows(unfilled)
    cls = entity_class(F.col("company_name"), F.col("form_type"), F.col("inventory"))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CORE_ITEMS]))
    reason = (
        F.when(F.size("missing_items") == 0, F.lit("complete"))
        .when(F.col("entity_class").isin("fund", "ifrs", "shell", "financial"), F.col("entity_class"))
        .when((F.size("missing_items") == 1) & (F.col("missing_items")[0] == "inventory"), F.lit("service"))
        .otherwise(F.lit("non-standard disclosure"))
    )
    return (
        latest.select("company_name", cls.alias("entity_class"), missing.alias("missing_items"))
        .withColumn("reason", reason)
    )


# ---------------------------------------------------------------- ratios


def margin(num: str, revenue: str = "revenue") -> Column:
    """100 × num / revenue; NULL when revenue is NULL or 0 or num is NULL."""
    return div(num, revenue) * 100


def fcf_column() -> Column:
    """OCF − capex, or 0 when either is NULL (company page convention)."""
    return F.coalesce(F.col("operating_cash_flow") - F.col("capex"), F.lit(0.0))


def ratio_columns() -> list[Column]:
    ebitda0 = F.coalesce(F.col("ebitda"), F.lit(0.0))
    fcf = fcf_column()
    return [
        margin("gross_profit").alias("gross_margin"),
        margin("ebitda").alias("ebitda_margin"),
        margin("net_income").alias("net_margin"),
        div("total_liabilities", "equity").alias("debt_to_equity"),
        fcf.alias("fcf"),
        (div(fcf, ebitda0) * 100).alias("fcf_conversion"),
    ]


def with_ratios(df: DataFrame) -> DataFrame:
    return df.select("*", *ratio_columns())


def derived_ratios(analysable: DataFrame) -> DataFrame:
    return with_ratios(analysable).select(
        "company_name", "report_period", "gross_margin", "ebitda_margin", "net_margin", "debt_to_equity", "fcf",
        "fcf_conversion",
    )


HISTORY_COLUMNS = [
    "company_name", "period", "fiscal_label", "revenue", "gross_margin", "ebitda_margin", "net_margin",
    "total_assets", "total_liabilities", "equity", "debt_to_equity", "operating_cash_flow", "fcf", "fcf_conversion",
]


def fiscal_label() -> Column:
    return F.concat(F.lit("FY"), F.col("fiscal_year").cast("string"), F.lit(" "), F.col("fiscal_period"))


def company_history(analysable: DataFrame) -> DataFrame:
    """The thirteen history columns of the company page, one row per panel row."""
    r = with_ratios(analysable)
    return r.select(
        "company_name",
        F.date_format("report_period", "yyyy-MM-dd").alias("period"),
        fiscal_label().alias("fiscal_label"),
        "revenue", "gross_margin", "ebitda_margin", "net_margin", "total_assets", "total_liabilities", "equity",
        "debt_to_equity", "operating_cash_flow", "fcf", "fcf_conversion",
    )


def growth(cur: Column, prev: Column) -> Column:
    """100 × (cur − prev) / |prev|; NULL when either is NULL or prev is 0."""
    return div(cur - prev, F.abs(prev)) * 100


def period_growth(analysable: DataFrame) -> DataFrame:
    """Net income growth of each row against the company's previous row."""
    w = with_previous(analysable, ["net_income"])
    g = growth(F.col("net_income"), F.col("prev_net_income"))
    return w.select("company_name", "report_period", g.alias("net_income_growth")).withColumn(
        "favourable", F.col("net_income_growth") >= 0
    )


def return_on_equity() -> Column:
    return F.coalesce(F.col("net_income") / one_if_missing("equity") * 100, F.lit(0.0))


def dupont_columns() -> list[Column]:
    r = one_if_missing("revenue")
    a = one_if_missing("total_assets")
    e = one_if_missing("equity")
    return [
        F.coalesce(F.col("net_income") / r * 100, F.lit(0.0)).alias("net_margin"),
        (r / a).alias("asset_turnover"),
        (a / e).alias("equity_multiplier"),
        return_on_equity().alias("roe"),
    ]


def dupont_analysis(analysable: DataFrame) -> DataFrame:
    return latest_rows(analysable).select("company_name", "report_period", *dupont_columns())


def sloan_pct() -> Column:
    ni, ocf = F.col("net_income"), F.col("operating_cash_flow")
    return div(ni - ocf, "total_assets") * 100


def sloan_status(pct: Column) -> Column:
    return (
        F.when(pct.isNull(), F.lit("INSUFFICIENT DATA"))
        .when(pct > 10, F.lit("ACCRUAL WARNING"))
        .when(pct < -10, F.lit("CASH ACCRETIVE"))
        .otherwise(F.lit("SAFE"))
    )


def sloan_accruals(analysable: DataFrame) -> DataFrame:
    latest = latest_rows(analysable).select("company_name", "report_period", sloan_pct().alias("sloan_pct"))
    return latest.withColumn("status", sloan_status(F.col("sloan_pct")))


def _alerts_frame(analysable: DataFrame) -> DataFrame:
    """Latest row per company with the previous row's revenue, operating income and gross margin."""
    base = analysable.select(
        "*",
        margin("gross_profit").alias("_gm"),
        (F.col("revenue") - F.col("operating_income")).alias("_opex"),
    )
    latest = latest_rows(base, ["revenue", "_opex", "_gm"])
    rev_g = growth(F.col("revenue"), F.col("prev_revenue"))
    opex_g = growth(F.col("_opex"), F.col("prev__opex"))
    compression = F.col("_gm").isNotNull() & F.col("prev__gm").isNotNull() & (F.col("_gm") < F.col("prev__gm"))
    return latest.select(
        "company_name",
        rev_g.alias("revenue_growth"),
        opex_g.alias("opex_growth"),
        F.coalesce(compression, F.lit(False)).alias("_compression"),
        (F.col("prev__gm") - F.col("_gm")).alias("_drop"),
    )


def operating_alerts(analysable: DataFrame) -> DataFrame:
    f = _alerts_frame(analysable)
    leverage = F.coalesce(F.col("opex_growth") > F.col("revenue_growth"), F.lit(False))
    contraction = F.coalesce(F.col("revenue_growth") < 0, F.lit(False))
    alerts = F.array_compact(
        F.array(
            F.when(F.col("_compression"), F.lit("gross_margin_compression")),
            F.when(leverage, F.lit("negative_operating_leverage")),
            F.when(contraction, F.lit("sales_contraction")),
        )
    )
    return f.select(
        "company_name",
        "revenue_growth",
        "opex_growth",
        F.when(F.col("_compression"), F.col("_drop")).alias("margin_drop"),
        alerts.alias("alerts"),
    ).withColumn("alert_count", F.size("alerts").cast("bigint"))


def _strengths_concerns(df: DataFrame) -> DataFrame:
    """Strength and concern lists from sloan status, roe, leverage, EBITDA margin and alerts."""
    st = F.col("sloan_status")
    roe, de, em = F.col("roe"), F.col("debt_to_equity"), F.col("ebitda_margin")

    def flag(cond: Column, name: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    strengths = F.array_compact(
        F.array(
            flag(st == "SAFE", "high_earnings_quality"),
            flag(roe > 15, "strong_roe"),
            flag(de < 0.5, "low_leverage"),
            flag(em > 20, "strong_ebitda_margin"),
        )
    )
    concerns = F.concat(
        F.array_compact(
            F.array(
                flag(st == "ACCRUAL WARNING", "earnings_quality_warning"),
                flag(roe < 5, "low_roe"),
                flag(de > 1.5, "high_leverage"),
                flag(em < 5, "low_ebitda_margin"),
            )
        ),
        F.coalesce(F.col("alerts"), F.array().cast("array<string>")),
    )
    return df.withColumn(
        "strengths", F.when(F.size(strengths) == 0, F.array(F.lit("stable_baseline"))).otherwise(strengths)
    ).withColumn("concerns", F.when(F.size(concerns) == 0, F.array(F.lit("no_major_alerts"))).otherwise(concerns))


def company_report(unfilled: DataFrame) -> DataFrame:
    """Company page for every analysable company: class, ratios, returns, quality, alerts, lists.

    Input is the analysable panel before the zero fill: the entity class reads
    inventory as reported, every other measure the zero-filled row. One window
    pass finds each company's latest and previous rows; every measure is then
    a projection of that single row.
    """
    analysable = zero_fill(unfilled.withColumn("_inventory_reported", F.col("inventory")))
    base = analysable.select(
        "*",
        margin("gross_profit").alias("_gm"),
        (F.col("revenue") - F.col("operating_income")).alias("_opex"),
    )
    latest = latest_rows(base, ["revenue", "_opex", "_gm"])
    rev_g = growth(F.col("revenue"), F.col("prev_revenue"))
    opex_g = growth(F.col("_opex"), F.col("prev__opex"))
    compression = F.coalesce(
        F.col("_gm").isNotNull() & F.col("prev__gm").isNotNull() & (F.col("_gm") < F.col("prev__gm")), F.lit(False)
    )
    alerts = F.array_compact(
        F.array(
            F.when(compression, F.lit("gross_margin_compression")),
            F.when(F.coalesce(opex_g > rev_g, F.lit(False)), F.lit("negative_operating_leverage")),
            F.when(F.coalesce(rev_g < 0, F.lit(False)), F.lit("sales_contraction")),
        )
    )
    inv = F.col("_inventory_reported")
    roe = dupont_columns()[3]
    sp = sloan_pct()
    row = latest.select(
        "company_name",
        "report_period",
        entity_class(F.col("company_name"), F.col("form_type"), inv).alias("entity_class"),
        *ratio_columns(),
        roe,
        sp.alias("sloan_pct"),
        alerts.alias("alerts"),
    )
    row = row.withColumn("sloan_status", sloan_status(F.col("sloan_pct"))).withColumn(
        "alert_count", F.size("alerts").cast("bigint")
    )
    row = _strengths_concerns(row)
    return row.select(
        "company_name", "report_period", "entity_class", "gross_margin", "ebitda_margin", "net_margin",
        "debt_to_equity", "fcf", "fcf_conversion", "roe", "sloan_pct", "sloan_status", "alert_count", "strengths",
        "concerns",
    )


def strengths_concerns(unfilled: DataFrame) -> DataFrame:
    return company_report(unfilled).select("company_name", "strengths", "concerns")


def statement_series(analysable: DataFrame) -> DataFrame:
    """Chart data in long form: income, cash flow and capital structure series per period."""
    fcf = F.col("operating_cash_flow") - F.col("capex")
    wide = analysable.select(
        "company_name", "report_period", "revenue", "gross_profit", "net_income", "operating_cash_flow",
        (-F.col("capex")).alias("capex_outflow"), fcf.alias("free_cash_flow"), "total_liabilities", "equity",
    )
    names = ["revenue", "gross_profit", "net_income", "operating_cash_flow", "capex_outflow", "free_cash_flow",
             "total_liabilities", "equity"]
    return wide.unpivot(["company_name", "report_period"], names, "series", "value")


def peer_comparison(requests: DataFrame, history_latest: DataFrame) -> DataFrame:
    """Latest history row of both companies named in each request, side by side."""
    fields = ["report_period", "fiscal_label", "revenue", "gross_margin", "ebitda_margin", "net_margin",
              "total_assets", "total_liabilities", "equity", "debt_to_equity", "fcf_conversion"]

    def side(suffix: str) -> DataFrame:
        return history_latest.select(
            F.col("company_name").alias(f"_name_{suffix}"), *[F.col(f).alias(f"{f}_{suffix}") for f in fields]
        )

    a, b = side("a"), side("b")
    out = requests.join(a, requests["company_a"] == a["_name_a"], "left").join(
        b, requests["company_b"] == b["_name_b"], "left"
    )
    cols = ["request_id", "company_a", "company_b"]
    for f in fields:
        cols += [f"{f}_a", f"{f}_b"]
    return out.select(*cols)


def latest_history(analysable: DataFrame) -> DataFrame:
    """Latest panel row per company with the company-history measures and a date column."""
    r = with_ratios(latest_rows(analysable))
    return r.select(
        "company_name", "report_period", fiscal_label().alias("fiscal_label"), "revenue", "gross_margin",
        "ebitda_margin", "net_margin", "total_assets", "total_liabilities", "equity", "debt_to_equity",
        "fcf_conversion",
    )


# ---------------------------------------------------------------- overview


def company_overview(analysable: DataFrame) -> DataFrame:
    """The headline figures of each company's latest filing, as display text."""
    roe = return_on_equity()
    return latest_rows(with_ratios(analysable)).select(
        "company_name",
        "report_period",
        *[fmt.money(F.col(c)).alias(c) for c in ("total_assets", "revenue")],
        *[fmt.percent(F.col(c)).alias(c) for c in ("gross_margin", "ebitda_margin", "net_margin")],
        fmt.multiple(F.col("debt_to_equity")).alias("debt_to_equity"),
        fmt.percent(F.col("fcf_conversion")).alias("fcf_conversion"),
        fmt.signed_percent(sloan_pct()).alias("sloan"),
        F.when(roe == 0, fmt.NA).otherwise(fmt.percent(roe, 2)).alias("roe"),
    )
