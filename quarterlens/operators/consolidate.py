"""KPI consolidation: from tagged facts to one row of 18 KPIs per company and period.

Plan shape, all quarters and companies in one lazy plan:

1. Tag map: the distinct (source_quarter, tag) pairs of whole-entity facts
   resolved through four tiers. It holds one row per mapped element, so it is
   small next to the facts, which are reduced to mapped ones before any join
   that may shuffle them.
2. Parent, current-period facts: a filter on facts and an equi-join to filings
   on (source_quarter, filing_id, report_date = report_period).
3. Best fact per filing and KPI, chosen with ``min`` over an ordered struct.
   That is an aggregate, so a hot filing or element is pre-reduced on the map
   side instead of being sorted whole in one task.
4. Pivot to one row per filing, derive missing items from accounting
   identities, then keep the best filing per (company_name, report_period),
   again with a struct ``max`` aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.columns import contains_any, phrase_match
from quarterlens.rules.concepts import (
    EXACT_TAGS,
    FORM_RANKS,
    GUARD_WORDS,
    INSTANT_KPIS,
    KPIS,
    OTHER_FORM_RANK,
    PATTERN_PRIORITY,
    PATTERN_RULES,
    PRESENTATION_PRIORITY,
    PRESENTATION_RULES,
    TAGGED_KPIS,
    TAXONOMY_PRIORITY,
    TAXONOMY_RULES,
)
from quarterlens.rules.contracts import PARTITION_COLUMN

Q = PARTITION_COLUMN

FILING_COLUMNS = [
    "filing_id",
    "company_id",
    "company_name",
    "fiscal_year",
    "fiscal_period",
    "form_type",
    "report_period",
]

PANEL_COLUMNS = FILING_COLUMNS + [Q] + KPIS


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


# ---------------------------------------------------------------- K1, K2


def parent_current_facts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Whole-entity facts dated at their filing's report period, with filing columns.

    A filing listed twice in ``filings`` yields two rows per fact. Facts that are
    mapped already keep their KPI.
    """
    parent = facts.filter(_blank(F.col("segment")) & _blank(F.col("co_registrant"))).select(
        Q, "filing_id", "financial_tag", "taxonomy_version", "report_date", "quarters", "unit", "reported_value",
        *[c for c in ("kpi", "tag_priority") if c in facts.columns],
    )
    f = filings.select(
        F.col(Q).alias("_q"),
        F.col("filing_id").alias("_fid"),
        "company_id",
        F.trim(F.col("company_name")).alias("company_name"),
        "fiscal_year",
        "fiscal_period",
        "form_type",
        "report_period",
    )
    joined = parent.join(
        f,
        (parent[Q] == f["_q"]) & (parent["filing_id"] == f["_fid"]) & (parent["report_date"] == f["report_period"]),
        "inner",
    )
    return joined.drop("_q", "_fid")


# ---------------------------------------------------------------- K3-K6


def exact_tag_table(spark) -> DataFrame:
    """The fixed list of standard element names: (financial_tag, kpi, tag_priority)."""
    rows = [(tag, kpi, i) for kpi, tags in EXACT_TAGS.items() for i, tag in enumerate(tags)]
    return spark.createDataFrame(rows, "financial_tag string, kpi string, tag_priority bigint")


def _rule_index(conditions: list[Column]) -> Column:
    expr = None
    for i, cond in enumerate(conditions):
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _kpi_of_index(index: Column, kpis: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(k) for k in kpis]), index + 1)


def presentation_label_matches(presentation: DataFrame) -> DataFrame:
    """(source_quarter, financial_tag, kpi) from statement-line labels, first rule wins."""
    label = F.col("presentation_label")
    stmt = F.col("statement_type")
    conds = [stmt.isin(*types) & phrase_match(label, phrases) for _, types, phrases in PRESENTATION_RULES]
    kpis = [k for k, _, _ in PRESENTATION_RULES]
    idx = _rule_index(conds)
    return (
        presentation.select(Q, "financial_tag", idx.alias("_rule"))
        .filter(F.col("_rule").isNotNull())
        .groupBy(Q, "financial_tag")
        .agg(F.min("_rule").alias("_rule"))
        .select(Q, "financial_tag", _kpi_of_index(F.col("_rule"), kpis).alias("kpi"))
    )


def taxonomy_label_matches(taxonomy: DataFrame) -> DataFrame:
    """(source_quarter, financial_tag, kpi) from taxonomy labels of any version, first rule wins."""
    label = F.col("label")
    conds = [phrase_match(label, phrases) for _, phrases in TAXONOMY_RULES]
    kpis = [k for k, _ in TAXONOMY_RULES]
    idx = _rule_index(conds)
    return (
        taxonomy.select(Q, "financial_tag", idx.alias("_rule"))
        .filter(F.col("_rule").isNotNull())
        .groupBy(Q, "financial_tag")
        .agg(F.min("_rule").alias("_rule"))
        .select(Q, "financial_tag", _kpi_of_index(F.col("_rule"), kpis).alias("kpi"))
    )


def _any_of(strings: list[str]) -> str:
    return "(?i)" + "|".join(re.escape(w) for w in strings)


def _first_rule(tag: Column, rules: list) -> Column:
    low = F.lower(tag)
    expr = None
    for kpi, _guarded, mode, strings in rules:
        hit = low.isin(*[w.lower() for w in strings]) if mode == "equals" else tag.rlike(_any_of(strings))
        expr = F.when(hit, F.lit(kpi)) if expr is None else expr.when(hit, F.lit(kpi))
    return expr


def pattern_kpi(tag: Column) -> Column:
    """KPI an element name points to by the ordered name rules, NULL when none matches.

    The guard is tested once: a guarded name can only match unguarded rules.
    """
    guarded = F.coalesce(tag.rlike(_any_of(GUARD_WORDS)), F.lit(False))
    unguarded_rules = [r for r in PATTERN_RULES if not r[1]]
    return F.when(guarded, _first_rule(tag, unguarded_rules)).otherwise(_first_rule(tag, PATTERN_RULES))


def fallback_tag_matches(facts: DataFrame) -> DataFrame:
    """(financial_tag, kpi) for the distinct element names of the facts, by name rules alone."""
    tags = facts.select(F.trim(F.col("financial_tag")).alias("financial_tag")).distinct()
    return tags.select("financial_tag", pattern_kpi(F.col("financial_tag")).alias("kpi")).filter(
        F.col("kpi").isNotNull()
    )


def resolve_tags(df: DataFrame, presentation: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add kpi, tag_priority and tier to rows keyed by (source_quarter, financial_tag).

    Exact and name-pattern tiers depend on the element name alone: the first
    is a broadcast lookup in a fixed 103-row table, the second a column
    expression. Only the two label tiers need the (quarter, element) label
    matches, which hold one row per matched element and stay small. Rows that
    map to no KPI keep a NULL kpi.
    """
    spark = df.sparkSession
    exact = F.broadcast(
        exact_tag_table(spark).select(
            "financial_tag", F.col("kpi").alias("_exact_kpi"), F.col("tag_priority").alias("_exact_pri")
        )
    )
    pres = presentation_label_matches(presentation).withColumnRenamed("kpi", "_pres_kpi")
    tax = taxonomy_label_matches(taxonomy).withColumnRenamed("kpi", "_tax_kpi")
    m = (
        df.join(exact, "financial_tag", "left")
        .join(pres, [Q, "financial_tag"], "left")
        .join(tax, [Q, "financial_tag"], "left")
        .withColumn("_pat_kpi", pattern_kpi(F.col("financial_tag")))
    )
    kpi = F.coalesce("_exact_kpi", "_pres_kpi", "_tax_kpi", "_pat_kpi")
    priority = (
        F.when(F.col("_exact_kpi").isNotNull(), F.col("_exact_pri"))
        .when(F.col("_pres_kpi").isNotNull(), F.lit(PRESENTATION_PRIORITY))
        .when(F.col("_tax_kpi").isNotNull(), F.lit(TAXONOMY_PRIORITY))
        .when(F.col("_pat_kpi").isNotNull(), F.lit(PATTERN_PRIORITY))
        .cast("bigint")
    )
    tier = (
        F.when(F.col("_exact_kpi").isNotNull(), F.lit("exact"))
        .when(F.col("_pres_kpi").isNotNull(), F.lit("presentation"))
        .when(F.col("_tax_kpi").isNotNull(), F.lit("taxonomy"))
        .when(F.col("_pat_kpi").isNotNull(), F.lit("pattern"))
    )
    return (
        m.withColumn("kpi", kpi)
        .withColumn("tag_priority", priority)
        .withColumn("tier", tier)
        .drop("_exact_kpi", "_exact_pri", "_pres_kpi", "_tax_kpi", "_pat_kpi")
    )


def kpi_tag_map(candidates: DataFrame, presentation: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Resolve distinct (source_quarter, financial_tag) candidates to a KPI through four tiers.

    Output: source_quarter, financial_tag, kpi, tag_priority, tier; unmapped tags drop.
    """
    cand = candidates.select(Q, "financial_tag").distinct()
    return (
        resolve_tags(cand, presentation, taxonomy)
        .filter(F.col("kpi").isNotNull())
        .select(Q, "financial_tag", "kpi", "tag_priority", "tier")
    )


# ---------------------------------------------------------------- K7-K9


def parent_tags(facts: DataFrame) -> DataFrame:
    """Distinct (source_quarter, financial_tag) of whole-entity facts: the element vocabulary.

    A pruned scan with map-side distinct; its size is the number of elements
    in use per quarter, not the number of facts.
    """
    parent = facts.filter(_blank(F.col("segment")) & _blank(F.col("co_registrant")))
    return parent.select(Q, "financial_tag").distinct()


def other_tag_map(facts: DataFrame, presentation: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The tag map of the elements in use that are not among the standard names."""
    exact = F.broadcast(exact_tag_table(facts.sparkSession).select("financial_tag"))
    others = parent_tags(facts).join(exact, "financial_tag", "left_anti")
    return kpi_tag_map(others, presentation, taxonomy).select(Q, "financial_tag", "kpi", "tag_priority")


def mapped_facts(facts: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Facts with the KPI of their element; unmapped facts and wrong durations drop.

    The hot elements of a release are the standard names (a tenth of all
    facts can carry one of them), and the exact tier resolves exactly those:
    they are matched with a broadcast of the fixed 103-row name table, so no
    shuffle is ever keyed by a hot element. The remaining facts (extension
    and other non-standard elements, whose keys are spread) are matched with
    ``tag_map``, see ``other_tag_map``.
    """
    exact = F.broadcast(exact_tag_table(facts.sparkSession))
    standard = facts.join(exact, "financial_tag", "inner")
    others = facts.join(exact.select("financial_tag"), "financial_tag", "left_anti")
    m = standard.unionByName(others.join(tag_map, [Q, "financial_tag"], "inner"))
    keep = F.when(F.col("kpi").isin(*INSTANT_KPIS), F.col("quarters") == 0).otherwise(F.col("quarters") > 0)
    return m.filter(F.coalesce(keep, F.lit(False)))


def scored_facts(
    filings: DataFrame, facts: DataFrame, presentation: DataFrame, taxonomy: DataFrame, tag_map: DataFrame | None = None
) -> DataFrame:
    """Parent, current-period facts that stand for a KPI, with their duration score.

    ``tag_map`` is the ``other_tag_map`` of these tables, if it was made before.
    """
    tag_map = other_tag_map(facts, presentation, taxonomy) if tag_map is None else tag_map
    q = F.col("quarters")
    annual_form = F.col("form_type").eqNullSafe("10-K")
    score = (
        F.when(F.col("kpi").isin(*INSTANT_KPIS), F.lit(0))
        .when((q == 4) & annual_form, F.lit(0))
        .when((q == 1) & ~annual_form, F.lit(0))
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    return parent_current_facts(mapped_facts(facts, tag_map), filings).withColumn("duration_score", score)


def _choice() -> Column:
    """Ordered struct: lower is better. NULL values sort after any value."""
    return F.struct(
        F.col("duration_score").alias("duration_score"),
        F.col("tag_priority").alias("tag_priority"),
        F.col("quarters").alias("quarters"),
        F.col("financial_tag").alias("financial_tag"),
        F.col("unit").alias("unit"),
        F.col("reported_value").isNull().alias("value_missing"),
        F.col("reported_value").alias("reported_value"),
    )


def best_kpi_facts(scored: DataFrame) -> DataFrame:
    """One fact per (source_quarter, filing_id, kpi): best duration, then element rank."""
    best = scored.groupBy(Q, "filing_id", "kpi").agg(F.min(_choice()).alias("b"))
    return best.select(
        Q,
        "filing_id",
        "kpi",
        "b.financial_tag",
        "b.quarters",
        "b.unit",
        "b.reported_value",
        "b.duration_score",
        "b.tag_priority",
    )


def filing_kpi_values(scored: DataFrame) -> DataFrame:
    """One row per filing with the best value of each of the 17 tagged KPIs.

    Choosing and pivoting happen in one aggregate keyed by filing.
    """
    aggs = [F.min(F.when(F.col("kpi") == k, _choice())).alias(k) for k in TAGGED_KPIS]
    wide = scored.groupBy(Q, "filing_id").agg(*aggs)
    return wide.select(Q, "filing_id", *[F.col(f"{k}.reported_value").alias(k) for k in TAGGED_KPIS])


# ---------------------------------------------------------------- K10-K14


def derive_items(df: DataFrame) -> DataFrame:
    """Fill NULL income, balance and earnings items from their identities, in order."""
    c = F.col
    steps = [
        ("gross_profit", c("revenue") - F.coalesce(c("cost_of_revenue"), F.lit(0.0))),
        ("cost_of_revenue", c("revenue") - c("gross_profit")),
        ("revenue", c("gross_profit") + c("cost_of_revenue")),
        ("equity", c("total_assets") - c("total_liabilities")),
        ("total_liabilities", c("total_assets") - c("equity")),
        ("total_assets", c("total_liabilities") + c("equity")),
    ]
    for name, expr in steps:
        df = df.withColumn(name, F.coalesce(c(name), expr))
    ebitda = F.coalesce(c("operating_income") + F.coalesce(c("depreciation_amortization"), F.lit(0.0)), c("net_income"))
    df = df.withColumn("ebitda", ebitda)
    df = df.withColumn("income_before_tax", F.coalesce(c("income_before_tax"), c("operating_income"), c("net_income")))
    return df


def filing_rows(filings: DataFrame) -> DataFrame:
    """Distinct filing-column combinations per (source_quarter, filing_id)."""
    return filings.select(
        Q,
        "filing_id",
        "company_id",
        F.trim(F.col("company_name")).alias("company_name"),
        "fiscal_year",
        "fiscal_period",
        "form_type",
        "report_period",
    ).distinct()


def filing_kpi_rows(
    filings: DataFrame, facts: DataFrame, presentation: DataFrame, taxonomy: DataFrame, tag_map: DataFrame | None = None
) -> DataFrame:
    """One wide row of 18 KPIs per filing (and distinct filing-column combination)."""
    values = filing_kpi_values(scored_facts(filings, facts, presentation, taxonomy, tag_map))
    rows = filing_rows(filings).join(values, [Q, "filing_id"], "inner")
    rows = rows.select(*FILING_COLUMNS, Q, *TAGGED_KPIS, F.lit(None).cast("double").alias("ebitda"))
    return derive_items(rows).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- K16-K18


def kpi_count(cols: list[str] | None = None) -> Column:
    cols = cols or KPIS
    total = F.lit(0)
    for k in cols:
        total = total + F.col(k).isNotNull().cast("int")
    return total.cast("bigint")


def form_rank(form: Column) -> Column:
    up = F.upper(form)
    expr = None
    for words, rank in FORM_RANKS:
        cond = contains_any(up, words)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_FORM_RANK)).cast("bigint")


def filing_completeness(rows: DataFrame) -> DataFrame:
    return rows.select(
        Q, "filing_id", "company_name", kpi_count().alias("kpi_count"), form_rank(F.col("form_type")).alias("form_rank")
    )


def filing_rank() -> Column:
    """Ordered struct of a whole panel row: of a company and period's rows, the greatest stands in the panel.

    Order: most KPIs, lowest form rank, greatest filing_id, greatest
    source_quarter; remaining columns break any tie deterministically.
    """
    others = [c for c in PANEL_COLUMNS if c not in ("company_name", "report_period", "filing_id", Q)]
    return F.struct(
        kpi_count().alias("_n"),
        (-form_rank(F.col("form_type"))).alias("_r"),
        F.col("filing_id").alias("filing_id"),
        F.col(Q).alias(Q),
        *[F.col(c).alias(c) for c in others],
    )


def dedupe_filings(rows: DataFrame) -> DataFrame:
    """Keep one row per (company_name, report_period), the one that ranks first (``filing_rank``)."""
    best = rows.groupBy("company_name", "report_period").agg(F.max(filing_rank()).alias("b"))
    return best.select(
        *[F.col(f"b.{c}").alias(c) if c not in ("company_name", "report_period") else F.col(c) for c in PANEL_COLUMNS]
    )


def consolidate(filings: DataFrame, facts: DataFrame, presentation: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The KPI panel: one row per (company_name, report_period) over all release quarters."""
    return dedupe_filings(filing_kpi_rows(filings, facts, presentation, taxonomy))


def consolidation_summary(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows before and after deduplication and the number of named companies."""
    before = rows.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.lit(None).cast("bigint").alias("c"), F.lit(True).alias("is_before")
    )
    after = panel.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col("company_name")).alias("c")).select(
        "n", "c", F.lit(False).alias("is_before")
    )
    both = before.unionByName(after).agg(
        F.max(F.when(F.col("is_before"), F.col("n"))).alias("rows_before"),
        F.max(F.when(~F.col("is_before"), F.col("n"))).alias("rows_kept"),
        F.max(F.when(~F.col("is_before"), F.col("c"))).alias("companies"),
    )
    return both.select(
        "rows_before", "rows_kept", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"), "companies"
    )
