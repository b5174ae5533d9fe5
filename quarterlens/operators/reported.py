"""Reported figures across filings: restatements, single-quarter amounts, breakdowns by axis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import div
from quarterlens.functions.tasks import task_count
from quarterlens.rules.concepts import EXACT_TAGS, INSTANT_KPIS
from quarterlens.rules.contracts import PARTITION_COLUMN

Q = PARTITION_COLUMN

FACT = ["company_id", "financial_tag", "report_date", "quarters", "unit"]

# One 'axis=member' pair, with or without a closing semicolon.
ONE_PAIR = r"\A([^=;]+)=([^;]+);?\z"

# Days between the ends of two successive year-to-date periods.
QUARTER_DAYS = (80, 100)


def _empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) == ""


def reported_facts(filings: DataFrame, facts: DataFrame, tasks: int) -> DataFrame:
    """Each whole-entity fact with the first and the last filing that gives it.

    A filing listed several times counts once, by its earliest acceptance; one
    never accepted is left out. A filing that gives a fact several different
    values doesn't count for that fact. ``first`` and ``last`` are structs of
    ``accepted``, ``filing_id`` and ``value``.

    Rows are dealt to ``tasks`` tasks twice: by filing, then by company and element.
    Few facts repeat within a filing, so none are combined before.
    """
    once = (
        filings.where("accepted is not null")
        .repartition(tasks, "filing_id")
        .groupBy("filing_id")
        .agg(F.min(F.struct("accepted", "company_id")).alias("taken"))
        .select("filing_id", "taken.accepted", "taken.company_id")
    )
    whole = facts.where(_empty("segment") & _empty("co_registrant")).where(
        "report_date is not null and reported_value is not null"
    )
    given = (
        whole.select("filing_id", *FACT[1:], "reported_value")
        .repartition(tasks, "filing_id")
        .join(once, "filing_id")
        .groupBy("filing_id", "accepted", *FACT)
        .agg(F.min("reported_value").alias("value"), F.max("reported_value").alias("most"))
        .where("value = most")
    )
    filing = F.struct("accepted", "filing_id", "value")
    return given.repartition(tasks, "company_id", "financial_tag").groupBy(*FACT).agg(
        F.count("*").alias("filings"), F.min(filing).alias("first"), F.max(filing).alias("last")
    )


def restated_facts(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts whose last filing gives another value than the first one."""
    first, last = F.col("first.value"), F.col("last.value")
    return reported_facts(filings, facts, task_count(facts)).where(first != last).select(
        *FACT,
        "filings",
        F.col("first.filing_id").alias("first_filing_id"),
        first.alias("first_value"),
        F.col("last.filing_id").alias("last_filing_id"),
        last.alias("last_value"),
        (100 * div(last - first, F.abs(first))).alias("change_pct"),
    )


def standalone_quarter_flows(filings: DataFrame, facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Single-quarter amounts: as reported, else the difference of two year-to-date amounts.

    Of a fact reported several times, the last filing's value counts. The
    shorter period must end about a quarter earlier; only reported amounts are
    subtracted. The window spans one company's dates for one element.
    """
    amounts = facts.where("quarters between 1 and 4 and not contains(lower(unit), 'shares')")
    flows = reported_facts(filings, amounts, tasks or task_count(facts))
    dates = flows.groupBy("company_id", "financial_tag", "unit", "report_date").agg(
        *[F.max(F.when(F.col("quarters") == n, F.col("last.value"))).alias(f"over_{n}") for n in range(1, 5)]
    )
    least, most = QUARTER_DAYS
    earlier = (
        Window.partitionBy("company_id", "financial_tag", "unit")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-most, -least)
    )
    derived = [F.col(f"over_{n}") - F.last(f"over_{n - 1}", ignorenulls=True).over(earlier) for n in range(2, 5)]
    return dates.select(
        "company_id",
        "financial_tag",
        "unit",
        "report_date",
        F.coalesce("over_1", *derived).alias("amount"),
        F.when(F.col("over_1").isNotNull(), "reported").otherwise("derived").alias("basis"),
    ).where("amount is not null")


def trailing_year_kpis(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Each flow KPI over the twelve months up to every report date, whatever the fiscal calendar.

    The amount of an element is its annual figure, or else the sum of four
    successive single quarters. Of the elements that stand for a KPI, the one
    listed first among those with an amount counts.
    """
    rows = [(tag, kpi, i) for kpi, tags in EXACT_TAGS.items() if kpi not in INSTANT_KPIS for i, tag in enumerate(tags)]
    elements = F.broadcast(facts.sparkSession.createDataFrame(rows, "financial_tag string, kpi string, place int"))
    tasks = task_count(facts)
    facts = facts.join(elements.select("financial_tag").distinct(), "financial_tag", "left_semi")
    date = ["company_id", "financial_tag", "unit", "report_date"]
    annual = reported_facts(filings, facts.where("quarters = 4 and not contains(lower(unit), 'shares')"), tasks)

    least, most = QUARTER_DAYS
    before = Window.partitionBy(*date[:3]).orderBy(F.unix_date("report_date")).rangeBetween(-most, -least)
    quarters = standalone_quarter_flows(filings, facts, tasks).withColumn("total", F.col("amount"))
    for _ in range(3):  # each adds the sum up to the latest date about a quarter earlier
        quarters = quarters.withColumn("total", F.col("amount") + F.last("total").over(before))

    amounts = annual.select(*date, F.col("last.value").alias("annual"), F.lit(None).cast("double").alias("total")).union(
        quarters.where("total is not null").select(*date, F.lit(None).cast("double"), "total")
    )
    amounts = amounts.groupBy(*date).agg(F.max("annual").alias("annual"), F.max("total").alias("total"))
    basis = F.when(F.col("annual").isNotNull(), "annual").otherwise("quarters")
    choice = F.struct("place", "financial_tag", F.coalesce("annual", "total").alias("amount"), basis.alias("basis"))
    chosen = amounts.join(elements, "financial_tag").groupBy("company_id", "unit", "report_date", "kpi").agg(F.min(choice).alias("c"))
    return chosen.select("company_id", "unit", "report_date", "kpi", "c.amount", "c.financial_tag", "c.basis")


def segment_breakdown(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Current figures of each filing by the members of one axis, with their share of the whole.

    Figures broken down by several axes at once are left out. Of several values
    for one member, or for the whole, the greatest counts.

    Facts and filings are dealt by filing once, which serves all steps.
    """
    tasks = task_count(facts)
    periods = filings.repartition(tasks, Q, "filing_id").groupBy(Q, "filing_id").agg(F.collect_set("report_period").alias("periods"))
    figure = [Q, "filing_id", "financial_tag", "taxonomy_version", "quarters", "unit"]
    whole = _empty("segment")
    current = (
        facts.where(_empty("co_registrant") & (whole | F.col("segment").rlike(ONE_PAIR)))
        .where("reported_value is not null")
        .repartition(tasks, Q, "filing_id")
        .join(periods, [Q, "filing_id"])
        .where(F.array_contains("periods", F.col("report_date")))
    )
    members = current.groupBy(
        *figure,
        F.when(~whole, F.regexp_extract("segment", ONE_PAIR, 1)).alias("axis"),
        F.when(~whole, F.regexp_extract("segment", ONE_PAIR, 2)).alias("member"),
    ).agg(F.max("reported_value").alias("value"))
    total = F.max(F.when(F.col("axis").isNull(), F.col("value"))).over(Window.partitionBy(*figure))
    return (
        members.withColumn("total", total)
        .where("axis is not null")
        .withColumn("share_pct", 100 * div("value", "total"))
    )
