"""Writers for exported reports and readers for exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.functions.tasks import task_count
from quarterlens.rules.concepts import KPIS

# A company has some ten rows, and making its folder takes longer than writing them.
EXPORT_ROWS_PER_TASK = 2_000


# Any text comes back as written: quotes are doubled, line breaks and outer spaces stay.
EXACT_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def company_slug(name: F.Column) -> F.Column:
    """Company name lower-cased with every space replaced by '_'."""
    return F.regexp_replace(F.lower(name), " ", "_")


def export_history_csv(history: DataFrame, out_dir: str) -> DataFrame:
    """One headed CSV folder per company slug (``company_slug=<slug>``), rows ordered by period.

    ``out_dir`` must not exist yet: an export never replaces earlier files.

    Rows are clustered by slug with one shuffle and sorted within each
    partition, so each folder's files come out in period order without a
    global sort. The tasks are as many as the rows ask for: by their bytes,
    Spark would leave thousands of folders to one task. Returns company_name, company_slug and rows written.
    """
    h = history.withColumn("company_slug", company_slug(F.col("company_name")))
    (
        h.repartition(task_count(h, EXPORT_ROWS_PER_TASK), "company_slug")
        .sortWithinPartitions("company_slug", "period", "company_name")
        .write.mode("errorifexists")
        .options(**EXACT_CSV, quoteAll="true")
        .partitionBy("company_slug")
        .csv(out_dir)
    )
    return h.groupBy("company_name", "company_slug").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def history_folders(spark: SparkSession, out_dir: str, history_schema: T.StructType) -> DataFrame:
    """What the folders of an export hold, read back from their files.

    Returns ``folder``, ``company_names`` (distinct, by code point), ``rows``,
    ``first_period`` and ``last_period``.
    """
    # With its type given, a slug of digits stays text.
    schema = T.StructType([*history_schema.fields, T.StructField("company_slug", T.StringType())])
    rows = spark.read.options(**EXACT_CSV, multiLine="true").schema(schema).csv(out_dir)
    # The history has no null names, but the reader takes an empty one for null.
    name, slug = (F.coalesce(c, F.lit("")) for c in ("company_name", "company_slug"))
    return rows.groupBy(F.concat(F.lit("company_slug="), slug).alias("folder")).agg(
        F.array_sort(F.collect_set(name)).alias("company_names"),
        F.count("*").alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


COVERAGE_SCHEMA = (
    "company_name string, total_filings bigint, "
    + ", ".join(f"{k}_missing_count bigint, {k}_missing_pct double" for k in KPIS)
    + ", fully_missing_kpis_count bigint, always_missing_kpis string, partially_missing_kpis string"
)
COVERAGE_LISTS = ("always_missing", "partially_missing")

def write_coverage_csv(coverage: DataFrame, path: str) -> None:
    """Coverage table as headed CSV with the KPI lists joined by ', ' in columns named ``..._kpis``."""
    lists = {f"{c}_kpis": F.array_join(c, ", ") for c in COVERAGE_LISTS}
    out = coverage.withColumns(lists).drop(*COVERAGE_LISTS)
    out.write.mode("errorifexists").options(**EXACT_CSV, quoteAll="true").csv(path)


def read_coverage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Coverage CSV back to a table; lists split on ', ', an empty field is an empty list."""
    df = spark.read.options(**EXACT_CSV, multiLine="true").schema(COVERAGE_SCHEMA).csv(path)
    empty = F.array().cast("array<string>")
    lists = {c: F.when(F.col(f"{c}_kpis") != "", F.split(f"{c}_kpis", ", ")).otherwise(empty) for c in COVERAGE_LISTS}
    # The table has no null names, but the reader takes an empty one for null.
    name = F.coalesce("company_name", F.lit(""))
    return df.withColumns({"company_name": name, **lists}).drop(*[f"{c}_kpis" for c in COVERAGE_LISTS])
