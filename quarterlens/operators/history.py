"""The panel over time: what it said at any past moment, and where company names fail to tell companies apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.operators.consolidate import PANEL_COLUMNS, dedupe_filings, filing_rank
from quarterlens.rules.contracts import PARTITION_COLUMN

Q = PARTITION_COLUMN
ENTRY = ["company_name", "report_period"]


def panel_versions(rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Every version of each panel row with the time during which it held.

    A per-filing row counts from its filing's first acceptance; rows without one
    or without a company name are left out. A row takes over when it ranks above
    all rows known before, so a replaced row never returns. Rows that become
    known at the same moment compete at once. ``valid_to`` is NULL for the
    present version.
    """
    accepted = filings.groupBy(Q, "filing_id").agg(F.min("accepted").alias("valid_from")).where("valid_from is not null")
    known = rows.where("company_name is not null").join(accepted, [Q, "filing_id"])
    # One row per moment first, so that repeated filings don't widen the window.
    moments = known.groupBy(*ENTRY, "valid_from").agg(F.max(filing_rank()).alias("row"))
    entry = Window.partitionBy(*ENTRY).orderBy("valid_from")
    before = F.max("row").over(entry.rowsBetween(Window.unboundedPreceding, -1))
    taken = moments.withColumn("before", before).where("before is null or row > before")
    columns = [c for c in PANEL_COLUMNS if c not in ENTRY]
    return taken.select(
        *ENTRY,
        F.row_number().over(entry).cast("bigint").alias("version"),
        "valid_from",
        F.lead("valid_from").over(entry).alias("valid_to"),
        *[F.col(f"row.{c}").alias(c) for c in columns],
    )


def company_identity_conflicts(rows: DataFrame) -> DataFrame:
    """Companies with several names, and names of several companies, from per-filing rows.

    ``periods_lost`` counts the company's report periods under that name whose
    panel row is another company's.
    """
    named = rows.where("company_name is not null")
    periods = named.select("company_id", *ENTRY).distinct()
    kept = dedupe_filings(named).select(*ENTRY, F.col("company_id").alias("kept_id"))
    pairs = periods.join(kept, ENTRY, "left").groupBy("company_id", "company_name").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count("report_period").alias("periods"),
        F.count_if(F.col("kept_id") != F.col("company_id")).alias("periods_lost"),
    )
    names = pairs.groupBy("company_id").agg(F.count("*").alias("names"))
    companies = pairs.groupBy("company_name").agg(F.count("*").alias("companies"))
    return pairs.join(names, "company_id").join(companies, "company_name").where("names > 1 or companies > 1").select(
        "company_id", "company_name", "names", "companies", "first_period", "last_period", "periods", "periods_lost"
    )
