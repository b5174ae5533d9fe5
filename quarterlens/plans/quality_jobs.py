"""Data-quality jobs over the four release tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import clean as C
from quarterlens.operators import quality as V
from quarterlens.plans.store import store_of
from quarterlens.rules.contracts import CONTRACTS, PARTITION_COLUMN, TABLES
from quarterlens.sources.tables import read_raw_tables


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, folder)


def clean_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The clean tables of a folder, stored once per input (see panel_jobs.tables)."""
    from quarterlens.plans.panel_jobs import tables

    t = tables(spark, folder)
    return {"sub": t.filings, "num": t.facts, "tag": t.taxonomy, "pre": t.presentation}


def renamed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = raw_tables(spark, folder)
    return {name: C.renamed_raw(raw[name], name) for name in TABLES}


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return C.column_name_map(raw_tables(spark, folder))


def clean_filings(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_filings(raw_tables(spark, folder)["sub"])


def clean_facts(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_facts(raw_tables(spark, folder)["num"])


def clean_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_taxonomy(raw_tables(spark, folder)["tag"])


def clean_presentation(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_presentation(raw_tables(spark, folder)["pre"])


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return V.schema_check(raw_tables(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.null_profile(clean_tables(spark, folder))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return V.duplicate_rows(clean_tables(spark, folder))


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    return V.duplicate_keys(clean_tables(spark, folder))


def invalid_date_count(spark: SparkSession, folder: str) -> DataFrame:
    return V.invalid_dates(renamed_tables(spark, folder))


def invalid_numeric_count(spark: SparkSession, folder: str) -> DataFrame:
    return V.invalid_numerics(renamed_tables(spark, folder))


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.categorical_profile(clean_tables(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.cardinality_profile(clean_tables(spark, folder))


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.approx_cardinality_profile(clean_tables(spark, folder))


def narrow_numeric_types(spark: SparkSession, folder: str) -> DataFrame:
    return V.narrow_numeric_types(clean_tables(spark, folder))


def store_compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean tables with numbers in the narrowest types that hold them, and report what is stored.

    A column has one type over all release quarters, so that they read as one
    table. Returns each such column's type, rows, NULLs and range as read back.
    """
    clean, store = clean_tables(spark, folder), store_of(spark, folder)
    types: dict[str, dict[str, str]] = {name: {} for name in TABLES}
    for table, column, kind in V.narrow_numeric_types(clean, by=()).collect():  # a row per column
        if column != "report_file":  # letters in most releases
            types[table][column] = kind
    narrow = {name: df.withColumns({c: F.col(c).cast(kind) for c, kind in types[name].items()}) for name, df in clean.items()}
    changes = {name: store.write(f"compact/{name}", df, partition_by=[PARTITION_COLUMN]) for name, df in narrow.items()}
    store.commit(*changes.values())
    return reduce(DataFrame.union, [V.numeric_ranges(store.open(changes[t]), t, list(c)) for t, c in types.items() if c])


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """All checks before and after cleaning, kept as a stored table."""
    raw = raw_tables(spark, folder)
    complete = not any(C.missing_columns(df, CONTRACTS[name]) for name, df in renamed_tables(spark, folder).items())
    clean = clean_tables(spark, folder) if complete else None
    return store_of(spark, folder).publish("validation_report", V.validation_report(raw, clean))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.table_summary(clean_tables(spark, folder))


def filing_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return V.filing_id_duplicates(clean_tables(spark, folder)["sub"])


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = clean_tables(spark, folder)
    return V.orphan_child_rows(t["sub"], {"num": t["num"], "pre": t["pre"]})


def quarter_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity status per quarter, written next to the clean tables."""
    t = clean_tables(spark, folder)
    return store_of(spark, folder).publish("quarter_integrity", V.quarter_integrity(t["sub"], t["num"], t["pre"]))
