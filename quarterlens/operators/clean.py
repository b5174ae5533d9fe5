"""Cleaning projections: column names, trimming and typing of release tables.

Every step is a per-row projection, so cleaning never shuffles and never
drops or adds a row. Raw tables may carry text or already-typed columns;
both are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.functions.columns import date_of_trimmed, number_of_trimmed, strip_text, timestamp_of_trimmed
from quarterlens.rules.contracts import CLEAN_COLUMNS, CONTRACTS, PARTITION_COLUMN, TableContract

_INTEGER_TEXT = r"^[+-]?[0-9]+$"



def normalize_name(name: str) -> str:
    """Strip, turn each single space into '_', lower-case. Runs are not collapsed."""
    return name.strip().replace(" ", "_").lower()


def clean_name(name: str, table: str) -> str:
    """The clean column name of a raw column of the given table."""
    norm = normalize_name(name)
    return CONTRACTS[table].renames.get(norm, norm)


def normalize_column_names(df: DataFrame, table: str) -> DataFrame:
    """Rename every column to its clean name; columns without a rename keep the normalised form."""
    return df.toDF(*[clean_name(c, table) for c in df.columns])


def column_name_map(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and raw column with its clean name."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, c, clean_name(c, t)) for t, df in tables.items() for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, raw_column string, clean_column string")


def missing_columns(df: DataFrame, contract: TableContract) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in contract.required if c not in present)


def unexpected_columns(df: DataFrame, contract: TableContract) -> list[str]:
    required = set(contract.required)
    return sorted(c for c in df.columns if c not in required and c != PARTITION_COLUMN)


def require_contract(df: DataFrame, table: str) -> None:
    """Raise when the renamed table lacks a contract column."""
    missing = missing_columns(df, CONTRACTS[table])
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _parsed(df: DataFrame, name: str, contract: TableContract) -> Column:
    """Second step: type one column from its trimmed text (or cast a typed column)."""
    c = F.col(name)
    text = _is_text(df, name)
    if name in contract.dates:
        return date_of_trimmed(c) if text else c.cast("date")
    if name in contract.timestamps:
        return timestamp_of_trimmed(c) if text else c.cast("timestamp")
    if name in contract.integers:
        if text:
            return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))
        if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            return c.try_cast("bigint")
        return c.cast("bigint")
    if name in contract.numerics and name not in contract.text_numerics:
        return number_of_trimmed(c) if text else c.cast("double")
    return c


def _finished(name: str, contract: TableContract) -> Column:
    """Third step: NaN and infinities of parsed numbers become NULL."""
    c = F.col(name)
    if name in contract.numerics and name not in contract.text_numerics and name not in contract.integers:
        return F.when(F.abs(c) < F.lit(float("inf")), c)
    return c


def clean_table(raw: DataFrame, table: str, check: bool = True, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Rename, trim and type one release table.

    Three projections: trim every text column, type each column from its
    trimmed text, then turn NaN and infinities into NULL. Each expensive
    expression (trim, pattern test, parse) is evaluated once per value;
    Spark keeps the projections apart rather than repeat them, and still
    runs all three in one generated pipeline.

    Contract columns come back in the table's clean order, absent optional
    ones as NULL; other columns pass through after them (trimmed when text,
    untouched when named in ``passthrough``).
    """
    contract = CONTRACTS[table]
    df = normalize_column_names(raw, table)
    if check:
        require_contract(df, table)
    keep = set(passthrough)
    trimmed = df.select(
        *[(strip_text(c) if _is_text(df, c) and c not in keep else F.col(c)).alias(c) for c in df.columns]
    )
    typed = trimmed.select(*[(F.col(c) if c in keep else _parsed(df, c, contract)).alias(c) for c in df.columns])
    order = CLEAN_COLUMNS[table]
    out: list[Column] = []
    for name in order:
        if name in df.columns:
            out.append(_finished(name, contract).alias(name))
        else:
            out.append(F.lit(None).cast(_default_type(name, contract)).alias(name))
    extras = [F.col(c) for c in df.columns if c not in order]
    return typed.select(*out, *extras)


def _default_type(name: str, contract: TableContract) -> T.DataType:
    if name in contract.dates:
        return T.DateType()
    if name in contract.timestamps:
        return T.TimestampType()
    if name in contract.integers:
        return T.LongType()
    if name in contract.numerics and name not in contract.text_numerics:
        return T.DoubleType()
    return T.StringType()


def clean_filings(sub: DataFrame) -> DataFrame:
    return clean_table(sub, "sub")


def clean_facts(num: DataFrame) -> DataFrame:
    return clean_table(num, "num")


def clean_taxonomy(tag: DataFrame) -> DataFrame:
    return clean_table(tag, "tag")


def clean_presentation(pre: DataFrame) -> DataFrame:
    return clean_table(pre, "pre")


def renamed_raw(raw: DataFrame, table: str) -> DataFrame:
    """Raw values under clean names, neither trimmed nor typed (the 'raw' stage)."""
    return normalize_column_names(raw, table)
