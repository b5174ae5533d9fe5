"""Release tables from landed text files whose headers differ from file to file.

Files come as rows of ``source_quarter``, ``table_name`` and ``content``. The
content is tab-separated text: a header line, then one line per row, ending in
LF or CRLF. Quotes are plain text, an empty or absent field is NULL and an empty
line is no row. Column names may vary in case, outer spaces and order.

A file is read whole or not at all: one that names an unknown table or lacks a
column of its table's contract is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.rules.contracts import CLEAN_COLUMNS, CONTRACTS, PARTITION_COLUMN

Q = PARTITION_COLUMN
LINE_BREAK = "\r?\n"


def header_columns(content: Column, table: str) -> Column:
    """The clean column names in a file's header line, in order."""
    renames = F.create_map(*[F.lit(name) for pair in CONTRACTS[table].renames.items() for name in pair])
    written = F.split(F.regexp_extract(content, r"^[^\r\n]*", 0), "\t")
    names = F.transform(written, lambda c: F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), " ", "_")))
    return F.transform(names, lambda name: F.coalesce(F.try_element_at(renames, name), name))


def with_header(files: DataFrame, table: str) -> DataFrame:
    """The files of one table with their ``columns`` and the contract's ``missing_columns``."""
    required = F.array(*[F.lit(c) for c in CONTRACTS[table].required if c != Q])
    return (
        files.where(F.col("table_name") == table)
        .withColumn(Q, F.lower(F.trim(Q)))
        .withColumn("content", F.coalesce("content", F.lit("")))
        .withColumn("columns", header_columns(F.col("content"), table))
        .withColumn("missing_columns", F.array_except(required, "columns"))
    )


def file_status(files: DataFrame) -> DataFrame:
    """Every file, without its content, with ``accepted`` and ``missing_columns`` (null for an unknown table)."""
    known = [with_header(files, table).drop("content", "columns") for table in CONTRACTS]
    unknown = files.where(~F.coalesce(F.col("table_name").isin(*CONTRACTS), F.lit(False))).drop("content")
    unknown = unknown.withColumn("missing_columns", F.lit(None).cast("array<string>"))
    every = reduce(DataFrame.unionByName, [*known, unknown])
    return every.withColumn("accepted", F.coalesce(F.size("missing_columns") == 0, F.lit(False)))


def table_rows(files: DataFrame, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of one table's accepted files, as text under clean names.

    A file delivered twice counts once. ``carry`` names columns of ``files`` that
    each row keeps; files that differ in them are different files. A file may come
    in blocks, each with the header line and a number (``block``); equal blocks of
    one file are different rows.
    """
    names = [c for c in CLEAN_COLUMNS[table] if c != Q]
    places = F.array(*[(F.array_position("columns", name) - 1).cast("int") for name in names])
    lines = F.split("content", LINE_BREAK)
    accepted = (
        with_header(files, table)
        .where(F.size("missing_columns") == 0)
        .withColumn("digest", F.sha2("content", 256))
        .dropDuplicates([Q, "digest", *carry, *{"block"}.intersection(files.columns)])
    )
    rows = (
        accepted.select(Q, *carry, places.alias("places"), F.explode(F.slice(lines, 2, F.size(lines))).alias("line"))
        .where("line != ''")
        .select(Q, *carry, "places", F.split("line", "\t", -1).alias("fields"))
    )
    # A column that the file lacks has place -1, where there is no field.
    field = lambda i: F.nullif(F.get("fields", F.get("places", F.lit(i))), F.lit(""))
    return rows.select(*[field(i).alias(name) for i, name in enumerate(names)], Q, *carry)
