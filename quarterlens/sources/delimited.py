"""Headed delimited text, read with every field as text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUARTER_IN_PATH = r"([0-9]{4}[qQ][0-9])/[^/]*$"


def read_text_tables(spark: SparkSession, paths: list[str], sep: str = "\t") -> DataFrame:
    """Read headed text files of one table whose columns may differ in order, case and presence.

    Every field stays text, so the table contract decides on types. Quotes are
    plain text; an empty field, or one that a file lacks, is NULL; an empty line
    is no row. Tasks read parts of files: each file's first line is found in one
    pass, and the other lines are matched to it in a second one. Only the
    distinct column names come to the driver. Without a ``source_quarter``
    column, the quarter is that of the file's folder (``2023q1/num.txt``).
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    first = lines.where("block = 0").withColumn("place", F.monotonically_increasing_id())
    headers = first.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    name = lambda c: F.lower(F.regexp_replace(c, r"^[\s\x{FEFF}]+|\s+$", ""))
    headers = headers.withColumn("columns", F.transform(F.split("header", re.escape(sep)), name))
    names = sorted(r[0] for r in headers.select(F.explode("columns")).distinct().collect() if r[0])
    rows = lines.join(headers, "file").where("value != '' and value != header")
    fields = rows.select("file", "columns", F.split("value", re.escape(sep), -1).alias("fields"))
    field = lambda c: F.nullif(F.get("fields", (F.array_position("columns", c) - 1).cast("int")), F.lit(""))
    quarter = [] if "source_quarter" in names else [
        F.nullif(F.lower(F.regexp_extract("file", QUARTER_IN_PATH, 1)), F.lit("")).alias("source_quarter")
    ]
    return fields.select(*[field(c).alias(c) for c in names], *quarter)
