"""Reading release tables.

A release folder holds one table per name, either as Parquet (``sub.parquet``
file or folder) or as headed tab-separated text, in one file or in a folder per
release quarter (``2023q1/num.txt``). ``sub`` and ``num`` are required; ``pre``
and ``tag`` are optional and come back empty when absent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators.clean import clean_table
from quarterlens.rules.contracts import QUARTER_PATTERN
from quarterlens.sources.delimited import read_text_tables
from quarterlens.sources.files import exists, names_in

# Raw layout of each release table, for empty stand-ins of absent tables.
RAW_SCHEMAS = {
    "sub": (
        "adsh string, cik bigint, name string, sic bigint, countryba string, stprba string, cityba string, "
        "zipba string, bas1 string, bas2 string, fye string, form string, period string, fy bigint, fp string, "
        "filed string, accepted string, prevrpt bigint, countryinc string, stprinc string, instance string, "
        "source_quarter string"
    ),
    "num": (
        "adsh string, tag string, version string, ddate string, qtrs bigint, uom string, segments string, "
        "coreg string, value string, footnote string, source_quarter string"
    ),
    "tag": (
        "tag string, version string, custom bigint, abstract bigint, datatype string, iord string, crdr string, "
        "tlabel string, doc string, source_quarter string"
    ),
    "pre": (
        "adsh string, report bigint, line bigint, stmt string, inpth bigint, rfile string, tag string, "
        "version string, plabel string, negating bigint, source_quarter string"
    ),
}

OPTIONAL_TABLES = {"pre", "tag"}


def table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where a table lies in a folder: in one place, or as text in a folder per release quarter; empty when absent."""
    for candidate in (f"{name}.parquet", name, f"{name}.txt", f"{name}.tsv"):
        if exists(spark, f"{folder}/{candidate}"):
            return [f"{folder}/{candidate}"]
    quarters = [q for q in names_in(spark, folder) if re.match(QUARTER_PATTERN, q.strip())]
    texts = [f"{folder}/{q}/{name}.{kind}" for q in quarters for kind in ("txt", "tsv")]
    return [path for path in texts if exists(spark, path)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; an absent optional table is an empty DataFrame."""
    paths = table_paths(spark, folder, name)
    if not paths:
        if name in OPTIONAL_TABLES:
            return spark.createDataFrame([], RAW_SCHEMAS[name])
        raise FileNotFoundError(f"table {name} not found in {folder}")
    if paths[0].endswith((".txt", ".tsv")):
        return read_text_tables(spark, paths)
    return spark.read.parquet(*paths)


@dataclass
class ReleaseTables:
    """The four clean release tables of a folder."""

    filings: DataFrame
    facts: DataFrame
    taxonomy: DataFrame
    presentation: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in ("sub", "num", "tag", "pre")}


def read_clean_tables(spark: SparkSession, folder: str) -> ReleaseTables:
    """Raw tables of a folder, cleaned lazily (a projection over the scan)."""
    raw = read_raw_tables(spark, folder)
    return ReleaseTables(
        filings=clean_table(raw["sub"], "sub"),
        facts=clean_table(raw["num"], "num"),
        taxonomy=clean_table(raw["tag"], "tag"),
        presentation=clean_table(raw["pre"], "pre"),
    )


def read_extra(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an auxiliary table such as ``load_log`` or ``peer_requests``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def union_releases(parts: list[ReleaseTables]) -> ReleaseTables:
    """Release tables of several folders (for example one folder per quarter) as one set.

    Columns are matched by name; a column missing from one part is NULL there.
    """
    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out

    return ReleaseTables(
        filings=union([p.filings for p in parts]),
        facts=union([p.facts for p in parts]),
        taxonomy=union([p.taxonomy for p in parts]),
        presentation=union([p.presentation for p in parts]),
    )
