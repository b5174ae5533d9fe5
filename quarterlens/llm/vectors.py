"""What the searches over vectors share: the rows that can matter, and queries against all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries and rows that meet in one task at most, but for chance.
BLOCK, GROUP = 8192, 131_072


def usable_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """One row per ``vec_id`` with its ``embedding`` and the columns ``others``.

    Rows that lack an id, a vector, a component or one of ``others`` take no
    part, nor do vectors with a component that isn't finite. Of rows that share
    an id, the one with the smallest vector counts. Shorter vectors are filled
    up with zeros to the length of the longest.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    whole = rows.select("vec_id", "embedding", *others).dropna().where(finite)
    first = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("embedding", *others)).alias("row"))
    first = first.select("vec_id", "row.*")
    length = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast(whole.schema["embedding"].dataType.elementType), length - F.size("embedding"))
    return first.withColumn("embedding", F.concat("embedding", missing))


def without_surplus_copies(rows: DataFrame, keep: int, *same: str) -> DataFrame:
    """Of rows that agree in ``same``, those with the ``keep`` smallest ids.

    Copies tie in every search, so the others can't be among the first ``keep``.
    Spark applies the limit before the shuffle too, so a vector that a third of
    all rows hold sends only ``keep`` rows from each task.
    """
    place = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    return rows.withColumn("place", place).where(F.col("place") <= keep).drop("place")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a matrix of doubles."""
    flat = column.combine_chunks().flatten() if len(column) else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_in_blocks(
    queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], found: dict[str, pa.DataType]
) -> DataFrame:
    """``search`` applied to each block of ``queries`` with each group of ``rows``; it returns the columns ``found``.

    Both are stored tables with ``vec_id``. A task holds one block and one group,
    whose sizes don't grow with the tables. Where a block or group has no rows, there is nothing to search.
    """

    def run(asked: pa.Table, group: pa.Table) -> pa.Table:
        return search(asked, group) if len(asked) and len(group) else nothing

    nothing = pa.table({name: pa.array([], type) for name, type in found.items()})
    schema = ", ".join(f"{name} {type}" for name, type in found.items()).replace("int64", "long")
    blocks = max(1, ceil(queries.count() / BLOCK))
    spread = 2 * rows.sparkSession.sparkContext.defaultParallelism
    groups = max(1, ceil(rows.count() / GROUP), ceil(spread / blocks))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.withColumn("block", deal(blocks)).withColumn("group", every(groups))
    right = rows.withColumn("block", every(blocks)).withColumn("group", deal(groups))
    cell = ["block", "group"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(run, schema)
