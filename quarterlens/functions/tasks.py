"""How many tasks share a shuffle, from the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Sorting and hashing so many rows takes a task a few hundred megabytes at most.
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame, rows: int | None = None) -> int:
    """Tasks that get ``rows`` rows each, so that a task's memory and time don't grow with the table.

    Of Parquet files, counting reads only the footers.
    """
    return df.count() // (rows or ROWS_PER_TASK) + 1
