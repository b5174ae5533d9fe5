"""Exact deduplication: a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import WHITE_SPACE, stored

KEY = ["digest", "n_bytes"]


def merge_runs(rows: DataFrame, run, best, copies) -> DataFrame:
    """One row per run and text: the best row seen and the number of copies."""
    return rows.groupBy(run.alias("run"), *KEY).agg(F.min(best).alias("best"), F.sum(copies).alias("copies"))


def find_exact_copies(docs: DataFrame, fan_in: int = 32, levels: int = 2) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Every partition of the input is a run of digests. Each level merges
    ``fan_in`` runs and retains, for each text, the best row: the longest
    original, then the smallest ``doc_id``. The root's decision then goes down
    the same tree, so no step gathers more than ``fan_in`` rows of one text at
    a level, or one partition's rows of it at the leaves, however many copies
    there are. Texts count as equal when both SHA-256 and length agree.

    Returns ``row`` (a number per input row), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, one row per input row. A null
    text counts as empty; a null ``doc_id`` sorts first; of repeated rows one
    stays; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.length(text).alias("n_chars"),
        F.encode(F.regexp_replace(text, WHITE_SPACE, ""), "UTF-8").alias("bare"),
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_chars",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("n_bytes"),
    )
    rows = stored(rows).withColumn("run", F.shiftright("row", 33))

    best = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id", "row")
    tree = [merge_runs(rows, F.col("run"), best, F.lit(1))]
    for _ in range(levels - 1):
        tree.append(merge_runs(tree[-1], F.floor(F.col("run") / fan_in), F.col("best"), F.col("copies")))
    told = merge_runs(tree[-1], F.lit(0), F.col("best"), F.col("copies")).drop("run")

    told = tree[-1].select("run", *KEY).join(told, KEY)
    for level in reversed(tree[:-1]):
        told = told.withColumnRenamed("run", "parent")
        told = (
            level.select("run", *KEY, F.floor(F.col("run") / fan_in).alias("parent"))
            .join(told, ["parent", *KEY])
            .drop("parent")
        )
    return rows.join(told, ["run", *KEY]).select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
