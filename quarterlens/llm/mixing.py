"""Mixing sources to target weights on a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.common import WORD

# Documents are laid out in the order of a hash; its leading bits name a stretch
# whose running totals one task can add up.
STRETCH_BITS = 12


def reverse_bits(number, width):
    """The van der Corput map on ``width`` bits, which is its own inverse."""
    return F.conv(F.reverse(F.lpad(F.bin(number), width, "0")), 2, 10).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``), one row per source.

    The sources, by code point with null last, weigh ``weights`` in turn and
    share the sum of all sizes. A target stops at ``most`` times the source's
    size and the others share the excess by weight. With the sources in the
    order in which they reach their limits, the share that one unit of weight
    gets if all before are at theirs rises up to the true share and then falls:
    the true share is its maximum.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    limit = F.lit(most) * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "turn")
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sources.withColumn("turn", turn)
        .withColumn("weight", weight)
        .withColumn("share", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("target", F.least(limit.cast("double"), F.max("share").over(everything) * F.col("weight")))
        .drop("share")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block_words: int = 1024
) -> DataFrame:
    """Draw a training mix from ``docs`` (``doc_id``, ``source``, ``text``).

    Each source's documents are shuffled by hash, laid end to end and cut into
    blocks of ``block_words`` words, as often over as its target asks for. The
    schedule is a van der Corput sequence over as many points as there are
    blocks: point ``reverse_bits(slot)`` falls into one source's stretch of the
    cumulative weights, and its rank there says which of the source's blocks
    the slot takes. Since the map is its own inverse, a block finds its slot by
    arithmetic and nothing has to be joined. Reading the slots in order, every
    stretch of the mix holds the sources close to their weights.

    Returns the pieces: ``slot``, ``doc_id``, ``source``, ``place`` (of the row
    in its source), ``size`` (words of the document), ``source_size``,
    ``target``, ``epoch``, and the ``words`` of the document that the slot
    takes from word ``start`` on. A row of which nothing is taken has one piece
    with a null slot and no words. A null text has no words; null is a source
    of its own; repeated rows each count; other columns are ignored.
    """
    shuffled = F.xxhash64("doc_id")
    items = docs.select(
        "doc_id",
        "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        shuffled.alias("shuffled"),
        F.shiftright(shuffled, 64 - STRETCH_BITS).alias("stretch"),
    )
    stretches = items.groupBy("source", "stretch").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    sources = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    sources = (
        sources.withColumn("wanted", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("wanted") / block_words))
        .withColumn("upto", F.sum("blocks").over(Window.orderBy("turn")))
        .withColumn("width", F.length(F.bin(F.sum("blocks").over(Window.partitionBy()))))
        .withColumn("first_point", F.col("upto") - F.col("blocks"))
        .select(F.col("source").alias("of"), "source_size", "target", "wanted", "first_point", "width")
    )
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    layout = stretches.select(
        F.col("source").alias("of_source"),
        F.col("stretch").alias("of_stretch"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    ).join(sources, F.col("of_source").eqNullSafe(F.col("of"))).drop("of")

    inside = Window.partitionBy("source", "stretch").orderBy("shuffled", "doc_id", "size")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    laid = (
        items.withColumn("upto", F.sum("size").over(upto))
        .withColumn("nth", F.row_number().over(inside))
        .join(layout, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
        .withColumn("place", F.col("rows_before") + F.col("nth"))
        .withColumn("at", F.col("words_before") + F.col("upto") - F.col("size"))
    )
    epochs = F.filter(
        F.sequence(F.lit(0), F.lit(most - 1)),
        lambda e: (F.col("size") > 0) & (e * F.col("source_size") + F.col("at") < F.col("wanted")),
    )
    begin = F.col("epoch") * F.col("source_size") + F.col("at")
    block_start = F.col("block") * block_words
    return (
        laid.withColumn("epoch", F.explode_outer(epochs))
        .withColumn("begin", begin)
        .withColumn("end", F.least(begin + F.col("size"), F.col("wanted")))
        .withColumn(
            "block",
            F.explode_outer(
                F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
            ),
        )
        .withColumn("from", F.greatest("begin", block_start))
        .select(
            reverse_bits(F.col("first_point") + F.col("block"), F.col("width")).alias("slot"),
            "doc_id",
            "source",
            "place",
            "size",
            "source_size",
            "target",
            "epoch",
            (F.col("from") - F.col("begin")).alias("start"),
            F.coalesce(F.least("end", block_start + block_words) - F.col("from"), F.lit(0)).alias("words"),
        )
    )


def words_taken(pieces: DataFrame) -> DataFrame:
    """One row per document of a mix with the words that it gives, repeats counted.

    ``first_slot`` is the first slot of the schedule that takes from the document,
    null if none does.
    """
    return pieces.groupBy("source", "place", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )


def draw_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: a row of ``docs`` for each epoch that takes at least half of its words.

    Rows that share a ``doc_id`` count as copies of one document.
    """
    pieces = mix_sources(docs, **options)
    draws = (
        pieces.where("slot is not null")
        .groupBy("source", "place", "doc_id", "size", "epoch")
        .agg(F.sum("words").alias("words"))
        .where("2 * words >= size")
        .select(F.col("doc_id").alias("drawn"), "epoch")
        .groupBy("drawn")
        .agg(F.countDistinct("epoch").cast("int").alias("times"))
    )
    copy = "_".join([*docs.columns, "copy"])  # longer than any column's name, so it can't clash
    return (
        docs.join(draws, docs["doc_id"].eqNullSafe(draws["drawn"]))
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), draws["times"])).alias(copy))
        .drop(copy)
    )
