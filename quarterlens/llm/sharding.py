"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ring has 2**ARC_BITS arcs. Keys move by whole arcs, so the plan's size
# depends on this number alone and not on the data.
ARC_BITS = 16
ARCS = 1 << ARC_BITS


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes as (arc, shard) in clockwise order."""
    return sorted(
        (xxhash.xxh64_intdigest(f"shard {s} node {v}") % ARCS, s) for s in range(shards) for v in range(virtual_nodes)
    )


def place_arcs(
    loads: Iterable[tuple[int, int]], shards: int, slack: float = 0.001, virtual_nodes: int = 64
) -> dict[int, int]:
    """The shard of each arc, given (arc, load).

    An arc belongs to the next virtual node clockwise. No shard may hold more
    than ``1 + slack`` times the mean load: an arc that would overflow one goes
    on clockwise to the next shard with room. The heaviest arcs choose first,
    so that light ones fill the gaps. An arc with room nowhere (one document
    larger than what is left in any shard) goes to the emptiest shard.
    """
    loads = sorted(loads, key=lambda x: (-x[1], x[0]))
    room = (1 + slack) * sum(load for _, load in loads) / shards
    points = ring_points(shards, virtual_nodes)
    starts = [arc for arc, _ in points]
    held, placed, after = [0] * shards, {}, {}
    for arc, load in loads:
        at = bisect.bisect_left(starts, arc) % len(points)
        if at not in after:
            after[at] = list(dict.fromkeys(s for _, s in points[at:] + points[:at]))
        shard = next((s for s in after[at] if held[s] + load <= room), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (held[s], s))
        held[shard] += load
        placed[arc] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, slack: float = 0.001, virtual_nodes: int = 64) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes.

    Spark sums the sizes per arc of the ring; the driver places the arcs (at
    most 65,536, whatever the data) and they come back as a broadcast of that
    size. Slots number a shard's rows without a gap: an arc's first slot is
    known from the counts, so only the rows of one arc are ever ordered
    together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` and ``slot``, one row per input row. A null text
    counts as empty; null ids and repeated ids share an arc; other columns are
    ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("angle"),
    ).withColumn("arc", F.shiftrightunsigned("angle", 64 - ARC_BITS).cast("int"))

    arcs = {arc: (load, n) for arc, load, n in rows.groupBy("arc").agg(F.sum("size"), F.count("*")).collect()}
    placed = place_arcs(((arc, load) for arc, (load, _) in arcs.items()), shards, slack, virtual_nodes)
    filled, plan = [0] * shards, []
    for arc, shard in sorted(placed.items()):
        plan.append((arc, shard, filled[shard]))
        filled[shard] += arcs[arc][1]
    plan = spark.createDataFrame(plan, "arc int, shard int, first_slot long")

    rank = "row_number() over (partition by arc order by angle, doc_id, text_crc32, size) - 1"
    return rows.join(F.broadcast(plan), "arc").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.expr(rank)).alias("slot")
    )
