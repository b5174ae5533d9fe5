"""SimHash near-duplicates: fingerprints of word shingles, joined through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import stored
from quarterlens.llm.components import connected_components

BITS = 64
SEED = 42
# Shingles that are counted at once, and node pairs that are followed at once.
SLICE = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII alone
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, SLICE):
        part = words[at : at + SLICE + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each item's root, the smallest of its set) after linking items ``a`` with ``b``."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(roots, up := roots[roots]):
            roots = up


def trie_join(values: np.ndarray, starts: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Link values that differ in at most ``budget`` bits, within tries laid side by side.

    ``values`` are distinct unsigned numbers, sorted within each trie;
    ``starts`` says where each trie begins; the values of one agree in their
    first ``64 - depth`` bits. A trie's node is the range of values below it.
    Pairs of nodes go down together: equal branches keep the number of differing
    bits, unequal ones add one, and a pair over the budget is dropped with
    everything below it. Returns each value's root, the first one that it is
    linked to directly or through others.
    """
    size = len(values)
    roots = np.arange(size)
    zeros: dict[int, np.ndarray] = {}
    ends = np.append(starts[1:], size)
    todo = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while todo:
        depth, a, a_end, b, b_end, bits = todo.pop()
        if len(a) > SLICE:  # half of the pairs wait, so that memory stays bounded
            half = len(a) // 2
            todo.append((depth, *(x[half:] for x in (a, a_end, b, b_end, bits))))
            todo.append((depth, *(x[:half] for x in (a, a_end, b, b_end, bits))))
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            close = np.bitwise_count(values[x] ^ values[y]) <= budget
            roots = unite(roots, x[close], y[close])
        within = ~single & (bits + depth <= budget)  # whatever lies below is close enough
        for x, x_end, y, y_end in zip(*(v[within] for v in (a, a_end, b, b_end)), strict=True):
            below = np.concatenate([np.arange(x, x_end), np.arange(y, y_end)])
            roots = unite(roots, below, np.full(len(below), x))
        a, a_end, b, b_end, bits = (x[~single & ~within] for x in (a, a_end, b, b_end, bits))
        if not len(a):
            continue
        depth -= 1
        if depth not in zeros:
            unset = (values >> np.uint64(depth)) & np.uint64(1) == 0
            zeros[depth] = np.concatenate([[0], np.cumsum(unset)])
        count = zeros[depth]
        a_mid, b_mid = a + count[a_end] - count[a], b + count[b_end] - count[b]
        other = a != b  # a node paired with itself has one mixed pair of children, not two
        pairs = (
            (a, a_mid, b, b_mid, bits),
            (a_mid, a_end, b_mid, b_end, bits),
            (a, a_mid, b_mid, b_end, bits + 1),
            tuple(x[other] for x in (a_mid, a_end, b, b_mid, bits + 1)),
        )
        a, a_end, b, b_end, bits = map(np.concatenate, zip(*pairs, strict=True))
        stay = (a < a_end) & (b < b_end) & (bits <= budget)
        todo.append((depth, *(x[stay] for x in (a, a_end, b, b_end, bits))))
    return roots


def close_fingerprints(prints: DataFrame, distance: int = 3, slice_size: int = 20_000) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints (distinct longs) at most ``distance`` bits apart.

    Cut into ``distance + 1`` fields, two such fingerprints agree in at least
    one. For each field the fingerprints are rotated so that it leads, and those
    that agree in it form a trie of their own, which one task joins with
    itself. A trie of more than ``slice_size`` values is dealt by hash into
    slices, and each pair of slices is one such trie, so that no task has to
    hold a crowded one.
    """
    fields = distance + 1
    width = BITS // fields
    turned = (
        prints.select(F.explode(F.sequence(F.lit(0), F.lit(fields - 1))).alias("field"), "fingerprint")
        .withColumn("turn", F.col("field") * width)
        # A shift by 64 is one by none, so the first field stays as it is.
        .withColumn("turned", F.expr("shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"))
        .select("field", "turned", F.shiftrightunsigned("turned", BITS - width).alias("lead"))
    )
    crowds = turned.groupBy("field", "lead").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / slice_size).cast("int")
    own = F.pmod(F.xxhash64("turned"), F.col("slices")).cast("int")
    partner = F.when(F.col("slices") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("slices") - 1), F.array("own"))
    )
    dealt = (
        turned.join(crowds.withColumn("slices", slices), ["field", "lead"])
        .withColumn("own", own)
        .withColumn("partner", F.explode(partner))
        .select(
            "field", "lead", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"), "turned"
        )
    )
    trie = ["field", "lead", "low", "high"]

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["turned"].to_numpy().view(np.uint64)
        keys = rows[trie].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        # Spark sorts signed numbers; within a trie the leading bit is the same, so the order holds.
        roots = trie_join(values, starts, BITS - width, distance)
        linked = roots != np.arange(len(roots))
        turn = (rows["field"].to_numpy()[linked] * width).astype(np.uint64)
        back = lambda x: (x >> turn) | (x << (np.uint64(BITS) - turn) % np.uint64(BITS))
        return pd.DataFrame(
            {"a": back(values[linked]).view(np.int64), "b": back(values[roots[linked]]).view(np.int64)}
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[trie] == rows[trie].iloc[-1]).all(axis=1)  # may go on in the next batch
            rest = rows[last]
            if not last.all():
                yield join(rows[~last])
        if rest is not None and len(rest):
            yield join(rest)

    return dealt.repartition(*trie).sortWithinPartitions(*trie, "turned").mapInPandas(run, "a long, b long")


def find_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group, one row per input row. Null and empty
    texts have fingerprint zero and are linked like any other; null ids are
    never a group's smallest unless it has no other; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = connected_components(close_fingerprints(distinct.select("fingerprint"), distance))
    groups = distinct.join(links, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
