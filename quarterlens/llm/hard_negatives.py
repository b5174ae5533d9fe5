"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Each task packs its rows into an R-tree, sorted and tiled by label and then by
the components that vary most. A node's box bounds every component, which bounds
the inner product with an anchor from both sides. An anchor goes through the
nodes in order of their upper bound and skips those that can't hold a row it
needs: boxes outside the window of scores, or strictly below the last score kept.
"""

from __future__ import annotations

import heapq
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.common import stored
from quarterlens.llm.vectors import matrix, search_in_blocks, usable_vectors, without_surplus_copies

LEAF, FAN_OUT = 256, 16
FOUND = {"anchor_id": pa.int64(), "most": pa.float64(), "vec_id": pa.int64(), "score": pa.float64()}


def tile(points: np.ndarray, rows: np.ndarray, by: list[int]) -> list[np.ndarray]:
    """``rows`` in leaves: sorted by the first column of ``by``, cut into slabs, each tiled by the other columns."""
    leaves = ceil(len(rows) / LEAF)
    if leaves <= 1 or not by:
        return np.split(rows, range(LEAF, len(rows), LEAF))
    slabs = max(2, ceil(leaves ** (1 / len(by))))
    rows = rows[np.argsort(points[rows, by[0]], kind="stable")]
    size = LEAF * ceil(leaves / slabs)
    return [leaf for slab in np.split(rows, range(size, len(rows), size)) for leaf in tile(points, slab, by[1:])]


class RTree:
    """Rows (``ids``, ``vectors``, ``labels``) in boxes; node 0 of the last level is the root."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        points = np.column_stack([labels, vectors])
        spread = 1 + np.argsort(-vectors.std(axis=0), kind="stable")
        leaves = tile(points, np.arange(len(ids)), [0, *spread[: max(1, int(np.log2(len(ids) / LEAF + 1)))]])
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.labels = ids[order], vectors[order], labels[order]
        self.cuts = [np.append(0, np.cumsum([len(leaf) for leaf in leaves]))]  # by level, where each node's parts begin
        points = points[order]
        low, high = np.minimum.reduceat(points, self.cuts[0][:-1]), np.maximum.reduceat(points, self.cuts[0][:-1])
        self.boxes = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), FAN_OUT)
            self.cuts.append(np.append(at, len(low)))
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.boxes.append((low, high))

    def search(self, anchor: np.ndarray, label: float, same: bool, windows: np.ndarray, keep: int, but: int | None) -> list:
        """For each window (lowest, highest score) the ``keep`` best (score, id), ties by smaller id.

        Rows have the anchor's label (``same``) or any other one; the row ``but`` is left out.
        """
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        best = [[] for _ in windows]
        least, most = windows[:, 0].copy(), windows[:, 1]  # a row needs at least the last score kept
        queue = [(-np.inf, len(self.boxes) - 1, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < least.min():
                break
            part = slice(self.cuts[level][node], self.cuts[level][node + 1])
            if level:
                low, high = (box[part] for box in self.boxes[level - 1])
                upper = high[:, 1:] @ up + low[:, 1:] @ down
                lower = low[:, 1:] @ up + high[:, 1:] @ down
                needed = ((upper[:, None] >= least) & (lower[:, None] <= most)).any(axis=1)
                one = (low[:, 0] == label) & (high[:, 0] == label)
                needed &= (low[:, 0] <= label) & (label <= high[:, 0]) if same else ~one
                for i in np.flatnonzero(needed):
                    heapq.heappush(queue, (-upper[i], level - 1, part.start + int(i)))
                continue
            scores = self.vectors[part] @ anchor
            found = np.flatnonzero((scores >= least.min()) & (scores <= most.max()) & ((self.labels[part] == label) == same))
            if not len(found):
                continue
            rows = [(-scores[i], self.ids[part.start + i]) for i in found if self.ids[part.start + i] != but]
            for w, kept in enumerate(best):
                fits = [row for row in rows if least[w] <= -row[0] <= most[w]]
                if fits:
                    best[w] = kept = heapq.nsmallest(keep, kept + fits)
                    if len(kept) == keep:
                        least[w] = max(least[w], -kept[-1][0])
        return best


def search_group(anchors: pa.Table, rows: pa.Table, same: bool, keep: int) -> pa.Table:
    """The best rows of one group for every window of each anchor."""
    tree = RTree(rows["vec_id"].to_numpy(), matrix(rows["embedding"]), rows["label"].to_numpy().astype(np.float64))
    found = []
    names = ("vec_id", "label", "windows")
    for vector, anchor, label, windows in zip(matrix(anchors["embedding"]), *(anchors[c].to_pylist() for c in names), strict=True):
        scores = np.array([[w["least"], w["most"]] for w in windows], np.float64)
        for (_, most), best in zip(scores, tree.search(vector, label, same, scores, keep, anchor if same else None), strict=True):
            found += [(anchor, most, row, -score) for score, row in best]
    columns = zip(*found, strict=True) if found else [[]] * len(FOUND)
    return pa.table({name: pa.array(values, type) for (name, type), values in zip(FOUND.items(), columns, strict=True)})


def best_rows(anchors: DataFrame, rows: DataFrame, same: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows for every window of each anchor: ``anchor_id``, ``most``, ``rank``, ``vec_id``, ``score``."""
    search = partial(search_group, same=same, keep=keep)
    found = search_in_blocks(anchors, rows, search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "most").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Rows of another label that come close to an anchor's positives, from ``vec_id``, ``embedding`` and ``label``.

    Components are first rounded down to whole multiples of ``1 / scale``; a
    row's score is its inner product with the anchor in those units. ``anchors``
    says which rows are anchors. An anchor's positives are the ``positives`` best
    other rows of its label. For each, the hard negatives are the ``negatives``
    best rows of another label that score between ``least_percent`` of the
    positive's score and that score; a positive below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id. Rows
    that lack an id, label, vector or component, or have a component that isn't
    finite, take no part; of rows that share an id one counts (see
    ``usable_vectors``); other columns are ignored. Scores are exact while they
    stay below 2**53.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(usable_vectors(vectors, "label").withColumn("embedding", whole))
    candidates = stored(without_surplus_copies(rows, max(positives + 1, negatives), "embedding", "label"))
    window = lambda least, most: F.struct(least.cast("double").alias("least"), most.cast("double").alias("most"))
    chosen = rows.where(anchors)
    every = chosen.withColumn("windows", F.array(window(F.lit("-inf"), F.lit("inf"))))
    near = stored(best_rows(every, candidates, True, positives).drop("most"))

    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(window(F.col("score") * least_percent / 100, F.col("score"))).alias("windows")
    )
    close = best_rows(chosen.join(ranges, "vec_id"), candidates, False, negatives)
    close = close.select("anchor_id", F.col("most").alias("score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("close"))
    return near.drop("rank").join(close, ["anchor_id", "score"]).select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("score").cast("long").alias("positive_score"),
        F.col("close").cast("long").alias("negative_score"),
    )
