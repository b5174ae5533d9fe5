"""Nearest vectors by inner product: one-bit codes of rotated vectors, then exact scores of what may be near.

A vector is a length times a unit vector. The unit vector, padded with zeros to
``bits`` dimensions and rotated at random, is kept as the signs of its
components. The signs are the corner of a cube that lies nearest to it; how near
(``overlap``) is the correction that turns an inner product with the corner into
an estimate of the one with the vector. The estimate's error has a spread of
``sqrt(1 / overlap**2 - 1) / sqrt(bits - 1)`` for a unit query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.common import stored
from quarterlens.llm.vectors import matrix, search_in_blocks, usable_vectors, without_surplus_copies

PLANES = 4  # bits to which a rotated query's components are rounded
ROWS, QUERIES = 4096, 256  # estimated at once
PAIRS = 200_000  # scored exactly at once
FOUND = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}


def rotation(dimensions: int, bits: int, seed: int = 0) -> np.ndarray:
    """The first ``dimensions`` rows of a random orthogonal matrix of ``bits`` columns."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0][:dimensions]


def unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; very large and very small vectors keep their direction."""
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1), (length * largest)[:, 0]


def pack(signs: np.ndarray) -> np.ndarray:
    """Booleans of the last axis as 64-bit words."""
    return np.packbits(signs, axis=-1).view(np.uint64)


def encode_vectors(rows: DataFrame, turn: np.ndarray) -> DataFrame:
    """Adds ``code`` (packed signs), ``length`` and ``overlap``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            direction, length = unit(matrix(table["embedding"]))
            turned = direction @ turn
            code = pack(turned > 0)
            overlap = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            columns = [batch.column("vec_id"), batch.column("embedding"), codes, pa.array(length), pa.array(overlap)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "code", "length", "overlap"])

    vector = rows.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {vector}, code binary, length double, overlap double"
    return rows.select("vec_id", "embedding").mapInArrow(run, schema)


class RoundedQueries:
    """Rotated unit queries, their components rounded to ``PLANES`` bits, one packed plane per bit."""

    def __init__(self, turned: np.ndarray):
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [pack(levels >> p & 1 > 0) for p in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.lost = np.linalg.norm(turned - rounded, axis=1)

    def estimate(self, some: slice, codes: np.ndarray) -> np.ndarray:
        """Inner products of some queries with the corners that ``codes`` stand for."""
        bits = 64 * codes.shape[1]
        levels = np.zeros((len(self.low[some]), len(codes)), np.float32)
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.float32)
        for p, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                shared = np.bitwise_count(plane[some, word, None] & codes[None, :, word])
                levels += shared * np.float32(2**p)
        above = levels * self.step[some, None] + ones * self.low[some, None]
        return (2 * above - self.total[some, None]) / np.sqrt(bits)


def exact_scores(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (``q``, ``r``), summed from the first component to the last.

    ``queries`` and ``rows`` hold a vector per column. The fixed order gives equal vectors equal scores.
    """
    scores = np.zeros(len(q))
    for at in range(0, len(q), PAIRS):
        part = slice(at, at + PAIRS)
        for a, b in zip(queries, rows, strict=True):
            scores[part] += a[q[part]] * b[r[part]]
    return scores


def first_of_each(q: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of each query's ``keep`` highest scores, ties by smaller id, in order."""
    order = np.lexsort((ids, -scores, q))
    starts = np.flatnonzero(np.diff(q[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < keep]


def nearest_in_group(queries: pa.Table, rows: pa.Table, turn: np.ndarray, keep: int, width: float) -> pa.Table:
    """Each query's ``keep`` nearest rows of one group, itself left out."""
    q_ids, ids = (t["vec_id"].to_numpy() for t in (queries, rows))
    wanted, given = matrix(queries["embedding"]), matrix(rows["embedding"])
    direction, q_length = unit(wanted)
    rounded = RoundedQueries(direction @ turn)
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(ids), -1)
    length, overlap = rows["length"].to_numpy(), rows["overlap"].to_numpy()
    by_query, by_row = np.ascontiguousarray(wanted.T), np.ascontiguousarray(given.T)
    spread = width / np.sqrt(turn.shape[1] - 1)

    found = []
    for at in range(0, len(q_ids), QUERIES):
        some = slice(at, at + QUERIES)
        floor = np.full(len(q_ids[some]), -np.inf)  # the score that a row must reach
        q, scores, near = np.array([], np.int64), np.array([]), np.array([], np.int64)
        for start in range(0, len(ids), ROWS):
            part = slice(start, start + ROWS)
            guess = rounded.estimate(some, codes[part]) * (length[part] / overlap[part])
            error = spread * length[part] / overlap[part] * (
                np.sqrt(np.maximum(1 - overlap[part] ** 2, 0)) + rounded.lost[some, None]
            )
            if start == 0 and guess.shape[1] > keep:  # one more, as the query may be among them
                top = np.argpartition(guess, -keep - 1, axis=1)[:, -keep - 1 :]
                first = exact_scores(by_query, by_row, np.repeat(at + np.arange(len(top)), keep + 1), top.ravel()).reshape(top.shape)
                first[q_ids[some, None] == ids[top]] = -np.inf
                floor = np.partition(first, 1, axis=1)[:, 1]
            a, b = np.nonzero((guess + error) * q_length[some, None] >= floor[:, None])
            score = exact_scores(by_query, by_row, at + a, b + start)
            stay = (score >= floor[a]) & (q_ids[at + a] != ids[b + start])
            q, near, scores = np.append(q, a[stay]), np.append(near, b[stay] + start), np.append(scores, score[stay])
            first = first_of_each(q, scores, ids[near], keep)
            q, scores, near = q[first], scores[first], near[first]
            last = np.flatnonzero(np.bincount(q, minlength=len(floor)) == keep)
            ends = np.cumsum(np.bincount(q, minlength=len(floor))) - 1
            floor[last] = np.maximum(floor[last], scores[ends[last]])
        found.append((q_ids[at + q], ids[near], scores))
    return pa.table(dict(zip(FOUND, map(np.concatenate, zip(*found, strict=True)), strict=True)))


def find_nearest(vectors: DataFrame, queries: Column, keep: int = 20, bits: int = 256, width: float = 3) -> DataFrame:
    """The ``keep`` vectors with the largest inner product to each query, from ``vec_id`` and ``embedding``.

    ``queries`` says which rows search; each searches all rows but its own.
    Codes of ``bits`` bits (a multiple of 64, no less than the vectors' length)
    estimate every inner product. A row is scored exactly if the estimate,
    raised by ``width`` standard errors, reaches the best scores known so far,
    so a near row is missed about once in 700 times at the default width.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer candidates gets them all. Rows that
    lack an id, a vector or a component, and vectors that are zero or not
    finite, take no part; of rows that share an id one counts (see
    ``usable_vectors``); other columns are ignored.
    """
    rows = stored(usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0)))
    first = rows.select(F.size("embedding")).first()
    dimensions = first[0] if first else 1
    turn = rotation(dimensions, max(bits, -(-dimensions // 64) * 64))
    coded = stored(encode_vectors(without_surplus_copies(rows, keep + 1, "embedding"), turn))
    search = lambda asked, group: nearest_in_group(asked, group, turn, keep, width)
    found = search_in_blocks(rows.where(queries), coded, search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")
