"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

Spark puts the conversations' turn ids in order over many tasks, each of which
holds a range of them, so a node's conversations lie side by side. A task finds the nodes
of its range with numpy. Nodes that go on in a neighbouring range come out in
pieces, which are put together afterwards; there are at most two paths of them
per task, from the root to the range's first and last conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import stored, words_of

DEPTHS = 16  # turns that are sorted at once
NONE = np.iinfo(np.int64).min  # fills up short conversations and sorts first
NO_ENDS = hashlib.sha256().hexdigest()

NODE = {
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends": pa.string(),  # the ids of conversations that end here; of whole nodes their SHA-256
    "words": pa.int64(),
    "path": pa.binary(),  # names a node that may go on elsewhere
    "parent_path": pa.binary(),
    "task": pa.int64(),
}
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = ", ".join(f"{c} {'long' if t == pa.int64() else t}" for c, t in NODE.items())


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its turns' ids in order (two longs each) and each turn's number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text), F.xxhash64(text, role), F.size(words_of(text)).cast("long"))
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn")).dropna(subset="conv_id")
    rows = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        rows = rows.join(every, "conv_id", "full")
    turns = F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType))
    return rows.select(
        "conv_id",
        F.flatten(F.transform(turns, lambda t: F.array(t["col2"], t["col3"]))).alias("ids"),
        F.transform(turns, lambda t: t["col4"]).alias("words"),
    )


def path_names(ids: np.ndarray) -> list[bytes]:
    """A name for each depth of a conversation, from the root on; conversations share those of their shared turns."""
    state = hashlib.sha256()
    return [state.digest(), *(state.update(turn.tobytes()) or state.digest() for turn in ids)]


class Shard:
    """The conversations of one task."""

    def __init__(self, rows: pa.Table, task: int):
        flat = lambda c: rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.conv, self.ids, self.words = rows["conv_id"].to_numpy(), flat("ids").reshape(-1, 2), flat("words")
        self.length = np.diff(rows["words"].combine_chunks().offsets.to_numpy()).astype(np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.task = task

    def sort(self) -> None:
        """Order the conversations, ``DEPTHS`` turns at a time, and mark where nodes start.

        ``starts[i, j]`` says that conversation i differs from the one before it
        within its first j turns. Conversations that have ended are left out of
        the following steps, so one very long conversation doesn't widen the others' matrix.
        """
        rows = np.lexsort((self.conv, self.length > 0))
        rank = np.zeros(len(rows), np.int64)
        whole = np.arange(len(rows)) == 0
        self.steps = [(0, rows, whole[:, None], np.ones((len(rows), 1), bool))]
        self.ends = [rows[0], rows[-1]]
        open_ended = [self.length[rows[0]] > 0, self.length[rows[-1]] > 0]
        rows, depth = rows[self.length[rows] > 0], 0
        while len(rows):
            at = depth + np.arange(min(DEPTHS, self.length[rows].max() - depth))
            there = at < self.length[rows, None]
            turns = np.where(there[:, :, None], self.ids[np.where(there, self.first[rows, None] + at, 0)], NONE)
            more = self.length[rows] > depth + len(at)
            keys = turns.reshape(len(rows), -1).T[::-1]
            order = np.lexsort((self.conv[rows], more, *keys, rank[rows]))
            rows, turns, there, more = rows[order], turns[order], there[order], more[order]
            changed = np.ones(there.shape, bool)
            changed[1:] = (turns[1:] != turns[:-1]).any(axis=2)
            changed[1:, 0] |= rank[rows[1:]] != rank[rows[:-1]]
            starts = np.logical_or.accumulate(changed, axis=1)
            self.steps.append((depth + 1, rows, starts, there))
            for side, row in ((0, 0), (1, -1)):  # follow the range's first and last conversation
                if open_ended[side]:
                    self.ends[side], open_ended[side] = rows[row], more[row]
            rank[rows] = np.cumsum(starts[:, -1])
            rows, depth = rows[more], depth + len(at)

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """All nodes, the deepest first."""
        self.sort()
        edges = [(row, self.length[row], path_names(self.ids[self.first[row] :][: self.length[row]])) for row in self.ends]
        leaves, saved, opened = (np.zeros(len(self.conv), np.int64) for _ in range(3))
        group, below, top = np.empty(len(self.conv), np.int64), {}, np.array([], np.int64)
        for depth, rows, starts, there in reversed(self.steps):
            for step in reversed(range(starts.shape[1])):
                level, at = depth + step, np.flatnonzero(starts[:, step])
                size = np.diff(np.append(at, len(rows)))
                group[rows] = np.repeat(np.arange(len(at)), size)
                paths, least = np.full(len(at), None, object), np.minimum.reduceat(self.conv[rows], at)
                for row, length, names in edges:
                    if level <= length:
                        paths[group[row]] = names[level]
                if below:
                    yield self.batch(below | {"parent_conv_id": least[group[top]], "parent_path": paths[group[top]]})
                node = there[at, step]  # the other groups are conversations that ended before
                sums = lambda x: np.add.reduceat(x[rows], at)[node]
                children = sums(opened)
                opened[top] = 0
                top = rows[at[node]]
                opened[top] = 1
                words = self.words[self.first[top] + level - 1] if level else np.zeros(len(top), np.int64)
                leaves[top] += children == 0
                saved[top] += (size[node] - 1) * words
                below = {
                    "depth": np.full(len(top), level),
                    "conv_id": least[node],
                    "n_convs": size[node],
                    "n_children": children,
                    "n_leaves": sums(leaves),
                    "saved_tokens": sums(saved),
                    "ends": self.members(rows, at[node], sums((self.length == level).astype(np.int64)), paths[node]),
                    "words": words,
                    "path": paths[node],
                }
        yield self.batch(below)

    def members(self, rows: np.ndarray, at: np.ndarray, ended: np.ndarray, paths: np.ndarray) -> list[str]:
        """The ids of the conversations that end at each node; their digest if the node is whole."""
        found = [NO_ENDS if path is None else "" for path in paths]
        for node in np.flatnonzero(ended):
            ids = ",".join(map(str, self.conv[rows[at[node] : at[node] + ended[node]]].tolist()))
            found[node] = hashlib.sha256(ids.encode()).hexdigest() if paths[node] is None else ids
        return found

    def batch(self, columns: dict) -> pa.RecordBatch:
        size = len(columns["depth"])
        columns = columns | {"task": np.full(size, self.task)}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in NODE.items()], list(NODE)
        )


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        yield from Shard(pa.Table.from_batches(held), TaskContext.get().partitionId()).nodes()


def digest_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each path's ids, which come in order and in pieces; no piece is kept."""
    path, state = None, None
    finish = lambda: pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends": [state.hexdigest()]})
    for batch in batches:
        for name, ids in zip(batch.column("path"), batch.column("ends"), strict=True):
            if name.as_py() != path:
                if state:
                    yield finish()
                path, state = name.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.as_py().encode())
    if state:
        yield finish()


def join_pieces(nodes: pd.DataFrame) -> pd.DataFrame:
    """Correct the summed pieces of nodes for what was counted in each piece.

    A child in several pieces is one child, a node is childless only if all its
    pieces are, and each further piece saves its last turn once more. The
    corrections hold for all nodes above.
    """
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {path: i for i, path in enumerate(nodes["path"])}
    parent = np.array([place.get(path, -1) for path in nodes["parent_path"]])
    depth, more = nodes["depth"].to_numpy(), nodes["pieces"].to_numpy() - 1
    children = nodes["n_children"].to_numpy(copy=True)
    np.subtract.at(children, parent[parent >= 0], more[parent >= 0])
    leaves = (children == 0) - nodes["childless"].to_numpy()
    saved = nodes["words"].to_numpy() * more
    cuts = np.flatnonzero(np.diff(depth)) + 1
    for level in np.split(np.arange(len(depth)), cuts)[:-1]:  # all but the root
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    ids = nodes["conv_id"].to_numpy()
    above = pd.array(ids[parent], "Int64")
    above[parent < 0] = pd.NA
    return nodes.assign(
        n_children=children,
        n_leaves=nodes["n_leaves"] + leaves,
        saved_tokens=nodes["saved_tokens"] + saved,
        parent_conv_id=above,
    )[["path", *COLUMNS]]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, null first. Two turns are the same if role and
    text agree; null counts as empty there. ``conversations`` may name further
    ``conv_id``s that have no turns. Rows without a ``conv_id`` take no part.
    Turns that repeat in every column stay repeated turns; of turns that share a
    place, an arbitrary but fixed one comes first. Other columns are ignored, and
    without rows there are no nodes.

    Returns a row per node: ``conv_id`` (the smallest of the conversations that
    start with it), ``depth`` (0 for the root), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it),
    ``saved_tokens`` (words that needn't be processed again in the nodes at or
    below it) and ``ends_sha256``, the digest of the ids, in order and separated
    by commas, of the conversations that end there.

    A conversation's turn ids must fit in a task, its texts needn't. Conversations
    that are equal are spread over tasks by id; only the digest of their ids is
    one task's work, which reads them as text in pieces.
    """
    rows = stored(turn_sequences(turns, conversations))
    nodes = stored(rows.repartitionByRange("ids", "conv_id").mapInArrow(shard_nodes, NODE_SCHEMA))
    pieces = nodes.where("path is not null")
    summed = pieces.groupBy("path", "parent_path", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("words").alias("words"),
        F.count("*").alias("pieces"),
        F.count_if(F.col("n_children") == 0).alias("childless"),
    )
    # Two paths per task at most, so they fit in one.
    joined = stored(summed.groupBy().applyInPandas(join_pieces, "path binary, " + ", ".join(f"{c} long" for c in COLUMNS)))
    ends = (
        pieces.where("ends != ''")
        .select("path", "task", "ends")
        .repartition("path")
        .sortWithinPartitions("path", "task")
        .mapInArrow(digest_of_ends, "path binary, ends string")
    )
    shared = joined.join(ends, "path", "left").select(*COLUMNS, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
    above = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("shared_parent"))
    whole = nodes.where("path is null").join(above, "parent_path", "left")
    parent = F.coalesce("shared_parent", "parent_conv_id")
    return whole.withColumn("parent_conv_id", parent).select(*COLUMNS, F.col("ends").alias("ends_sha256")).union(shared)
