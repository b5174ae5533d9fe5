"""Searches over vectors and the conversation trie against brute force, on small rows that the tests make up."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlens.llm.conversation_trie import DEPTHS, conversation_trie
from quarterlens.llm.hard_negatives import LEAF, RTree, mine_hard_negatives
from quarterlens.llm.nearest_vectors import find_nearest

# Columns beside those that count have the names that the operators give their own.
VECTORS = "score string, vec_id int, embedding array<float>, label int, rank int, code string"


def invented_vectors(count=400, length=24):
    """Vectors around a few centres, with copies, other lengths, zeros, gaps and repeated ids."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, length))
    vectors = [(centres[k % 9] + rng.normal(size=length)).astype(np.float32).tolist() for k in range(count)]
    vectors += [vectors[7]] * 60 + [vectors[8][:5], [0.0] * length, [], None, [None] + vectors[1][1:]]
    vectors += [[math.nan] + vectors[1][1:], [math.inf] + vectors[1][1:], [1e-9 * x for x in vectors[2]]]
    rows = [("x", k, v, k * 7 % 4 if k % 31 else None, k, "y") for k, v in enumerate(vectors)]
    return rows + rows[:3] + [("x", None, vectors[0], 1, 1, "y"), ("x", 50, vectors[3], 1, 1, "y")]


def usable(rows, labelled):
    """The vector and label of each id, as the operators define them."""
    found = {}
    for _, vec_id, vector, label, *_ in rows:
        gaps = vec_id is None or vector is None or any(x is None or not math.isfinite(x) for x in vector)
        if gaps or (labelled and label is None):
            continue
        row = ([float(np.float32(x)) for x in vector], label)
        found[vec_id] = min(found.get(vec_id, row), row)
    return found


def test_nearest_vectors_match_all_pairs(spark):
    rows = invented_vectors()
    vectors = {k: v for k, (v, _) in usable(rows, False).items() if any(v)}
    found = find_nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, keep=8).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(lists) == {k for k in vectors if k % 5 == 0}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))  # as far as the shorter one goes
    hits = 0
    for query, near in lists.items():
        scores = {k: product(v, vectors[query]) for k, v in vectors.items() if k != query}
        best = sorted(scores, key=lambda k: (-scores[k], k))[:8]
        hits += len({k for k, _ in near} & set(best))
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 8
        assert all(score == pytest.approx(scores[k], rel=1e-12) for k, score in near)
    assert hits >= 0.98 * 8 * len(lists)


def test_nearest_vectors_of_few_and_no_rows(spark):
    rows = [("x", k, [1.0, float(k)], 1, 1, "y") for k in range(3)]
    few = spark.createDataFrame(rows, VECTORS)
    found = [tuple(r) for r in find_nearest(few, F.lit(True)).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 2, 3.0), (1, 2, 0, 1.0), (2, 1, 1, 3.0), (2, 2, 0, 1.0)]
    assert find_nearest(few.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_match_all_pairs(spark):
    rows = invented_vectors()
    units = {k: ([math.floor(x * 256) for x in v], label) for k, (v, label) in usable(rows, True).items()}
    want = set()
    for anchor in (k for k in units if k % 10 == 0):
        vector, label = units[anchor]
        scores = {k: sum(x * y for x, y in zip(v, vector)) for k, (v, _) in units.items() if k != anchor}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        for positive in [k for k in order if units[k][1] == label][:5]:
            most = scores[positive]
            close = [k for k in order if units[k][1] != label and Fraction(8, 10) * most <= scores[k] <= most]
            want |= {(anchor, positive, r + 1, k, most, scores[k]) for r, k in enumerate(close[:5])}
    vectors = spark.createDataFrame(rows, VECTORS)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_skips_boxes_that_cannot_hold_a_row():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(20 * LEAF, 3)) * 100)
    tree = RTree(np.arange(len(vectors)), vectors, np.arange(len(vectors)) % 5.0)
    read, whole = [], tree.vectors
    tree.vectors = type("Reads", (), {"__getitem__": lambda _, part: read.append(part) or whole[part]})()
    best = tree.search(np.array([3.0, -2.0, 1.0]), 2.0, True, np.array([[-np.inf, np.inf]]), 4, None)
    scores = vectors @ [3.0, -2.0, 1.0]
    same = np.arange(2, len(vectors), 5)
    assert [i for _, i in best[0]] == same[np.lexsort((same, -scores[same]))][:4].tolist()
    assert len(read) <= 4  # of some twenty leaves


TURNS = "words int, conv_id int, turn int, role string, text string, depth int, path string"


def trie_by_hand(turns, conversations=()):
    rows = {c: [] for c in conversations}
    for _, conv, turn, role, text, *_ in turns:
        if conv is not None:
            rows.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    rows = {c: [t[1:] for t in sorted(t)] for c, t in rows.items()}
    members = {}
    for conv, said in rows.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    nodes = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(rows[c]) == len(path))
        nodes.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return nodes


def invented_turns():
    """Made-up chat turns: shared beginnings, a long conversation twice, nulls, repeated rows and places."""
    rng = random.Random(3)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hello there", "yes", "", None, "one two three"]))
    turns = [(1, conv, turn, *say(), 1, "x") for conv in range(-5, 150) for turn in range(rng.randrange(1, 7))]
    long = [say() for _ in range(3 * DEPTHS + 5)]
    turns += [(1, conv, turn, *said, 1, "x") for conv in (200, 201, 202) for turn, said in enumerate(long[: -conv % 7])]
    turns += [(1, conv, turn, *said, 1, "x") for conv in (210, 211, 212) for turn, said in enumerate(long[: 64 - conv // 212])]
    turns += [(1, conv, turn, "user", "same words", 1, "x") for conv in range(300, 420) for turn in range(2)]
    return turns + turns[:4] + [(1, 500, None, "user", "b", 1, "x"), (1, 500, 0, "user", "a", 1, "x"), (1, None, 0, "user", "a", 1, "x")]


@pytest.mark.parametrize("tasks", [1, 13, 90])
def test_trie_matches_every_prefix(spark, tasks):
    turns = invented_turns()
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.enabled", False)  # so that there are as many ranges
    try:
        others = spark.createDataFrame([(900,), (3,), (901,), (None,)], "conv_id int")
        found = conversation_trie(spark.createDataFrame(turns, TURNS), others).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = trie_by_hand(turns, (900, 3, 901))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_trie_of_no_rows(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
