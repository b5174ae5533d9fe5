"""A bigram language model that is trained and asked in shards."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.ngram_trie import NgramTrie, unquantise

GRAMS = "chunk int, shard int, words binary, counts binary, fans binary, followers binary, pair_counts binary"
ANSWERS = "chunk int, shard int, counts binary, backoff binary, seen binary, tokens long, distinct long"
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Chunk:
    """The distinct words and word pairs of some texts, in the order of the words' hashes.

    A text is its words in lower case (A-Z) and an end; the end also stands
    before the first word. ``sizes`` are the texts' tokens, ``tokens`` their
    places in ``words`` one after another, ``pairs`` the distinct pairs as
    ``first << 32 | second`` and ``pair_of`` the pair that each token ends.
    """

    def __init__(self, texts: pa.ChunkedArray):
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        end = numbers[b""]
        runs, before = [], []
        for text in texts:
            split = (text.as_py() or "").encode().lower().split()
            run = np.fromiter(map(numbers.__getitem__, [*split, b""]), np.int64, len(split) + 1)
            runs.append(run)
            before.append(np.append(end, run[:-1]))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, numbers)), ">u8").astype(np.uint64)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words = hashes[order]
        self.sizes = np.array([len(run) for run in runs])
        self.tokens = place[np.concatenate(runs)]
        # Followers are searched by the low half of their hash.
        self.pairs, self.pair_of = np.unique(place[np.concatenate(before)] << 32 | self.tokens, return_inverse=True)


def gather_grams(table: pa.Table, shards: int) -> pa.Table:
    """A chunk's words and pairs with their counts in training texts, a row per shard of the first word's hash."""
    chunk = Chunk(table["text"])
    trained = np.repeat(table["training"].to_numpy().astype(bool), chunk.sizes)
    counts = np.bincount(chunk.tokens[trained], minlength=len(chunk.words)).astype(np.int32)
    pair_counts = np.bincount(chunk.pair_of[trained], minlength=len(chunk.pairs)).astype(np.int32)
    first, second = chunk.pairs >> 32, chunk.pairs & 0xFFFFFFFF
    fans = np.bincount(first, minlength=len(chunk.words)).astype(np.int32)
    followers = chunk.words[second].astype(np.uint32)
    shard = (chunk.words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    word_cuts = np.searchsorted(shard, np.arange(shards + 1))
    pair_cuts = np.append(0, np.cumsum(fans))[word_cuts]
    cut = lambda x, cuts: [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "chunk": pa.array([table["chunk"][0].as_py()] * shards, pa.int32()),
            "shard": pa.array(range(shards), pa.int32()),
            "words": cut(chunk.words, word_cuts),
            "counts": cut(counts, word_cuts),
            "fans": cut(fans, word_cuts),
            "followers": cut(followers, pair_cuts),
            "pair_counts": cut(pair_counts, pair_cuts),
        }
    )


def answer_grams(table: pa.Table) -> pa.Table:
    """Build a shard's trie from the training counts of all chunks and look up what each chunk asks."""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table[name]]
    words, counts, fans = read("words", np.uint64), read("counts", np.int32), read("fans", np.int32)
    followers, pair_counts = read("followers", np.uint32), read("pair_counts", np.int32)

    level, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(level)).astype(np.int64)
    pairs = np.repeat(place, np.concatenate(fans)).astype(np.uint64) << np.uint64(32)
    pairs |= np.concatenate(followers)
    seen = np.concatenate(pair_counts)
    pairs, seen = pairs[seen > 0], seen[seen > 0]
    order = np.argsort(pairs)
    pairs, seen = pairs[order], seen[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    trie = NgramTrie(level, pairs[starts], np.add.reduceat(seen, starts) if len(starts) else seen)

    out = defaultdict(list)
    for asked, fan, follower in zip(words, fans, followers, strict=True):
        at = trie.find(asked)
        out["counts"].append(totals[at].tobytes())
        out["backoff"].append(trie.backoff[at].tobytes())
        out["seen"].append(trie.follow(np.repeat(at, fan), follower).tobytes())
    return pa.table(
        {
            "chunk": table["chunk"],
            "shard": table["shard"],
            **out,
            "tokens": pa.array([int(totals.sum())] * len(words), pa.int64()),
            "distinct": pa.array([int((totals > 0).sum())] * len(words), pa.int64()),
        }
    )


def score_texts(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the log-probabilities of a chunk's texts."""
    chunk = Chunk(table["text"])
    answers = answers.sort_by("shard")  # the shards are ranges of the words' hashes
    read = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
    counts, backoff, seen = read("counts", np.int64), read("backoff", np.uint16), read("seen", np.uint16)
    tokens, distinct = (sum(answers[name].to_pylist()) for name in ("tokens", "distinct"))

    base = (counts + 1) / (tokens + distinct + 1)
    first, second = chunk.pairs >> 32, chunk.pairs & 0xFFFFFFFF
    # Within a word, followers stand in the order of their places, here as in gather_grams.
    mixed = np.log10(unquantise(seen) + unquantise(backoff)[first] * base[second])
    starts = np.append(0, np.cumsum(chunk.sizes)[:-1])
    per_text = lambda x: np.add.reduceat(x, starts)
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "held_out": pa.array(~table["training"].to_numpy().astype(bool)),
            "n_tokens": chunk.sizes,
            "n_known": per_text((counts > 0).astype(np.int64)[chunk.tokens]),
            "train_tokens": np.full(len(starts), tokens),
            "base_score": per_text(np.log10(base)[chunk.tokens]),
            "score": per_text(mixed[chunk.pair_of]),
        }
    )


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a bigram model learnt from the rows where ``training`` holds.

    Tokens are the words in lower case (A-Z) and an end. The documents are
    dealt into chunks. A chunk asks for its distinct words and pairs, which go,
    with their counts in its training texts, to the shard of their first word.
    Each shard builds its part of the trie, and its answers go back to the
    chunks, where the texts are added up. So the model is never in one place,
    and a pair crosses the network once per chunk however often it occurs.
    There are as many chunks and shards as ``spark.sql.shuffle.partitions``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability by single
    tokens, one added to each count) and ``score`` (by the model), one row per
    input row. A null text counts as empty: it has its end alone. A null
    ``training`` counts as false; repeated rows count each time; other columns
    are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        "doc_id",
        "text",
        F.coalesce(training, F.lit(False)).cast("int").alias("training"),
        F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 50)), F.lit(parts)).cast("int").alias("chunk"),
    ).repartition(parts, "chunk")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    grams = texts.groupBy("chunk").applyInArrow(lambda table: gather_grams(table, parts), GRAMS)
    answers = grams.groupBy("shard").applyInArrow(answer_grams, ANSWERS)
    return (
        texts.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(score_texts, f"doc_id {id_type}, held_out boolean, {SCORES}")
    )
