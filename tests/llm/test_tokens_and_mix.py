"""Tokens, language model, mix and shards against the libraries and brute force."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

import corpus_pipeline
from quarterlens.llm import bpe, language_model, mixing, sharding, token_counts
from quarterlens.llm.ngram_trie import Monotone

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_token_counts_match_the_library(docs, rows, no_docs, repeated, definition):
    content = definition("byte_bpe_50k.json")
    whole = plain_tokenizer(content)
    expected = {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t, *_ in rows}
    found = token_counts.count_tokens(docs, content).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == expected
    chunked = token_counts.TokenCounter(content, chunk=70, overlap=9)
    assert chunked.count([t or "" for _, t, *_ in rows]) == list(expected.values())
    assert token_counts.count_tokens(no_docs, content).count() == 0
    assert token_counts.count_tokens(repeated, content).count() == 8


def test_ids_and_text_match_the_library(docs, rows, no_docs, definition):
    content = definition("word_bpe_49k.json")
    whole = plain_tokenizer(content)
    encoded = bpe.encode_documents(docs, content, decode=True)
    for r in encoded.collect():
        text = next(t for i, t, *_ in rows if i == r["doc_id"]) or ""
        ids = whole.encode(text, add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    again = bpe.decode_documents(encoded, content).collect()
    assert {tuple(r) for r in again} == {(r["doc_id"], r["decoded"]) for r in encoded.collect()}
    assert bpe.encode_documents(no_docs, content).count() == 0


def test_tokens_before_the_lookahead_are_final():
    # Merge lists and words made up for the test.
    rng = random.Random(11)
    chains = 0
    for _ in range(400):
        tokens, merges = ["a", "b", "c"], []
        for _ in range(rng.randrange(1, 25)):
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        model = BPE({t: k for k, t in enumerate(tokens)}, merges)
        ends = lambda word, model=model: {(t.value, t.offsets[1]) for t in model.tokenize(word)}
        lookahead = bpe.sufficient_lookahead(merges)
        chains += lookahead > 1 + max((len(left) for left, _ in merges), default=0)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 60)))
            cut = rng.randrange(len(word))
            early = {t for t in ends(word[:cut]) if t[1] <= cut - lookahead} if cut else set()
            assert early <= ends(word)
    assert chains > 100


def test_words_longer_than_the_real_lookahead_stream(definition):
    content = definition("word_bpe_49k.json")
    coder, whole = bpe.Encoder(content), plain_tokenizer(content)
    assert coder.lookahead < 1000
    rng = random.Random(3)
    pieces = [t.removesuffix("</w>") for t in whole.get_vocab() if t.removesuffix("</w>").isascii() and t.removesuffix("</w>").isalpha()]
    # Made up for the test: joined tokens, one letter over and over, digits and signs without a place to cut.
    words = ["".join(rng.choices(sorted(pieces), k=3000)), "a" * 9001, "haha" * 2000, "7" * 5000, "=-" * 3000, "don't" * 900]
    for word, ids in zip(words, coder.encode(words), strict=True):
        assert list(ids) == whole.encode(word, add_special_tokens=False).ids


def test_long_words_stream_and_bytes_decode_in_parts(definition):
    content = definition("word_bpe_49k.json")
    rng = random.Random(2)
    word = "".join(rng.choice("abcdefghéthein") for _ in range(9000))
    streaming = bpe.Encoder(content, lookahead=60)
    assert list(streaming.encode([word])[0]) == plain_tokenizer(content).encode(word, add_special_tokens=False).ids
    content = definition("byte_bpe_50k.json")
    whole, decoder = plain_tokenizer(content), bpe.Decoder(content)
    ids = whole.encode("é中文 \U0001f600 done", add_special_tokens=False).ids
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], final=True) == whole.decode(ids)


def test_monotone_sequences_and_successors():
    rng = np.random.default_rng(5)
    values = np.sort(rng.integers(0, 10**12, 300).astype(np.uint64))
    coded = Monotone.encode(values, 10**12)
    assert np.array_equal(coded[np.arange(300)], values)
    wanted = np.append(values[::7], rng.integers(0, 10**12, 50).astype(np.uint64))
    at = coded.successor(np.zeros(len(wanted), np.int64), np.full(len(wanted), 300), wanted)
    assert np.array_equal(at, np.searchsorted(values, wanted))


def test_language_model(docs, rows, no_docs, repeated, spark, sf001):
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    total = sum(counts.values())
    for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect():
        words = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words) and math.isclose(r["base_score"], base)
        assert r["held_out"] == (r["doc_id"] % 3 == 0) and r["score"] < 0
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0
    assert language_model.score_documents(repeated, F.lit(None)).count() == 8
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language_model.score_documents(corpus, F.col("doc_id") % 5 != 0).where("held_out")
    base, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base  # both negative: the model finds unseen texts more probable


def test_mix_reaches_targets(docs, rows, no_docs, repeated):
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    sizes = Counter()
    for i in size:
        sizes[source[i]] += size[i]
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]]:
        for s in over:
            target[s] = 3 * sizes[s]
            free.remove(s)
        left = sum(sizes.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    pieces = mixing.mix_sources(docs, block_words=64).cache()
    taken = Counter()
    found = mixing.words_taken(pieces).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["taken"] <= 3 * r["size"]
        assert math.isclose(r["target"], target[r["source"]], rel_tol=1e-9)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    slots = pieces.where("slot is not null").groupBy("slot").agg(F.countDistinct(F.coalesce("source", F.lit("null"))).alias("n"), F.sum("words"))
    assert all(r["n"] == 1 and r[2] <= 64 for r in slots.collect())
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.words_taken(mixing.mix_sources(repeated)).count() == 8


def test_shards_hold_equal_bytes(docs, rows, no_docs, repeated):
    many = docs.crossJoin(docs.sparkSession.range(30)).withColumn("doc_id", F.col("doc_id") * 1000 + F.col("id"))
    load, slots = Counter(), {}
    found = sharding.assign_shards(many, shards=5).collect()
    assert len(found) == 30 * len(rows)
    for r in found:
        load[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) < 1.02 * min(load.values())
    small = {r["doc_id"]: r for r in sharding.assign_shards(docs, 4).collect()}
    for i, t, *_ in rows:
        data = (t or "").encode()
        assert (small[i]["size"], small[i]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert sharding.assign_shards(no_docs).count() == 0 and sharding.assign_shards(repeated).count() == 8


def test_a_new_shard_moves_few_arcs():
    loads = [(arc, 1 + arc % 7) for arc in range(0, 65536, 16)]
    before, after = sharding.place_arcs(loads, 10, slack=0.25), sharding.place_arcs(loads, 11, slack=0.25)
    assert sum(before[a] != after[a] for a in before) < 0.3 * len(loads)


def test_pipeline_stages_keep_columns(spark, docs, no_docs, repeated):
    for docs_given in (docs, repeated, no_docs):
        left = docs_given
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, "")
            assert left.columns == docs.columns
            left = spark.createDataFrame(left.collect(), left.schema)
        assert corpus_pipeline.STAGES[-1][1](spark, left, "").count() == left.count()


def test_any_stretch_of_the_schedule_has_the_target_shares(spark):
    rows = [(k, "word " * (20 + k % 30), "abc"[k % 7 % 3]) for k in range(3000)]
    pieces = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=100)
    found = sorted(pieces.where("words > 0").collect(), key=lambda r: r["slot"])
    targets = {r["source"]: r["target"] for r in found}
    slots = found[-1]["slot"] + 1
    for tenth in range(10):
        words = Counter()
        for r in found:
            if r["slot"] * 10 // slots == tenth:
                words[r["source"]] += r["words"]
        for source, target in targets.items():
            assert abs(words[source] / sum(words.values()) - target / sum(targets.values())) < 0.03
    first = {}
    for r in reversed(found):
        first[r["doc_id"]] = r["slot"]
    assert {r["doc_id"]: r["first_slot"] for r in mixing.words_taken(pieces).where("taken > 0").collect()} == first
