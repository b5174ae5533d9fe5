"""Exact copies, quality rules, near copies, repeated passages and URLs against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from quarterlens.llm import exact_copies, quality, repeated_passages, simhash, suffix_sort, url_reputation
from quarterlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies_keep_the_longest_then_smallest(docs, rows, no_docs, repeated):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    found = {r["doc_id"]: r for r in exact_copies.find_exact_copies(docs, fan_in=2, levels=3).collect()}
    assert len(found) == len(rows)
    for bare, members in groups.items():
        for _, doc_id in members:
            r = found[doc_id]
            assert (r["keep_id"], r["group_size"]) == (min(members)[1], len(members))
            assert r["kept"] == (doc_id == min(members)[1])
            assert r["text_sha256"] == hashlib.sha256(bare.encode()).hexdigest()
    assert exact_copies.find_exact_copies(no_docs).count() == 0
    twice = exact_copies.find_exact_copies(repeated).collect()
    assert len(twice) == 8 and sum(r["kept"] for r in twice) == len({r["text_sha256"] for r in twice})


def test_quality_measures(docs, rows, no_docs, repeated):
    found = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[doc_id]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_repeat_words"] == len(inside)
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
    assert quality.judge_quality(no_docs).count() == 0 and quality.judge_quality(repeated).count() == 8


def test_lines_of_a_host_are_furniture_but_copies_are_not(spark):
    words = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    menu = " ".join(f"menu{j}" for j in range(80))
    framed = [(k, f"{menu}\n{words(k, 60)}", "host") for k in range(20)]
    copies = [(100 + k, words(999, 90) + f"\nversion {k}", "host") for k in range(20)]
    docs = spark.createDataFrame(framed + copies, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, max_line_docs=10).collect()}
    assert not any(kept[k] for k in range(20)) and all(kept[100 + k] for k in range(20))


def invented_words(k, n):
    return " ".join(f"w{k}x{j}" for j in range(n))


def test_kept_documents_lose_their_menu_line(spark):
    rows = [(k, f"Home  News\n\n{invented_words(k, 60)}\n home  news ", "host", 99) for k in range(20)]
    rows.append((20, f"Home  News\n{invented_words(20, 60)}", "elsewhere", 99))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = {r["doc_id"]: r for r in quality.judge_quality(docs, max_line_docs=10).collect()}
    for k in range(20):
        assert found[k]["kept"] and found[k]["n_furniture_words"] == 4
        assert found[k]["text"] == "\n" + invented_words(k, 60)
    assert found[20]["text"] == rows[20][1]


def test_pipeline_passes_on_texts_without_menu_lines(spark):
    rows = [(f"Home News\n{invented_words(k, 60)}", k, "host", 99) for k in range(60)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, source string, n_chars int")
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = {(r["doc_id"], r["text"], r["n_chars"]) for r in kept.collect()}
    assert found == {(k, invented_words(k, 60), len(invented_words(k, 60))) for k in range(60)}


def test_copies_do_not_hide_a_recurring_line(spark):
    footer = "all rights reserved by the owner"
    edited = lambda k, c: invented_words(k, 60) + f" copy{c}" * (c > 2)
    rows = [(10 * k + c, f"{edited(k, c)}\n{footer}", "host") for k in range(12) for c in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for limit, words in ((11, 6), (12, 0)):
        found = quality.judge_quality(docs, max_line_docs=limit).collect()
        assert len(found) == 72 and {r["n_furniture_words"] for r in found} == {words}


@pytest.mark.parametrize("own", [60, 30, 20, 10])
def test_pages_that_are_mostly_menu_go(spark, own):
    menu = invented_words("menu", 80)
    docs = spark.createDataFrame([(k, f"{menu}\n{invented_words(k, own)}", "host") for k in range(20)], "doc_id long, text string, source string")
    found = quality.judge_quality(docs, max_line_docs=10).collect()
    assert {(r["n_furniture_words"], r["kept"]) for r in found} == {(80, False)}


def test_most_near_copies_are_linked(spark):
    # Made-up texts in groups of twenty, each copy with one word replaced, anywhere.
    rng = np.random.default_rng(4)
    rows = []
    for group in range(30):
        words = np.array(invented_words(group, 200).split(), object)
        for copy in range(20):
            edited = words.copy()
            edited[rng.integers(200)] = f"edit{copy}"
            rows.append((" ".join(edited), "host", group))
    docs = spark.createDataFrame(rows, "text string, source string, n int")
    texts = quality.measure_texts(docs).cache()
    links = {r["node"]: r["root"] for r in quality.near_copies(texts, 80).collect()}
    keys = docs.select("n", quality.text_key(docs["source"], docs["text"]).alias("key")).collect()
    families = {}
    for r in keys:
        families.setdefault(r["n"], []).append(links.get(r["key"], r["key"]))
    linked = sum(max(map(roots.count, roots)) for roots in families.values())
    assert linked >= 0.9 * len(rows) and len({root for roots in families.values() for root in roots}) >= 30


def test_lines_of_short_documents_count(spark):
    notice = "please log in to read this page"
    rows = [(k, f"{notice}\n{invented_words(k, 60 if k < 5 else 9)}", "host") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality.judge_quality(docs, max_line_docs=10).collect()
    assert all(r["n_furniture_words"] == 7 and r["kept"] == (r["doc_id"] < 5) for r in found)


def test_near_copies_match_all_pairs(docs, rows, no_docs, repeated):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    prints = {doc_id: fingerprint(text) for doc_id, text, *_ in rows}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.find_near_copies(docs).collect()}
    assert found == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}
    assert simhash.find_near_copies(no_docs).count() == 0 and simhash.find_near_copies(repeated).count() == 8


def test_close_fingerprints_in_crowded_tries(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64), axis=1)
    values = np.unique(np.append(rng.choice(centres, 400) ^ flips, centres))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    roots = np.arange(len(values))
    while not np.array_equal(roots, low := np.where(near, roots[None, :], len(values)).min(axis=1)):
        roots = low
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for slice_size in (20_000, 7):
        edges = simhash.close_fingerprints(prints, 3, slice_size)
        linked = {r["node"]: r["root"] for r in connected_components(edges).collect()}
        found = [linked.get(int(v), int(v)) for v in values.view(np.int64)]
        assert len(set(zip(found, roots.tolist()))) == len(set(found)) == len(set(roots.tolist()))


def test_components_of_chains(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 105), (105, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(1, 61)} | {(101, 100), (105, 100)}


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for letters, size in ((2, 500), (5, 700), (1, 60), (200, 400)):
        text = rng.integers(0, letters, size).astype(np.uint8)
        data, order = text.tobytes(), suffix_sort.sort_suffixes(text, 40)
        assert sorted(order.tolist()) == list(range(size))
        keys = [data[k : k + 40] for k in order]
        assert keys == sorted(keys)
        shared = suffix_sort.common_prefixes(text, order, 40)
        for k in range(1, size):
            a, b = keys[k - 1], keys[k]
            assert shared[k] == next((j for j in range(min(len(a), len(b))) if a[j] != b[j]), min(len(a), len(b)))


def test_repeated_passages_match_brute_force(docs, rows, no_docs, repeated):
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        r = found[doc_id]
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), int(gone.sum()), spans)
        assert bytes(r["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(repeated).count() == 8


def test_urls_by_rule_then_reputation(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/")]
    urls = ["http://A.com/", "https://m.bad.com/x/1?q", "http://www.BAD.com/x/", "http://xbad.com/x/", "http://bad.com"]
    urls += [None, "no host", "http://é.org?x=/"]
    pages = [(k, u, None) for k, u in enumerate(urls)]
    pages += [(100 + k, f"http://spam.net/{k}", "h") for k in range(60)] + [(200, "http://new.spam.net/", "h")]
    pages += [(300 + k, f"http://fine.org/{k}", "h") for k in range(60)]
    pages = spark.createDataFrame(pages, "page_id long, url string, host string")
    outcomes = [(100 + k, True) for k in range(50)] + [(300 + k, False) for k in range(50)] + [(310, None), (None, True)]
    outcomes = spark.createDataFrame(outcomes, "page_id long, bad boolean")
    found = {r["page_id"]: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [found[k]["rule"] for k in range(8)] == ["com/", "bad.com/x/", "www.bad.com/x/", "com/"] + [None] * 4
    assert [found[k]["verdict"] for k in range(4)] == ["allow", "block", "allow", "allow"]
    assert (found[5]["host"], found[7]["host"], found[7]["path"]) == ("", "é.org", "")
    assert {found[100 + k]["verdict"] for k in range(60)} == {"block"} and found[301]["verdict"] == "allow"
    assert found[301]["bad_rate"] < found[200]["bad_rate"] < found[100]["bad_rate"]
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0
