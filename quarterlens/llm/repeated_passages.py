"""Removal of passages that occur more than once in a corpus, to the byte."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.suffix_sort import common_prefixes, sort_suffixes

GRAM = 32
PLACE_BITS = 20
# Bytes of a text that are searched for anchors at once, and bytes of pieces that are sorted at once.
STRETCH = 1 << PLACE_BITS
SORTED_AT_ONCE = 1_000_000


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on."""
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each string of ``length`` bytes to the place of its smallest gram, the first of equals.

    Equal strings choose the same gram, wherever they are. Returns the grams'
    hashes and the range of string starts that each is chosen by.
    """
    hashes, firsts, lasts = [], [], []
    window = length - GRAM + 1
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(text) - length + 1, STRETCH - length + 1):
        grams = gram_hashes(data[begin : begin + STRETCH])
        size = len(grams)
        places = np.arange(size, dtype=np.uint64)
        ranked = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
        rows = -(-size // window)
        table = np.full(rows * window, np.iinfo(np.uint64).max)
        table[:size] = ranked
        table = table.reshape(rows, window)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = size - window + 1
        chosen = np.minimum(behind[:starts], ahead[window - 1 : window - 1 + starts])
        chosen = (chosen & np.uint64(STRETCH - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        # The smallest hashes begin with zeros; a product by an odd number spreads them over the shards.
        hashes.append(grams[chosen[first]] * np.uint64(0x94D049BB133111EB))
        firsts.append(first + begin)
        lasts.append(np.append(first[1:], starts) - 1 + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(lasts)


def texts_of(table: pa.Table) -> list[bytes]:
    """The texts of a chunk in an order that doesn't depend on how the rows arrived."""
    table = table.sort_by([("doc_id", "ascending"), ("mark", "ascending")])
    return [(t or "").encode() for t in table["text"].to_pylist()]


def shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Deal hashes into ``shards`` equal ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def distinct_grams(table: pa.Table, shards: int, length: int) -> pa.Table:
    """The anchors' distinct hashes in a chunk and whether each occurs again there, a row per shard."""
    found = [anchors(text, length)[0] for text in texts_of(table)]
    hashes, counts = np.unique(np.concatenate(found), return_counts=True)
    shard = shards_of(hashes, shards)
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    cut = lambda x: [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "chunk": pa.array([table["chunk"][0].as_py()] * shards, pa.int32()),
            "shard": pa.array(range(shards), pa.int32()),
            "hashes": cut(hashes),
            "again": cut(counts > 1),
        }
    )


def repeated_grams(table: pa.Table) -> pa.Table:
    """Of each chunk's hashes, those that occur twice or more anywhere."""
    asked = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    again = np.concatenate([np.frombuffer(x.as_py(), bool) for x in table["again"]])
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    repeated = (np.bincount(place, 1 + again) > 1)[place]
    cuts = np.cumsum([0, *map(len, asked)])
    told = [x[repeated[a:b]].tobytes() for x, a, b in zip(asked, cuts, cuts[1:], strict=False)]
    return pa.table({"chunk": table["chunk"], "hashes": told})


def cut_pieces(table: pa.Table, told: pa.Table, shards: int, length: int) -> pa.Table:
    """The text around each repeated anchor, once per chunk, with all its places there."""
    repeated = np.sort(np.frombuffer(b"".join(told["hashes"].to_pylist()), np.uint64))
    pieces: dict[bytes, list[int]] = defaultdict(list)
    gram_of = {}
    for number, text in enumerate(texts_of(table)):
        hashes, firsts, lasts = anchors(text, length)
        at = np.searchsorted(repeated, hashes)
        hit = at < len(repeated)
        hit[hit] = repeated[at[hit]] == hashes[hit]
        for gram, a, b in zip(hashes[hit].tolist(), firsts[hit].tolist(), lasts[hit].tolist(), strict=True):
            piece = text[a : b + length]
            pieces[piece] += number, a
            gram_of[piece] = gram
    grams = np.fromiter(map(gram_of.__getitem__, pieces), np.uint64, len(pieces))
    return pa.table(
        {
            "chunk": pa.array([table["chunk"][0].as_py() if table.num_rows else 0] * len(pieces), pa.int32()),
            "shard": shards_of(grams, shards).astype(np.int32),
            "gram": grams.view(np.int64),
            "piece": pa.array(pieces, pa.binary()),
            "places": pa.array([np.array(p, np.int64).tobytes() for p in pieces.values()], pa.binary()),
        }
    )


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For distinct pieces, the places in each where a string begins that also begins elsewhere in them."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(len(text)) - np.repeat(begins, sizes) <= np.repeat(sizes - length, sizes)
    order = sort_suffixes(text, length)
    order = order[inside[order]]
    same = common_prefixes(text, order, length) >= length
    marked = np.zeros(len(text), bool)
    marked[order[same | np.append(same[1:], False)]] = True
    return [np.flatnonzero(marked[a : a + n]) for a, n in zip(begins, sizes, strict=True)]


def runs(starts: np.ndarray) -> np.ndarray:
    """Numbers in ascending order as rows of first and last of each unbroken run."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return np.stack([starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]], axis=1)


def compare_pieces(table: pa.Table, length: int) -> pa.Table:
    """Find the repeated strings among a shard's pieces and send them to the places of the pieces."""
    owners: dict[bytes, list[int]] = defaultdict(list)
    for row, piece in enumerate(table["piece"].to_pylist()):
        owners[piece].append(row)
    places = [np.frombuffer(p, np.int64).reshape(-1, 2) for p in table["places"].to_pylist()]
    chunks, grams = table["chunk"].to_pylist(), table["gram"].to_pylist()
    # Pieces of one anchor stay together, so that the sorted blocks are independent.
    groups: dict[int, list[bytes]] = defaultdict(list)
    for piece, rows in owners.items():
        groups[grams[rows[0]]].append(piece)
    out: dict[str, list] = {"chunk": [], "places": [], "runs": []}

    def tell(piece: bytes, found: np.ndarray) -> None:
        for row in owners[piece]:
            out["chunk"].append(chunks[row])
            out["places"].append(places[row].tobytes())
            out["runs"].append(found.tobytes())

    block: list[bytes] = []

    def finish() -> None:
        for piece, starts in zip(block, repeated_starts(block, length), strict=True):
            if len(starts):
                tell(piece, runs(starts))
        block.clear()

    for group in groups.values():
        for piece in group:
            if sum(len(places[row]) for row in owners[piece]) > 1:
                tell(piece, np.array([[0, len(piece) - length]]))
        if len(group) > 1:
            block += group
            if sum(map(len, block)) > SORTED_AT_ONCE:
                finish()
    if block:
        finish()
    return pa.table(
        {
            "chunk": pa.array(out["chunk"], pa.int32()),
            "places": pa.array(out["places"], pa.binary()),
            "runs": pa.array(out["runs"], pa.binary()),
        }
    )


def remove_spans(table: pa.Table, told: pa.Table, length: int) -> pa.Table:
    """Take the repeated strings out of a chunk's texts."""
    spans = defaultdict(list)
    for places, found in zip(told["places"].to_pylist(), told["runs"].to_pylist(), strict=True):
        found = np.frombuffer(found, np.int64).reshape(-1, 2)
        for number, at in np.frombuffer(places, np.int64).reshape(-1, 2).tolist():
            spans[number].append(found + [at, at + length])
    table = table.sort_by([("doc_id", "ascending"), ("mark", "ascending")])
    kept, removed, n_spans = [], [], []
    for number, text in enumerate((t or "").encode() for t in table["text"].to_pylist()):
        rest, at, gone, count = [], 0, 0, 0
        begin = end = 0
        for a, b in sorted(np.concatenate(spans[number]).tolist()) if number in spans else ():
            if a > end or not count:
                rest.append(text[at:a])
                gone, count, begin = gone + end - begin, count + 1, a
            at = end = max(end, b)
        rest.append(text[at:])
        kept.append(b"".join(rest))
        removed.append(gone + end - begin)
        n_spans.append(count)
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(n_spans, pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also begins anywhere else in the corpus.

    Equal strings contain the same smallest gram, so only strings around equal
    grams have to be compared. The documents are dealt into chunks, which first
    ask which of their anchor grams are repeated, then send the text around
    those to the grams' shards. There, distinct pieces are suffix-sorted in two
    stages, and strings whose neighbour in that order shares ``length`` bytes are
    repeated. Strings are judged on the input, whole texts in UTF-8; matches
    never cross documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes), one row per input row. A null text
    counts as empty; repeated rows repeat each other's strings; other columns are
    ignored. ``length`` must exceed 32.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = F.xxhash64("text")
    texts = docs.select(
        "doc_id", "text", mark.alias("mark"), F.pmod(F.xxhash64("doc_id", mark), F.lit(parts)).cast("int").alias("chunk")
    ).repartition(parts, "chunk")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    chunks = texts.groupBy("chunk")
    told = (
        chunks.applyInArrow(
            lambda table: distinct_grams(table, parts, length), "chunk int, shard int, hashes binary, again binary"
        )
        .groupBy("shard")
        .applyInArrow(repeated_grams, "chunk int, hashes binary")
    )
    pieces = chunks.cogroup(told.groupBy("chunk")).applyInArrow(
        lambda table, told: cut_pieces(table, told, parts, length), "chunk int, shard int, gram long, piece binary, places binary"
    )
    # Sorting takes long for its bytes, so these partitions must not be merged by size.
    spans = pieces.repartitionById(parts, "shard").groupBy("shard").applyInArrow(
        lambda table: compare_pieces(table, length), "chunk int, places binary, runs binary"
    )
    return chunks.cogroup(spans.groupBy("chunk")).applyInArrow(
        lambda table, told: remove_spans(table, told, length),
        f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary",
    )
