"""BPE encoding and decoding as bounded-memory transducers over a public tokenizer's merge list."""

from __future__ import annotations

import bisect
import codecs
import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words whose ids a task remembers, and bytes of text in a batch.
REMEMBERED = 200_000
BATCH_CHARS = 2_000_000


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How far from the end of a word its tokens can still change when the word goes on.

    Merges apply in the order of the list, since a token is made before any
    merge that uses it. What follows the word changes the tokens from some border
    on. A merge across that border moves it left by the merge's left part, and a
    later merge moves it on only if its right part begins at the new border, so
    begins with that left part. The longest such chain bounds the change. One
    more character covers the mark that ends a word.
    """
    first_parts: dict[str, set[str]] = {}  # of each token, what it was merged from
    reach: dict[str, int] = {}  # the longest chain so far that ends with this left part
    for left, right in merges:
        begins, longest = [right], 0
        while begins:
            token = begins.pop()
            longest = max(longest, reach.get(token, 0))
            begins.extend(first_parts.get(token, ()))
        reach[left] = max(reach.get(left, 0), len(left) + longest)
        first_parts.setdefault(left + right, set()).add(left)
    return 1 + max(reach.values(), default=0)


def encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Each word with the ids that it has after a space.

    A hundred words go to the library as one text, which is faster than one by
    one; the tokens' offsets tell them apart. Texts go one at a time: a task has
    one core, and the library's results take far more memory than the ids.
    """
    for start in range(0, len(words), 100):
        group = words[start : start + 100]
        found = tokenizer.encode(" " + " ".join(group), add_special_tokens=False)
        ids, ends = found.ids, [end for _, end in found.offsets]
        at = border = 0
        for word in group:
            border += len(word) + 1
            upto = bisect.bisect_right(ends, border, at)
            yield word, ids[at:upto]
            at = upto


class Encoder:
    """Encodes text piece by piece with the ids that the whole text would get.

    White space never lies inside a token, so a word's ids are final once it is
    complete, and words are what the encoder remembers. A word longer than
    twice the lookahead is encoded in windows: of each, the tokens that end
    before the lookahead are emitted, and the next window starts after them. A
    token border that stays in the whole word splits its encoding in two
    independent ones, which makes the restart exact. Memory is bounded by the
    window and by the number of remembered words.
    """

    def __init__(self, definition: str, lookahead: int | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        merges = (m if isinstance(m, list) else m.split(" ") for m in json.loads(definition)["model"]["merges"])
        self.lookahead = sufficient_lookahead(merges) if lookahead is None else lookahead
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text, as arrays of C ints."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = words - self.known.keys()
        long = {w for w in new if len(w) > 2 * self.lookahead}
        for word, ids in encode_words(self.tokenizer, list(new - long)):
            self.known[word] = array("i", ids).tobytes()
        for word in long:
            self.known[word] = b"".join(array("i", ids).tobytes() for ids in self.stream(word))
        return [array("i", b"".join(map(self.known.__getitem__, words))) for words in split]

    def stream(self, word: str) -> Iterator[list[int]]:
        """The ids of a long word, a window at a time."""
        window, at = 2 * self.lookahead, 0
        while len(word) - at > window:
            found = self.tokenizer.encode(word[at : at + window], add_special_tokens=False)
            stable = max(
                (k for k, (_, end) in enumerate(found.offsets, 1) if end <= self.lookahead and self.cuts(word, at + end)),
                default=0,
            )
            if not stable:  # no border to restart from: the window has to grow
                window *= 2
                continue
            yield found.ids[:stable]
            at += found.offsets[stable - 1][1]
            window = 2 * self.lookahead
        yield self.tokenizer.encode(word[at:], add_special_tokens=False).ids

    @staticmethod
    def cuts(word: str, at: int) -> bool:
        """Whether the split pattern and normalisation treat both sides of ``at`` as they would apart.

        True between two letters that don't compose, away from apostrophes
        (contractions are split off as units) and special tokens.
        """
        a, b = word[at - 1 : at], word[at : at + 1]
        return (
            (a + b).isalpha()
            and unicodedata.normalize("NFC", a + b) == unicodedata.normalize("NFC", a) + unicodedata.normalize("NFC", b)
            and not re.search(r"['|<>]", word[max(0, at - 20) : at + 20])
        )


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Decoder:
    """Turns ids into text as they come.

    For a byte-level decoder the state is the UTF-8 sequence begun so far;
    without a decoder the tokens themselves are joined by spaces.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        kind = (tokenizer.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no incremental decoder for {kind}")
        self.bytewise = kind == "ByteLevel"
        names = {i: t for t, i in tokenizer["model"]["vocab"].items()}
        names |= {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        if self.bytewise:
            table = byte_characters()
            names = {
                i: bytes(map(table.__getitem__, t)) if all(c in table for c in t) else t.encode()
                for i, t in names.items()
            }
        self.names = names
        self.reset()

    def reset(self) -> None:
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """The text that ``ids`` complete; ``final`` ends the text."""
        names = map(self.names.__getitem__, ids)
        if self.bytewise:
            text = self.utf8.decode(b"".join(names), final)
        else:
            text = " ".join(names)
            if self.begun and text:
                text = f" {text}"
            self.begun = self.begun or bool(text)
        if final:
            self.reset()
        return text


@functools.cache
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(definition)


@functools.cache
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def parts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that ``column`` holds about ``BATCH_CHARS`` bytes in each."""
    for batch in batches:
        size = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        rows = max(1, BATCH_CHARS // size)
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def ids_column(coder: Encoder, texts: pa.Array) -> pa.ListArray:
    ids = coder.encode([t or "" for t in texts.to_pylist()])
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def text_column(coder: Decoder, ids: pa.ListArray) -> pa.Array:
    flat = ids.flatten().to_numpy(zero_copy_only=False).tolist()  # much faster than lists of Arrow's scalars
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return pa.array([coder.feed(flat[a:b], final=True) for a, b in zip([0, *ends], ends, strict=False)], pa.string())


def encode_documents(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row's text, without special tokens added.

    ``definition`` is the content of a tokenizer's JSON file. With ``decode``,
    ``decoded`` has the text that the ids stand for. A null text counts as empty
    and has no ids; repeated rows are each encoded; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            columns = {"doc_id": batch.column("doc_id"), "ids": ids_column(encoder(definition), batch.column("text"))}
            if decode:
                columns["decoded"] = text_column(decoder(definition), columns["ids"])
            yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()  # the worker may idle while others need the memory

    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, f"{schema}, decoded string" if decode else schema)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``text``: what each row's ``ids`` stand for, special tokens included.

    Null ids decode to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "ids"):
            texts = text_column(decoder(definition), batch.column("ids"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
