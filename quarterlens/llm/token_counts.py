"""Token counts of documents of any length, encoded in overlapping chunks."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from quarterlens.llm.bpe import encode_words, parts

# Words whose token counts a task remembers.
REMEMBERED = 500_000
# A space between two characters that are no white space: no token, split
# pattern or special string of a byte-level tokenizer reaches across its left side.
BORDER = re.compile(r"(?<=\S)(?= \S)")


class TokenCounter:
    """Counts a text's tokens exactly as encoding it whole would.

    A chunk is counted by the words between its stable borders, which the
    counter remembers. A text longer than ``chunk`` characters is encoded in
    chunks that overlap by ``overlap``; two neighbours are spliced at a stable
    border in the overlap at which both have the end of a token. If there is
    none, the overlap widens until there is one or the text ends.
    """

    def __init__(self, definition: str, chunk: int = 50_000, overlap: int = 500):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The tokens of each text."""
        split = [text.split(" ") if len(text) <= self.chunk else [] for text in texts]
        self.learn(set().union(*(words[1:] for words in split)))
        return [self.count_one(text, words) for text, words in zip(texts, split, strict=True)]

    def count_one(self, text: str, words: list[str]) -> int:
        if not words:
            return self.count_long(text)
        counts = list(map(self.known.__getitem__, words[1:]))
        if -1 in counts or not words[0] or words[0][-1].isspace():
            return sum(map(len, self.encode(BORDER.split(text))))
        return len(self.encode(words[:1])[0]) + sum(counts)

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of each word with a space before it.

        White space at a word's ends makes its tokens depend on its neighbours; such words get -1.
        """
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = words - self.known.keys()
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(dict.fromkeys(new, -1))
        self.known.update((w, len(ids)) for w, ids in encode_words(self.tokenizer, plain))

    def encode(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def count_long(self, text: str) -> int:
        total, at = 0, 0
        while len(text) - at > self.chunk:
            splice = self.splice(text, at)
            if splice is None:
                break
            tokens, at = splice
            total += tokens
        return total + len(self.tokenizer.encode(text[at:], add_special_tokens=False))

    def splice(self, text: str, at: int) -> tuple[int, int] | None:
        """The tokens of the chunk at ``at`` up to where the next chunk takes over, and that place."""
        overlap = self.overlap
        while at + self.chunk + overlap < len(text):
            begin, end = at + self.chunk, at + self.chunk + overlap
            ends = [e for _, e in self.tokenizer.encode(text[at:end], add_special_tokens=False).offsets]
            following = self.tokenizer.encode(text[begin : end + overlap], add_special_tokens=False).offsets
            common = {at + e for e in ends} & {begin + e for _, e in following}
            # The last word may go on beyond the chunk, so its start is the last safe border.
            borders = [m.start() for m in BORDER.finditer(text, begin + 1, end - 1) if m.start() in common]
            if borders:
                border = borders[len(borders) // 2]
                return sum(at + e <= border for e in ends), border
            overlap *= 2
        return None


@functools.cache
def counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's text.

    ``definition`` is the content of a byte-level tokenizer's JSON file. No
    special tokens are added; their strings in a text count as the library
    takes them. A null text counts as empty; repeated rows are each counted;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(definition)
        for batch in parts(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens.count(texts), pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    )
