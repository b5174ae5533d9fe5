"""A two-level n-gram trie in Elias-Fano coded arrays."""

from __future__ import annotations

import numpy as np

# Probabilities are kept as 16-bit steps on a logarithmic scale.
STEPS_PER_DIGIT = 4096
NOTHING = np.uint16(0xFFFF)


def quantise(probability: np.ndarray) -> np.ndarray:
    """Codes of probabilities, rounded down so that their sum stays at most one; zero has a code of its own."""
    with np.errstate(divide="ignore"):
        steps = np.ceil(-np.log10(probability) * STEPS_PER_DIGIT)
    return np.minimum(steps, NOTHING).astype(np.uint16)


def unquantise(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == NOTHING, 0.0, 10.0 ** (codes / -STEPS_PER_DIGIT))


class Monotone:
    """A non-decreasing sequence of n numbers below ``universe`` in about 2 + log2(universe / n) bits each.

    The low bits of each number are packed; the high parts are a row of bits in
    which the i-th one stands at place high + i. Both are byte strings, so a
    stored level is used where it lies. Reading starts by finding the places.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        places = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
        self.base = (places - np.arange(count)).astype(np.uint64) << np.uint64(low_bits)
        self.words = np.frombuffer(low, np.uint8)

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> Monotone:
        count = len(values)
        low_bits = min(56, max(0, (universe // max(1, count)).bit_length() - 1))
        whole = -(-low_bits // 8)  # low parts take whole bytes, which makes them directly readable
        low_bits = 8 * whole
        lows = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :whole]
        highs = (values >> np.uint64(low_bits)).astype(np.int64) if low_bits < 64 else np.zeros(count, np.int64)
        row = np.zeros(int(highs[-1]) + count if count else 0, np.uint8)
        row[highs + np.arange(count)] = 1
        return cls(count, low_bits, lows.tobytes(), np.packbits(row).tobytes())

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        whole, values = self.low_bits // 8, self.base[at]
        for byte in range(whole):
            values = values | self.words[at * whole + byte].astype(np.uint64) << np.uint64(8 * byte)
        return values

    def successor(self, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For each query the first place in [begin, end) whose number is at least ``wanted``, else ``end``."""
        begin, end = begin.copy(), end.copy()
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            less = self[middle] < wanted[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        return begin


class NgramTrie:
    """Words, and under each word those that have followed it, with interpolated probabilities.

    ``words`` are sorted 64-bit hashes. The followers of word i are the numbers
    ``i << 32 | follower`` between ``pointers[i]`` and ``pointers[i + 1]``, where
    a follower is a 32-bit hash. ``seen`` holds the discounted probability of each
    follower, ``backoff`` the weight of the shorter context.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, counts: np.ndarray):
        """``pairs``: distinct sorted numbers as above; ``counts``: how often each was seen, at least once."""
        size = len(words)
        self.words = Monotone.encode(words, 1 << 64)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        self.followers = Monotone.encode(pairs, max(1, size) << 32)
        self.pointers = Monotone.encode(np.searchsorted(owner, np.arange(size + 1)).astype(np.uint64), len(pairs) + 1)
        total = np.bincount(owner, counts, size)
        kinds, once, twice = (np.bincount(owner[x], minlength=size) for x in (counts > 0, counts == 1, counts == 2))
        # Absolute discounting; the discount follows from how many followers came once and twice.
        discount = (once + 0.5) / (once + 2 * twice + 1)
        self.seen = quantise((counts - discount[owner]) / total[owner])
        self.backoff = quantise(np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0))

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word's hash, or -1."""
        at = self.words.successor(np.zeros(len(words), np.int64), np.full(len(words), self.words.count), words)
        inside = at < self.words.count
        inside[inside] = self.words[at[inside]] == words[inside]
        return np.where(inside, at, -1)

    def follow(self, places: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The code of each follower's probability after the word at ``places`` (-1: none)."""
        codes = np.full(len(places), NOTHING)
        known = np.flatnonzero(places >= 0)
        places = places[known]
        begin, end = (self.pointers[places + k].astype(np.int64) for k in (0, 1))
        wanted = places.astype(np.uint64) << np.uint64(32) | followers[known].astype(np.uint64)
        at = self.followers.successor(begin, end, wanted)
        hit = at < end
        hit[hit] = self.followers[at[hit]] == wanted[hit]
        codes[known[hit]] = self.seen[at[hit]]
        return codes
