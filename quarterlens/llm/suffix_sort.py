"""Two-stage suffix sorting to a fixed depth, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a big-endian number; zeros follow the text."""
    padded = np.append(text, np.zeros(7, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8")[:, 0].astype(np.uint64)


def sort_directly(places: np.ndarray, text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``places`` by their first ``depth`` bytes.

    Numbers made of the first eight bytes bring them close to their order, which
    leaves few comparisons of long strings.
    """
    close = places[np.argsort(words_at(text)[places], kind="stable")].tolist()
    data = text.tobytes()
    return np.array(sorted(close, key=lambda at: data[at : at + depth]), np.int64)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` (bytes) in the order of the ``depth`` bytes that begin there.

    Only suffixes smaller than their successors are sorted. A bucket, the
    suffixes with one first byte, has the others first. Those follow from a scan
    of the buckets in order: when a suffix is reached, the one that begins a
    byte earlier comes next in its own bucket.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)  # where each run of a byte ends
    rises = np.append(text[change[:-1] + 1] > text[change[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, change)))
    direct = sort_directly(np.flatnonzero(smaller), text, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))
    done = []
    for byte in range(256):
        found = induced[byte]
        newest = np.concatenate(found) if found else np.zeros(0, np.int64)
        found = [newest]
        while len(newest):  # runs of the same byte
            before = newest[newest > 0] - 1
            newest = before[text[before] == byte]
            found.append(newest)
        bucket = np.concatenate([*found, direct[cuts[byte] : cuts[byte + 1]]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        heads = text[before]
        before = before[np.argsort(heads, kind="stable")]
        ends = np.cumsum(np.bincount(heads, minlength=256))
        for head in np.flatnonzero(np.diff(np.append(0, ends))):
            induced[head].append(before[ends[head - 1] if head else 0 : ends[head]])
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it, up to ``depth``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    words, size = words_at(text), len(text)
    going = np.arange(1, len(order))
    for at in range(0, depth, 8):
        a, b = order[going - 1] + at, order[going] + at
        inside = np.maximum(a, b) < size
        going, a, b = going[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = np.full(len(going), 8)
        for byte in range(8):  # the highest differing byte decides
            equal = np.where((differ >> np.uint64(56 - 8 * byte) != 0) & (equal == 8), byte, equal)
        shared[going] += np.minimum(equal, size - np.maximum(a, b))
        going = going[equal == 8]
    return np.minimum(shared, depth)
