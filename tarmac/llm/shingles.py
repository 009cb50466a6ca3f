"""Word and shingle hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

A word is a run of bytes other than space and tab..carriage return; A-Z count as a-z. Words and shingles
become 64-bit hashes, so a column of any length costs a few passes over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Bytes hashed at a time; bounds the working memory, not the length of a text."""

RUN_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_WEIGHTS[65:91] = _WEIGHTS[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < count:
        _TABLES["up"] = _powers(_BASE, count)
        _TABLES["down"] = _powers(pow(_BASE, -1, 2**64), count)
    return _TABLES["up"], _TABLES["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets into them; a null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``size`` bytes, to work on one after another; a longer text is a run by itself."""
    ends = np.cumsum(np.diff(text_bytes(texts)[1]))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(low, high)
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word (one more entry at the end)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + BLOCK_BYTES, "right")))
        first, last = starts[low], ends[high - 1]
        up, down = _power_tables(int(last - first) + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_WEIGHTS[data[first:last]] * up[: last - first], out=sums[1:])
        s, e = starts[low:high] - first, ends[low:high] - first
        hashes[low:high] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        low = high
    return hashes, np.searchsorted(starts, offsets)


def distinct_hashes(owner: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, ascending, from hashes in the order of their texts."""
    edges = np.searchsorted(owner, np.arange(texts + 1)).tolist()
    for low, high in zip(edges, edges[1:], strict=False):
        hashes[low:high].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending within it, and the text index of each.

    A text with fewer than ``width`` words is one shingle; a text without words has none.
    """
    words, first = word_hashes(*text_bytes(texts))
    counts = np.diff(first)
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    for k in range(min(width, len(words))):
        factor = np.uint64((2 * k + 3) * _BASE % 2**64 | 1)
        total[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * factor, np.uint64(0))
    owner = np.repeat(np.arange(len(counts)), counts)
    keep = left >= np.minimum(width, np.repeat(counts, counts))
    owner, hashes = owner[keep], mix(total[keep] + np.minimum(left[keep], width).astype(np.uint64))
    return distinct_hashes(owner, hashes, len(counts))
