"""Equal substrings of many strings, from merged Burrows-Wheeler transforms of shards.

Each shard's suffixes are sorted alone. The transforms are then merged by refining their interleave: a stable sort of
the interleaved transform by its own symbols extends the sorted context by one symbol, so no suffix is compared again.
Where a boundary between neighbours appears, their common prefix ends; what is left without one is a repeat.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 19
_END = 0xFF
"""Ends each string; no UTF-8 text contains it."""


def _sort_shard(text: np.ndarray, width: int) -> np.ndarray:
    """Positions of a circular text in the order of the ``width`` bytes from each, by doubling ranks."""
    size = len(text)
    turned = np.concatenate((text, np.resize(text, 8))).astype(np.uint64)
    rank = np.zeros(size, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | turned[k : k + size]
    depth = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if depth == width:
            return order
        values = rank[order]
        codes = np.zeros(size, np.uint64)
        codes[order[1:]] = np.cumsum(values[1:] != values[:-1]).astype(np.uint64)
        step = min(depth, width - depth)
        rank, depth = (codes << np.uint64(32)) | np.roll(codes, -step), depth + step


def repeat_classes(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order all positions of ``text`` so that those with equal next ``width`` bytes stand together; number these classes.

    ``text`` is read in shards, each circular, so it should hold whole strings that end with ``_END``, and only
    positions with ``width`` bytes before that end have a meaning. ``width`` is even and at least 8.
    """
    cuts = [0]
    ends = np.flatnonzero(text == _END) + 1
    while cuts[-1] < len(text):
        cuts.append(int(ends[min(len(ends) - 1, np.searchsorted(ends, cuts[-1] + SHARD_BYTES))]))
    positions, symbols = [], []
    for low, high in zip(cuts, cuts[1:], strict=False):
        shard = text[low:high]
        order = _sort_shard(shard, width)
        positions.append(order + low)
        # Two bytes make one symbol, which halves the number of rounds.
        symbols.append(np.roll(shard, 2)[order].astype(np.uint16) << np.uint16(8) | np.roll(shard, 1)[order])
    where, symbol = np.concatenate(positions), np.concatenate(symbols)
    shard_of = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint8 if len(cuts) < 257 else np.uint32), np.diff(cuts))
    classes = np.zeros(len(text), np.int32)
    rows = np.arange(len(text))
    interleave = shard_of
    for _ in range(width // 2):
        # Rows of one shard keep their order, so its next row is always the one to take.
        met = symbol[rows]
        order = np.argsort(met, kind="stable")
        interleave, met, before = interleave[order], met[order], classes[order]
        np.cumsum((met[1:] != met[:-1]) | (before[1:] != before[:-1]), out=classes[1:])
        if len(cuts) > 2:
            rows[np.argsort(interleave, kind="stable")] = np.arange(len(text))
    return where[rows], classes
