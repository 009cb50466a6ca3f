"""Glob rules on URLs, matched all at once by a bit-parallel automaton.

All rules are packed into one multiword bit mask, a bit for each place in each rule. Reading one character moves
every rule of every URL of a batch ahead by a shift and two ANDs, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import text_bytes

_CELLS = 1 << 21
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


class GlobAutomaton:
    """Globs over UTF-8 bytes: ``*`` stands for any bytes but ``/``, ``**`` for any bytes at all."""

    def __init__(self, globs: Sequence[str]):
        places: list[tuple[int | None, str]] = []  # the byte that leads on, and the wildcard that lets a rule wait
        first, last = [], []
        for glob in globs:
            first.append(len(places))
            wild = ""
            for byte in glob.encode():
                if byte == ord("*"):
                    wild += "*"
                else:
                    places.append((byte, wild))
                    wild = ""
            places.append((None, wild))
            last.append(len(places) - 1)
        words = max(1, -(-len(places) // 64))
        self.step, self.wait = np.zeros((2, 256, words), np.uint64)
        self.start, self.last = np.zeros(words, np.uint64), np.array(last, int)
        for i, (byte, wild) in enumerate(places):
            bit = np.uint64(1 << (i % 64))
            if byte is not None:
                self.step[byte, i // 64] |= bit
            if wild:
                self.wait[:, i // 64] |= bit
                if len(wild) == 1:
                    self.wait[ord("/"), i // 64] &= ~bit
        for i in first:
            self.start[i // 64] |= np.uint64(1 << (i % 64))

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (rows) matches each glob (columns) from end to end."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")  # texts that still go on come first
        begins, states = offsets[:-1][order], np.tile(self.start, (len(order), 1))
        active = len(order)
        for at in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes[order[:active]], -at, "left"))
            byte, state = data[begins[:active] + at], states[:active]
            ahead = state & self.step[byte]
            moved = ahead << np.uint64(1)
            moved[:, 1:] |= ahead[:, :-1] >> np.uint64(63)
            states[:active] = moved | (state & self.wait[byte])
        found = np.empty((len(order), len(self.last)), bool)
        found[order] = (states[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], blocked: Sequence[str] = (), url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    The fitting rule with the longest name decides, the first given on a tie. Without one ``rule`` is NULL and the
    verdict is ``block`` if host and path match one of the ``blocked`` globs, else ``allow``. A NULL URL or one
    without ``://`` has an empty host and path, which no rule fits.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([*(g for r in ranked for g in r.globs), *blocked])
    names = np.array([*(r.name for r in ranked), None], object)
    verdicts = np.array([*(r.verdict for r in ranked), None], object)
    kept = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = automaton.matches(texts)
        fits = found[:, : 2 * len(ranked)].reshape(len(found), len(ranked), 2).any(axis=2)
        first = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(ranked) else 0, len(ranked))
        other = np.where(found[:, 2 * len(ranked) :].any(axis=1), "block", "allow").astype(object)
        return names[first], np.where(first < len(ranked), verdicts[first], other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, _CELLS // max(1, len(automaton.start)))
            for low in range(0, len(batch), rows):
                part = batch.slice(low, rows)
                rule, verdict = judge(pc.binary_join_element_wise(part.column("host"), part.column("path"), ""))
                arrays = [*part.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, "rule", "verdict"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, rule string, verdict string")
