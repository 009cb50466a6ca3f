"""Language identification with Bloom filters over language bitmasks.

Every filter row holds one bit per language. Looking up an n-gram ANDs its rows and so returns all languages that
contain it at once. A text's language is the one with the most n-grams, after taking off the share that its filter
would report by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, text_bytes, text_runs

GRAM_BYTES = 5
BLOCK_BYTES = 1 << 20
PART_BYTES = 1 << 21
SAMPLE_PER_LANGUAGE = 2000
"""About so many labelled texts of each language are learned from, picked by a hash of their ids."""
LEAST_SHARE = 1 / 5000
"""An n-gram belongs to a language if it makes up this share of its n-grams, so a language has 5000 at most."""
HASHES = 4

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def _padded(texts: pa.Array) -> pa.Array:
    """The texts between spaces, so many that a single letter makes an n-gram too."""
    space = pa.scalar(" ", pa.large_string()), pa.scalar(" " * (GRAM_BYTES - 2), pa.large_string())
    return pc.binary_join_element_wise(space[0], texts.cast(pa.large_string()), space[1], pa.scalar("", pa.large_string()))


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of n-grams as integers, with the text each lies in; ASCII letters fold to lower case, other ASCII to space."""
    for low in range(0, len(data), BLOCK_BYTES):
        high = min(len(data), low + BLOCK_BYTES)
        part = _FOLD[data[low : high + GRAM_BYTES - 1]].astype(np.uint64)
        count = min(high - low, len(part) - GRAM_BYTES + 1)
        if count <= 0:
            return
        grams = np.zeros(count, np.uint64)
        for k in range(GRAM_BYTES):
            grams |= part[k : k + count] << np.uint64(8 * k)
        at = np.arange(low, low + count)
        owner = np.searchsorted(offsets, at, "right") - 1
        inside = at + GRAM_BYTES <= offsets[owner + 1]
        # A run of two spaces or more says nothing about a language.
        inside &= (part[:count] != 32) | (part[1 : count + 1] != 32)
        yield grams[inside], owner[inside]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        for grams, owner in _grams(*text_bytes(_padded(batch.column(1)))):
            for code in np.unique(codes[owner]):
                found, counts = np.unique(grams[codes[owner] == code], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([langs.dictionary[int(code)].as_py()] * len(found), pa.string()),
                    "gram": pa.array(found.view(np.int64)), "n": pa.array(counts.astype(np.int64)),
                })


@dataclass
class LanguageFilters:
    """``rows[i, w]`` holds the bits of languages 64w to 64w+63; ``chance`` is each language's false-positive rate."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, list[int]]) -> LanguageFilters:
        """Filters of the given n-grams by language; the first language named wins ties."""
        languages = list(grams)
        most = max([len(x) for x in grams.values()], default=0)
        rows = np.zeros((1 << max(10, int(most * 16).bit_length()), max(1, -(-len(languages) // 64))), np.uint64)
        for i, name in enumerate(languages):
            bit = np.uint64(1 << (i % 64))
            for at in cls._places(np.array(grams[name], np.int64).view(np.uint64), len(rows)):
                rows[at, i // 64] |= bit
        bits = [(rows[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) for i in range(len(languages))]
        return cls(languages, rows, np.array([b.mean() for b in bits]) ** HASHES)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        value = mix(grams)
        for k in range(HASHES):
            yield ((value >> np.uint64(16 * k)) ^ (value << np.uint64(7 * k))) & np.uint64(size - 1)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Corrected number of n-grams of each text (rows) in each language (columns)."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for grams, owner in _grams(*text_bytes(_padded(texts))):
            total += np.bincount(owner, minlength=len(texts))
            masks = None
            for at in self._places(grams, len(self.rows)):
                masks = self.rows[at] if masks is None else masks & self.rows[at]
            for i in range(len(self.languages)):
                bit = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                hits[:, i] += np.bincount(owner, bit, minlength=len(texts))
        return np.maximum(0, (hits - total[:, None] * self.chance) / (1 - self.chance))


def learn_filters(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without a text or a language teach nothing.

    Only about ``per_language`` texts of each language are read. The filters' size depends on ``LEAST_SHARE``
    and the number of languages, not on the data.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, per_language / sizes[name])).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    counted = known.where(drawn).select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    grams: dict[str, list[int]] = {name: [] for name in languages}
    for r in counted.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).collect():
        grams[r.lang].append(r.gram)
    return LanguageFilters.build(grams)


def _has_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letter = np.concatenate(([0], np.cumsum((_FOLD[data] > 96) & (data < 128))))
    wide = np.concatenate(([0], np.cumsum(data > 127)))
    found = np.diff(letter[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(wide[offsets]) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: its part of all languages' corrected counts) to ``docs``.

    Only ``text`` is looked at, all of it. A NULL text or one without letters is ``und`` with score 0, as is every
    text if nothing was learned. Letters that no filter knows give the most common learned language with score 0.
    Columns of ``docs`` named like the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for part in text_runs(batch.column(at), PART_BYTES) if filters.languages else ():
                texts = batch.column(at)[part]
                named, counts = _has_letters(*text_bytes(texts)), filters.counts(texts)
                best[part] = np.where(named, counts.argmax(axis=1), -1)
                score[part] = np.where(named, counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9), 0)
            names = np.array([*filters.languages, "und"], object)[best]
            arrays = [*batch.columns, pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "lang_pred", "score"])
        # Later stages use the same process and would find this memory taken.
        pa.default_memory_pool().release_unused()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, lang_pred string, score double")
