"""Ranked lexical search of a whole corpus: the best documents for each of many queries, without an index.

Each task keeps the best documents of each query so far. A block of documents is grouped by which terms of the query
they hold. The best that any document of a group could score follows from its terms alone, so groups are scored from
the highest such bound down, until none that is left can reach the documents already kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.terms import term_runs

QUERIES = 1000
"""Queries searched for at a time; more take further passes over the documents."""
CELLS = 8_000_000
"""Documents of a block times distinct terms of the queries."""
TASKS = 256
"""Tasks whose results are merged first."""


def term_weight(docs: int, with_term: int) -> int:
    """Weight of a term by its rarity, in thousandths."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * with_term + 1)))


def _gain(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth in a document, less the longer it is, in millionths."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


def mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ordered so that equal ones stand together, and where each group of equal rows starts."""
    packed = np.packbits(present, axis=1)
    words = np.zeros((len(packed), -(-packed.shape[1] // 8) * 8), np.uint8)
    words[:, : packed.shape[1]] = packed
    words = words.view(np.uint64)
    order = np.lexsort(words.T)
    new = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    return order, np.flatnonzero(np.concatenate([[True], new]))


class _Best:
    """The highest-scoring documents of one query so far; of equal scores those with the least ids."""

    def __init__(self, size: int):
        self.size = size
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score can't get in."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.size]
        order = order[scores[order] > 0]
        self.ids, self.scores = ids[order], scores[order]


def _search_block(
    ids: np.ndarray, counts: np.ndarray, norms: np.ndarray, queries: Sequence[np.ndarray], weights: np.ndarray, best: Sequence[_Best]
) -> None:
    """Offer a block of documents to all queries; ``counts`` has a row per document and a column per term."""
    present = counts > 0
    # A term is worth most where it is frequent in a short document.
    bounds = np.zeros(len(weights), np.int64)
    doc, term = np.nonzero(present)
    np.maximum.at(bounds, term, _gain(counts[doc, term], norms[doc]))
    bounds *= weights
    for wanted, kept in zip(queries, best, strict=True):
        if bounds[wanted].sum() < kept.least:
            continue
        matched = present[:, wanted]
        order, starts = mask_groups(matched)
        most = matched[order[starts]] @ bounds[wanted]
        ends = np.append(starts[1:], len(order))
        by_bound = np.argsort(-most, kind="stable")
        at = 0
        while at < len(by_bound) and most[by_bound[at]] >= kept.least:
            # Enough groups at a time to fill the list, as far as they can reach it.
            taken = by_bound[at : at + kept.size]
            taken = taken[most[taken] >= kept.least]
            rows = np.concatenate([order[starts[g] : ends[g]] for g in taken])
            kept.add(ids[rows], _gain(counts[np.ix_(rows, wanted)], norms[rows, None]) @ weights[wanted])
            at += len(taken)


def _best_rows(found: DataFrame, size: int, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= size)


def _search(docs: DataFrame, items: Sequence[str | None], size: int) -> DataFrame:
    """``item`` (place in ``items``), ``rank``, ``doc_id`` and ``score`` of the best documents."""
    wanted = [sorted(set(chain.from_iterable(term_runs((text or "").encode())))) for text in items]
    known = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(wanted)))}
    queries = [np.array([known[term] for term in text], np.int64) for text in wanted]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_term, with_any, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1):
                held, n = set(), total
                for run in term_runs(text.as_py()):
                    total += len(run)
                    held |= known.keys() & set(run)
                with_any += total > n
                with_term.update(held)
        rows = [(-1, with_any), (-2, total), *((known[term], n) for term, n in with_term.items())]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["term", "n"])

    sums = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_terms = sums.get(-1, 0), sums.get(-2, 0)
    weights = np.array([term_weight(n_docs, sums.get(i, 0)) for i in range(len(known))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(size) for _ in queries]
        rows = max(1, CELLS // max(1, len(known)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                block = batch.slice(start, rows)
                counts = np.zeros((block.num_rows, len(known)), np.int32)
                sizes = np.zeros(block.num_rows, np.int64)
                for i, text in enumerate(block.column(1)):
                    for run in term_runs(text.as_py()):
                        sizes[i] += len(run)
                        np.add.at(counts[i], [x for x in map(known.get, run) if x is not None], 1)
                norms = 50 + 50 * sizes * n_docs // max(1, n_terms)
                _search_block(block.column(0).to_numpy(), counts, norms, queries, weights, best)
        yield pa.RecordBatch.from_pydict({
            "item": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
            "doc_id": np.concatenate([b.ids for b in best]),
            "score": np.concatenate([b.scores for b in best]),
        })

    found = docs.mapInArrow(search, "item long, doc_id long, score long")
    # Merged in two steps, so that the rows of one query don't all meet in one task at once.
    merged = _best_rows(found.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS)), size, "item", "tasks")
    return _best_rows(merged, size, "item").select("item", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` highest-scoring documents of ``docs`` for each text of ``items``, ranked from 1.

    Terms are runs of letters and digits, only A-Z in lower case; all characters outside ASCII count as letters. A
    document scores for each distinct term of the item that it holds: more for rare terms, for more occurrences, and in
    short documents. ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``items`` needs ``item_id`` and ``text``.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``, a whole number above 0; of equal scores the smaller id comes
    first. Texts that are NULL or hold no term match nothing and don't count in the average length; documents without
    an id are left out. Repeated documents are ranked each, repeated items get a list each.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    wanted = items.select("item_id", F.col("text").cast("string"))
    id_type = wanted.schema["item_id"].dataType.simpleString()
    results, rows = [], wanted.toLocalIterator()
    while batch := list(islice(rows, QUERIES)):
        ids = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(batch)], f"item long, item_id {id_type}")
        found = _search(texts, [row.text for row in batch], size).join(F.broadcast(ids), "item")
        results.append(found.select("item_id", "rank", "doc_id", "score"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
