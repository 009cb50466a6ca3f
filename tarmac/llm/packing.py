"""Pack tokenized documents into fixed-length training sequences of even attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tokens import slices, word_cache


def attention_cost(length: int, capacity: int) -> float:
    """Cost of one piece: linear for its tokens plus quadratic for the attention among them."""
    return length + length * length / capacity


def pack_pieces(sizes: Sequence[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these sizes: ``(document, start, length, sequence, offset)`` for every piece.

    Documents go longest first to the cheapest sequence with room for them. There are just as many sequences as the
    tokens fill, so less than one sequence stays empty in total. What fits nowhere is cut to the largest room left.
    """
    total = int(sum(sizes))
    tops = np.full(capacity + 1, np.inf)  # cost of the cheapest sequence for each number of tokens left
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    heaps[capacity] = [(0.0, i) for i in range(-(-total // capacity))]
    tops[capacity] = 0.0 if total else np.inf
    waiting = [(-min(capacity, size - start), doc, start) for doc, size in enumerate(sizes) for start in range(0, size, capacity)]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        room = -size + int(np.argmin(tops[-size:]))
        length = -size
        if tops[room] == np.inf:
            room = length = int(np.flatnonzero(tops < np.inf)[-1])
            heapq.heappush(waiting, (size + length, doc, start + length))
        cost, sequence = heapq.heappop(heaps[room])
        tops[room] = heaps[room][0][0] if heaps[room] else np.inf
        placed.append((doc, start, length, sequence, capacity - room))
        if room > length:
            heapq.heappush(heaps[room - length], (cost + attention_cost(length, capacity), sequence))
            tops[room - length] = heaps[room - length][0][0]
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize ``text``, end each document with ``end_id`` and pack all tokens into sequences of ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per piece of a document:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (its place in the sequence, without gaps) and ``token_bytes`` (ids as little-endian unsigned 32-bit integers).
    Every token lies in exactly one piece. A NULL or empty text has the end id only; repeated rows are packed each.

    Some million characters are packed at a time within a task, so memory is bounded and nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_cache(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts):
                ids = [x + end for x in encode(texts[part])]
                pieces = pack_pieces([len(x) // 4 for x in ids], capacity)
                doc, start, length, sequence, offset = np.array(pieces, np.int64).T
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(doc + part.start)),
                    "start": start, "length": length,
                    "doc_tokens": np.array([len(x) // 4 for x in ids])[doc],
                    "sequence_id": sequence + first, "offset": offset,
                    "token_bytes": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
                })
                first += int(sequence.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"
    )
