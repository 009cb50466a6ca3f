"""Which hashes of a document other documents have too, for sets too large to explode into rows.

Each batch of documents sends its hashes in a few arrays to buckets, which count every hash and send the shared ones
back to the batch. A hash takes four bytes on the way out, and only shared ones return. Hashes that are frequent
within a batch are reported once and not per document, so a very common hash doesn't fill one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, text_runs

FREQUENT = 255
"""Rank of frequent hashes; others rank by the logarithm of their number of documents."""
BATCH_BYTES = 1 << 21
"""Texts whose hashes are dealt together, which bounds a task's memory; a longer text is dealt by itself."""
FREQUENT_SHARE = 256
"""Unless told otherwise, a hash in over 1/256 of a batch's documents ranks as frequent."""

_ABOUT = "batch bigint, docs array<int>, ids array<bigint>, sizes array<int>, sets array<bigint>"
_KEPT = "steps array<int>, tokens array<int>, kept_steps array<int>, kept_keys array<bigint>"
_BUCKET_TYPE = f"bucket int, {_ABOUT}, {_KEPT}, frequent array<int>"
_BATCH_TYPE = f"bucket int, {_ABOUT}, {_KEPT}, ranks array<tinyint>"
_SET_TYPE = "doc_row bigint, doc_id bigint, n_hashes int, set_id bigint, n_rare int, keys array<bigint>"


def _ragged(values: np.ndarray, dtype: type) -> pa.Array:
    """One Arrow row holding the whole array."""
    flat = pa.array(np.ascontiguousarray(values).astype(dtype, copy=False))
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)


def _steps(owner: np.ndarray) -> np.ndarray:
    """Ascending text indices as differences, which compress to little."""
    return np.diff(owner, prepend=0)


def _row(schema_values: dict[str, object]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(schema_values)


def _deal(hash_sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], buckets: int, share: int):
    """Map side: deal each batch's hashes into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in (whole.slice(part.start, part.stop - part.start) for whole in batches for part in text_runs(whole.column(1), BATCH_BYTES)):
            rows = len(batch)
            owner, hashes = hash_sets(batch.column(1))
            sizes = np.bincount(owner, minlength=rows)
            sets = np.zeros(rows, np.uint64)
            np.add.at(sets, owner, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
            # The null flag of doc_id travels as the least long, which no document uses.
            ids = batch.column(0).cast(pa.int64()).fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            _, code, found = np.unique(hashes, return_inverse=True, return_counts=True)
            often = found[code] > max(8, rows // share)
            where = np.where(often, owner % buckets, bucket)
            order = np.argsort(where, kind="stable")
            where, owner, often = where[order], owner[order], often[order]
            low, home = (hashes[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32), bucket[order]
            edges = np.searchsorted(where, np.arange(buckets + 1))
            once = np.unique(hashes[found[code] > max(8, rows // share)])
            once_home = (once >> np.uint64(32)) % np.uint64(buckets)
            for b in range(buckets):
                part = slice(edges[b], edges[b + 1])
                sent, kept = ~often[part], often[part]
                key = np.uint64(FREQUENT << 56) | (home[part][kept].astype(np.uint64) << np.uint64(32)) | low[part][kept]
                docs = np.arange(b, rows, buckets)
                yield _row({
                    "bucket": pa.array([b], pa.int32()),
                    "batch": pa.array([first], pa.int64()),
                    "docs": _ragged(docs, np.int32),
                    "ids": _ragged(ids[docs], np.int64),
                    "sizes": _ragged(sizes[docs], np.int32),
                    "sets": _ragged(sets[docs].view(np.int64), np.int64),
                    "steps": _ragged(_steps(owner[part][sent]), np.int32),
                    "tokens": _ragged(low[part][sent].view(np.int32), np.int32),
                    "kept_steps": _ragged(_steps(owner[part][kept]), np.int32),
                    "kept_keys": _ragged(key.view(np.int64), np.int64),
                    "frequent": _ragged((once[once_home == b] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), np.int32),
                })
            first += 1 << 20

    return run


def _column(table: pa.Table, name: str) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for chunk in table.column(name).chunks for row in chunk]


def _rank(table: pa.Table) -> pa.Table:
    """Bucket side: count each hash's documents; return to each batch the hashes that other documents share."""
    tokens = _column(table, "tokens")
    edges = np.cumsum([0, *map(len, tokens)])
    values = np.concatenate(tokens).view(np.uint32)
    unique, code, found = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.minimum(FREQUENT - 1, np.ceil(16 * np.log2(np.maximum(found, 1)))).astype(np.uint8)
    often = np.isin(unique, np.concatenate(_column(table, "frequent")).view(np.uint32))
    rank[often] = FREQUENT
    shared = ((found > 1) | often)[code]
    steps, ranks, left = [], [], []
    for low, high, step in zip(edges, edges[1:], _column(table, "steps"), strict=False):
        mine = shared[low:high]
        steps.append(_steps(np.cumsum(step)[mine]))
        ranks.append(rank[code[low:high][mine]].view(np.int8))
        left.append(values[low:high][mine].view(np.int32))
    same = ["bucket", "batch", "docs", "ids", "sizes", "sets"]
    return pa.table({
        **{c: table.column(c) for c in same},
        "steps": pa.array(steps, pa.list_(pa.int32())),
        "tokens": pa.array(left, pa.list_(pa.int32())),
        **{c: table.column(c) for c in ("kept_steps", "kept_keys")},
        "ranks": pa.array(ranks, pa.list_(pa.int8())),
    })


def _assemble_sets(table: pa.Table) -> pa.Table:
    """Batch side: each document's shared hashes, rare ones first, and how many hashes are its own."""
    docs, ids, sizes, sets = (np.concatenate(_column(table, c)) for c in ("docs", "ids", "sizes", "sets"))
    at = np.argsort(docs)
    owner, keys = [], []
    pieces = zip(table.column("bucket").to_pylist(), *(_column(table, c) for c in ("steps", "tokens", "ranks", "kept_steps", "kept_keys")), strict=True)
    for bucket, step, token, rank, kept_step, kept_key in pieces:
        owner += [np.cumsum(step), np.cumsum(kept_step)]
        top = rank.view(np.uint8).astype(np.uint64) << np.uint64(56)
        keys += [top | np.uint64(bucket << 32) | token.view(np.uint32), kept_key.view(np.uint64)]
    owner, keys = np.concatenate(owner), np.concatenate(keys)
    order = np.lexsort((keys, owner))
    shared = np.bincount(owner, minlength=len(docs))
    doc_id = ids[at]
    return pa.table({
        "doc_row": table.column("batch")[0].as_py() + docs[at].astype(np.int64),
        "doc_id": pa.array(doc_id, mask=doc_id == -(2**63)),
        "n_hashes": sizes[at],
        "set_id": sets[at],
        "n_rare": (sizes[at] - shared).astype(np.int32),
        "keys": pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(shared))), pa.int32()), pa.array(keys[order].view(np.int64))),
    })


def hash_codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """What identifies each hash in ``keys``, below the rank in the top byte."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def shared_hashes(
    docs: DataFrame, hash_sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], buckets: int, share: int = FREQUENT_SHARE
) -> DataFrame:
    """One row per document: the size and identity of its hash set, and the hashes it shares, from rare to frequent.

    ``hash_sets`` gives the distinct hashes of each text of a column and the text index of each. Each entry of
    ``keys`` holds a rank in its top byte and the hash's code (``hash_codes``) below it. Hashes in over 1/``share`` of
    some batch's documents have the rank ``FREQUENT``, and no task gets the list of their documents.
    """
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_deal(hash_sets, buckets, share), _BUCKET_TYPE)
    return dealt.groupBy("bucket").applyInArrow(_rank, _BATCH_TYPE).groupBy("batch").applyInArrow(_assemble_sets, _SET_TYPE)
