"""Remove byte strings that an earlier document has too.

Texts are cut into segments in such a way that equal strings of the wanted length always lie in segments of the same
bucket: every window of that length belongs to the least hash among the short strings in it. Segments whose hash no
other document shares are left out before anything is compared. Each bucket then merges the Burrows-Wheeler transforms
of its segments and finds all repeats exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared_hashes import FREQUENT, hash_codes, shared_hashes
from tarmac.llm.shingles import distinct_hashes, mix, text_bytes
from tarmac.llm.suffix_merge import repeat_classes
from tarmac.session import shared_folder

GRAM_BYTES = 24
"""Two documents are compared only where they share a string of this length."""
FREQUENT_SHARE = 20
"""Strings in over a twentieth of a batch's documents are compared window by window, spread over all tasks."""
FINER = 16
"""Each bucket is compared in so many parts, to bound the memory of a task."""
BLOCK_BYTES = 1 << 19
ROWS = 1000
"""Documents whose segments are gathered at a time."""
LATEST = 2**63 - 1
"""Stands for a NULL document id, which comes after all others."""


def _least_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes the least hash of the ``GRAM_BYTES`` bytes long strings in it."""
    count = len(data) - GRAM_BYTES + 1
    eight = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        part = data[k:]
        part = part[: len(part) // 8 * 8].view("<u8")
        eight[k : k + 8 * len(part) : 8] = part
    least = np.zeros(count, np.uint64)
    for k in range(0, GRAM_BYTES, 8):
        least = (least ^ eight[k : k + count]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        least ^= least >> np.uint64(32)
    least = mix(least)
    span, wanted = 1, width - GRAM_BYTES + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _runs(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with the same least hash: text index, first window, window after the last, hash."""
    for low in range(0, max(0, len(data) - width + 1), BLOCK_BYTES):
        least = _least_hashes(data[low : low + BLOCK_BYTES + width - 1], width)
        at = np.arange(low, low + len(least))
        owner = np.searchsorted(offsets, at, "right") - 1
        inside = at + width <= offsets[owner + 1]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new | ~inside)
        last = np.append(first[1:], len(at))
        kept = inside[first]
        first, last = first[kept], last[kept]
        yield owner[first], first + low, last + low, least[first]


def _hash_sets(width: int):
    def run(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [(owner, least) for owner, _, _, least in _runs(*text_bytes(texts), width)]
        owner, hashes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
        return distinct_hashes(owner, hashes, len(texts))

    return run


_SEGMENT_TYPE = "bucket int, row bigint, doc_id bigint, start int, windows int, segment binary, alone boolean"
_SPAN_TYPE = "row bigint, start int, stop int"


def _shared_runs(codes: np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of a document's runs have a shared hash, and which of those a frequent one."""
    bare = codes & np.uint64((1 << 56) - 1)
    order = np.argsort(bare)
    place = order[np.minimum(np.searchsorted(bare, mine, sorter=order), len(bare) - 1)]
    found = np.flatnonzero(bare[place] == mine)
    return found, codes[place[found]] >> np.uint64(56) == FREQUENT


def _emit_segments(width: int, buckets: int):
    """Send the segments that other documents may share, each distinct one once for its earliest document in the batch.

    Its windows in later documents are repeats already and go out joined, without bytes. Windows of frequent hashes go
    one by one to a bucket of their own bytes (``alone``), so that a very common string doesn't fill one bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, ROWS) for whole in batches for low in range(0, len(whole), ROWS)):
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("keys")
            edges, codes = keys.offsets.to_numpy(), keys.values.to_numpy(zero_copy_only=False).view(np.uint64)
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").fill_null(LATEST).to_numpy(zero_copy_only=False).tolist()
            raw, found = data.tobytes(), []
            for owner, first, last, least in _runs(data, offsets, width):
                mine = hash_codes(least, buckets)
                for doc in np.unique(owner).tolist():
                    low, high = np.searchsorted(owner, [doc, doc + 1])
                    if edges[doc] == edges[doc + 1]:
                        continue
                    shared, often = _shared_runs(codes[edges[doc] : edges[doc + 1]], mine[low:high])
                    shared = shared + low
                    for a, b, code, alone in zip(first[shared].tolist(), last[shared].tolist(), (mix(mine[shared]) % np.uint64(buckets * FINER)).tolist(), often.tolist(), strict=True):
                        found += [(doc, k, k + 1, -1) for k in range(a, b)] if alone else [(doc, a, b, code)]
            earliest: dict[bytes, int] = {}
            for doc, a, b, _ in found:
                piece = raw[a : b + width - 1]
                if ids[doc] < earliest.get(piece, LATEST + 1):
                    earliest[piece] = ids[doc]
            out: list[tuple] = []
            for doc, a, b, code in found:
                piece, start = raw[a : b + width - 1], a - int(offsets[doc])
                if ids[doc] == earliest[piece]:
                    alone = code < 0
                    out.append((zlib.crc32(piece) % (buckets * FINER) if alone else code, doc, start, b - a, piece, alone))
                elif out and out[-1][4] is None and out[-1][1] == doc and out[-1][2] + out[-1][3] == start:
                    out[-1] = (*out[-1][:3], out[-1][3] + b - a, None, False)
                else:
                    out.append((int(rows[doc]) % (buckets * FINER), doc, start, b - a, None, False))
            if out:
                bucket, doc, start, windows, piece, alone = zip(*out, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket, pa.int32()), "row": rows[list(doc)], "doc_id": pa.array([ids[i] for i in doc], pa.int64()),
                    "start": pa.array(start, pa.int32()), "windows": pa.array(windows, pa.int32()),
                    "segment": pa.array(piece, pa.binary()), "alone": pa.array(alone, pa.bool_()),
                })

    return run


def _recurring(segments: list[bytes], width: int) -> list[bytes]:
    """Leave out segments that share only their short string: none of their windows has the hash of another's."""
    if not segments:
        return segments
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array(list(map(len, segments)))
    ends = np.cumsum(sizes)
    up = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * up[:-1], dtype=np.uint64)))
    hashes = (sums[width:] - sums[:-width]) * up[::-1][: len(data) - width + 1]
    owner = np.repeat(np.arange(len(segments)), sizes)[: len(hashes)]
    whole = np.flatnonzero(np.arange(len(hashes)) + width <= ends[owner])
    _, code, count = np.unique(hashes[whole], return_inverse=True, return_counts=True)
    kept = np.unique(owner[whole[count[code] > 1]])
    return [segments[i] for i in kept.tolist()]


def _powers(count: int) -> np.ndarray:
    steps = np.full(count + 1, 0x9E3779B97F4A7C15, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _earliest_documents(segments: list[bytes], docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined segments the earliest document with the window that starts there; where each begins."""
    text = np.frombuffer(b"\xff".join([*segments, b""]), np.uint8)
    sizes = np.array([len(x) + 1 for x in segments])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(segments)), sizes)
    whole = np.arange(len(text)) + width < (begins + sizes)[owner]
    where, classes = repeat_classes(text, width)
    value = np.where(whole[where], docs[owner[where]], LATEST)
    starts = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))
    earliest = np.empty(len(text), np.int64)
    earliest[where] = np.minimum.reduceat(value, starts)[classes]
    return earliest, begins


def _find_spans(width: int):
    """Bucket side: the windows of each segment that an earlier document has, joined to spans of bytes."""

    def run(table: pa.Table) -> pa.Table:
        row, ids, start, windows = (table.column(c).to_numpy() for c in ("row", "doc_id", "start", "windows"))
        pieces, alone = table.column("segment").to_pylist(), table.column("alone").to_pylist()
        least: dict[bytes, int] = {}
        for piece, doc in zip(pieces, ids.tolist(), strict=True):
            if piece is not None and doc < least.get(piece, LATEST + 1):
                least[piece] = doc
        compared = _recurring(list({p: None for p, single in zip(pieces, alone, strict=True) if p is not None and not single}), width)
        begins: dict[bytes, int] = {}
        if compared:
            earliest, at = _earliest_documents(compared, np.array([least[p] for p in compared], np.int64), width)
            begins = dict(zip(compared, at.tolist(), strict=True))
        whole = [p is None or doc > least[p] for p, doc in zip(pieces, ids.tolist(), strict=True)]
        spans = [np.stack((row, start, start + windows), axis=1)[whole]]
        for i in np.flatnonzero(~np.array(whole, bool)).tolist():
            if pieces[i] in begins:
                begin = begins[pieces[i]]
                late = np.concatenate(([0], earliest[begin : begin + windows[i]] < ids[i], [0])).astype(np.int8)
                if late.any():
                    turns = np.flatnonzero(np.diff(late)).reshape(-1, 2)
                    spans.append(np.column_stack((np.full(len(turns), row[i]), turns + start[i])))
        spans = np.concatenate(spans)
        return pa.table({
            "row": spans[:, 0], "start": spans[:, 1].astype(np.int32), "stop": (spans[:, 2] + width - 1).astype(np.int32),
        })

    return run


def _cut(data: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """What is left of a text, and the number of maximal runs taken out."""
    kept, at, count = [], 0, 0
    last = -1
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > last:
            kept.append(data[at:start])
            count += 1
        last = at = max(last, stop)
    return b"".join((*kept, data[at:])), count


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Take out every byte covered by a ``width``-byte string that also starts in a document with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8; other columns stay, apart from those named like the new ones.
    Every row stays and gains ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs taken out) and ``kept`` (the bytes
    left, joined). All strings are judged on the input, and matches never cross documents. NULL and empty texts have no
    bytes. Rows with the same id don't take from each other; a NULL id comes after all others. ``width`` is even and
    over 16.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.drop("row", "n_bytes", "n_removed", "n_spans", "kept").withColumn("row", F.xxhash64("doc_id", "text"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LATEST))

    # Whole copies of an earlier text are settled by their hashes.
    narrow = keyed.select("row", order.alias("doc_id"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.octet_length("text").alias("size"))
    first = narrow.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    copies = narrow.join(first, ["a", "b"]).where((F.col("doc_id") > F.col("first")) & (F.col("size") >= width))
    copies = copies.selectExpr("row", "0 as start", "size as stop").distinct().checkpoint()

    table = shared_hashes(keyed.select(F.col("row").alias("doc_id"), "text"), _hash_sets(width), buckets, FREQUENT_SHARE)
    keys = table.where(F.size("keys") > 0).selectExpr("doc_id as row", "keys").join(copies, "row", "left_anti").dropDuplicates(["row"]).checkpoint()
    # All columns are read here, as they are at the end, so that Spark shuffles the texts once for both joins.
    others = F.struct(F.lit(0).alias("c"), *(keyed[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(keyed.columns) if c not in ("row", "doc_id", "text")))
    mine = keyed.join(keys, "row").select("row", keyed["doc_id"].cast("long").alias("doc_id"), keyed["text"], keys["keys"], others.alias("others"))
    segments = mine.mapInArrow(_emit_segments(width, buckets), _SEGMENT_TYPE)
    spans = segments.groupBy("bucket").applyInArrow(_find_spans(width), _SPAN_TYPE).unionByName(copies)
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    joined = keyed.join(spans, "row", "left").drop("row")
    rest = joined.drop("_spans")
    names = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            left = [_cut(*x) for x in zip(texts, batch.column("_spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(map(len, texts), pa.int64()),
                 pa.array([len(t) - len(k) for t, (k, _) in zip(texts, left, strict=True)], pa.int64()),
                 pa.array([n for _, n in left], pa.int64()), pa.array([k for k, _ in left], pa.binary())],
                names=[*names, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema)
    return joined.mapInArrow(run, f"{fields}n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """The documents without the strings that ``remove_repeats`` takes out, in the same columns.

    Texts with nothing taken out stay as they are. Where a cut goes through a character its rest is left out, and
    ``n_chars``, if there, is counted anew. Documents of which nothing is left go.
    """
    left = remove_repeats(docs, width).where("n_removed = 0 or n_removed < n_bytes")
    # Cuts can leave parts of a character of two bytes or more, which decoding drops.
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")).otherwise(F.col("text"))
    changed = left.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)
