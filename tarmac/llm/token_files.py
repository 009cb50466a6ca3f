"""Tokenized corpora as flat binary files that readers map into memory.

Each part has three files: ``.tokens`` (ids as little-endian unsigned integers of 16 or 32 bits), ``.offsets``
(64-bit, where each document starts, and the end) and ``.docs`` (64-bit document ids). ``parts.json`` names the parts
in document order, with the documents and tokens before each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import slices, word_cache

NO_ID = -(2**63)
"""Stands for a NULL document id."""


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, path = folder.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path if colon else folder).lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, width: int = 4) -> dict[str, Any]:
    """Write all documents in ascending ``doc_id`` order (NULL first) and return what ``parts.json`` holds.

    ``folder`` must be one that all executors share. ``width`` is 2 or 4 bytes an id. Each task writes one part under
    a name of its own attempt and then renames it, so a repeated task leaves whole files. Repeated rows are written
    each; a NULL or empty text has the end id only. Ids that don't fit the width raise ``OverflowError``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        store.create_dir(root, recursive=True)
        context = TaskContext.get()
        name, attempt = f"part-{context.partitionId():06d}", f".{context.taskAttemptId()}"
        encode, end = word_cache(tokenizer).encode, np.array([end_id], np.uint32).tobytes()
        total, count = 0, 0
        files = {kind: store.open_output_stream(f"{root}/{name}.{kind}{attempt}") for kind in ("tokens", "offsets", "docs")}
        for batch in batches:
            texts = batch.column(1).to_pylist()
            files["docs"].write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for part in slices(texts):
                ids = [x + end for x in encode(texts[part])]
                sizes = np.array([len(x) // 4 for x in ids])
                values = np.frombuffer(b"".join(ids), np.uint32)
                if values.max() >= 1 << (8 * width):
                    raise OverflowError(f"an id over {width} bytes: {values.max()}")
                files["tokens"].write(values.astype(f"<u{width}").tobytes())
                files["offsets"].write((total + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                total, count = total + len(values), count + len(ids)
        files["offsets"].write(np.array([total], "<u8").tobytes())
        for kind, file in files.items():
            file.close()
            store.move(f"{root}/{name}.{kind}{attempt}", f"{root}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [name], "documents": [count], "tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted(ordered.mapInArrow(run, "part string, documents long, tokens long").collect())
    about: dict[str, Any] = {"width": width, "parts": []}
    documents = tokens = 0
    for r in written:
        if r.documents:
            about["parts"].append({"name": r.part, "documents_before": documents, "tokens_before": tokens})
            documents, tokens = documents + r.documents, tokens + r.tokens
    store, root = _place(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/parts.json") as file:
        file.write(json.dumps(about).encode())
    return about


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``token_bytes`` (ids as little-endian unsigned 32-bit integers). Local files are mapped into memory."""
    store, root = _place(folder)
    with store.open_input_stream(f"{root}/parts.json") as file:
        about = json.loads(file.read())
    parts, width = about["parts"], about["width"]

    def load(name: str, dtype: str) -> np.ndarray:
        store, root = _place(folder)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{root}/{name}", dtype, "r")
        with store.open_input_file(f"{root}/{name}") as file:
            return np.frombuffer(file.read(), dtype)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                name, base = parts[i]["name"], parts[i]["tokens_before"]
                docs, offsets = load(f"{name}.docs", "<i8"), load(f"{name}.offsets", "<u8").astype(np.int64)
                tokens = load(f"{name}.tokens", f"<u{width}")
                for low in range(0, len(docs), 1000):
                    at = offsets[low : low + 1001]
                    ids = docs[low : low + 1000]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, mask=ids == NO_ID), "start": at[:-1] + base, "n_tokens": np.diff(at),
                        "token_bytes": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary()),
                    })

    numbers = spark.range(0, len(parts), 1, max(1, len(parts)))
    return numbers.mapInArrow(run, "doc_id long, start long, n_tokens long, token_bytes binary")
