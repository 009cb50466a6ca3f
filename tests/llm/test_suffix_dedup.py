import random

import numpy as np

from tarmac.llm import suffix_merge
from tarmac.llm.suffix_dedup import drop_repeats, remove_repeats


def brute_force(rows, width):
    """(doc_id, text) -> (bytes removed, runs, bytes left) for every row."""
    earliest = {}
    order = lambda doc: (doc is None, doc or 0)
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            earliest[data[i : i + width]] = min(order(doc), earliest.get(data[i : i + width], (True, 1)))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if earliest[data[i : i + width]] < order(doc):
                gone[i : i + width] = b"\1" * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((order(doc), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


def result(rows):
    return sorted(((r.doc_id is None, r.doc_id or 0), r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)


def made_up_rows():
    """Invented texts with shared passages, near and whole copies, periodic strings and odd rows."""
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abc dé\0") for _ in range(n))
    passages = [text(rng.randint(30, 160)) for _ in range(6)]
    texts = [None, "", "a", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 90, "名前" * 40]
    for _ in range(70):
        texts.append("".join(rng.choice([text(rng.randint(0, 90)), rng.choice(passages)]) for _ in range(rng.randint(1, 6))))
    texts += [t[:60] + "!" + t[61:] for t in texts[20:50]] + texts[10:20] + [passages[0] + text(20)] * 30
    rng.shuffle(texts)
    return [(i * 2, t) for i, t in enumerate(texts)] + [(None, passages[1]), (None, passages[1]), (6, texts[5]), (6, texts[3])]


def test_removed_bytes_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    assert result(remove_repeats(docs.repartition(3)).collect()) == brute_force(rows, 50)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_real_prose_equals_brute_force(small_docs):
    docs = small_docs.select("doc_id", "text")
    assert result(remove_repeats(docs).collect()) == brute_force([tuple(r) for r in docs.collect()], 50)


def test_merged_shards_group_equal_strings(monkeypatch):
    rng = random.Random(1)
    for shard in (60, 1 << 19):
        monkeypatch.setattr(suffix_merge, "SHARD_BYTES", shard)
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(8, 40))) for _ in range(30)]
        text = b"".join(x + b"\xff" for x in strings)
        where, classes = suffix_merge.repeat_classes(np.frombuffer(text, np.uint8), 10)
        found = {(text[p : p + 10], c) for p, c in zip(where.tolist(), classes.tolist(), strict=True) if b"\xff" not in text[p : p + 10] and p + 10 <= len(text)}
        assert len({w for w, _ in found}) == len({c for _, c in found}) == len(found)


def test_cleaned_documents_keep_their_columns(spark):
    passage = "é" * 40
    rows = [(1, passage + " one", 44), (2, "two " + passage, 44), (3, passage, 40), (4, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    got = drop_repeats(docs)
    assert got.schema == docs.schema or got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, passage + " one", 44), (2, "two ", 4), (4, None, 0)]
