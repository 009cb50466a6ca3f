"""The corpus jobs over small tables with odd rows, compared with plain loops. All personal data is made up."""

import hashlib
import re
from itertools import permutations

import pytest

from tarmac.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
ROWS = [
    (1, "word " * 250, "en"), (2, " ".join(f"w{i}" for i in range(250)), "en"), (3, "A" * 9, "de"), (4, "A" * 9, None), (5, None, ""),
    (6, "", "en"), (7, "50 % off | now", "de"), (8, "é" * 100 + "ABCD", "de"), (9, "ask a.b@c.example or +1 (555) 555-0100", "en"),
    (10, "4111 1111 1111 1111 at 10.0.0.1", "en"), (11, "word " * 250, "de"), (12, " ".join(f"w{i}" for i in range(250)) + " X#", "en"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (5, 1, 1), (11, 1, None), (99, 1, 1)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, "src", 0) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(0, "W3 word"), (1, None), (2, "%")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def failing(doc_id, text):
    words = re.findall(WORD, text)
    conditions = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text for i, t, _ in ROWS if i < doc_id),
    }
    return {name for name, holds in conditions.items() if holds}


def test_filter_interactions(spark, tables):
    labels = {i: (q == 1, t == 1) for i, q, t in LABELS}
    docs = [(i, lang or "", failing(i, text or "")) for i, text, lang in ROWS]
    got = {(r.part, r.filter_order, r.step): r for r in queries.filter_interactions(spark, tables).collect()}
    assert len(got) == 3 * 120 * 5
    for part in ("en", "de", ""):
        left_over = {}
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[1] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                row = got[part, order, step]
                lost = [sum(labels.get(d[0], (0, 0))[k] for d in gone) for k in (0, 1)]
                assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (len(left), len(gone), *lost)
                assert row.redundant == sum(name in d[2] for d in docs if d[1] == part) - len(gone)
                assert row.unique_fails == sum(d[2] == {name} for d in docs if d[1] == part)
                left_over[name] = left_over.get(name, 0) + len(gone)
        assert all(r.shapley == left_over[o[s - 1]] for (p, o, s), r in got.items() if p == part)


def test_item_search(spark, tables):
    rows = sorted(map(tuple, queries.item_search(spark, tables).collect()))
    assert [r[:3] for r in rows] == [(0, 1, 1), (0, 2, 11), (0, 3, 2), (0, 4, 12)]
    assert rows[0][3] == rows[1][3] > rows[2][3] > rows[3][3] > 0
