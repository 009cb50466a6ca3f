import math
import random
import re
from collections import Counter

import numpy as np

from tarmac.llm import ranked_search, terms
from tarmac.llm.ranked_search import mask_groups, search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    held = [(doc_id, Counter(split(text))) for doc_id, text in docs if doc_id is not None]
    total, with_any = sum(c.total() for _, c in held), sum(1 for _, c in held if c)
    weight = lambda t: math.floor(1000 * math.log((2 * with_any + 2) / (2 * sum(1 for _, c in held if t in c) + 1)))
    rows = []
    for item_id, text in items:
        weights = {t: weight(t) for t in set(split(text))}
        scores = []
        for doc_id, c in held:
            norm = 50 + 50 * c.total() * with_any // max(1, total)
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weights.items() if c[t]), doc_id))
        rows += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:size], 1)]
    return sorted(rows)


def test_results_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "Éa", "éa", "x1", "名", *(f"w{int(rng.expovariate(0.05))}" for _ in range(4))])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(900, None), (901, " ,;"), (902, text(9000)), (None, text(9))]
    items = [(i, text(rng.choice([1, 3, 30, 90]))) for i in range(12)] + [(20, None), (21, ""), (22, "absent"), (23, docs[7][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, rank int")
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    monkeypatch.setattr(terms, "RUN", 100)
    got = sorted(map(tuple, search_documents(frame, wanted, 20).collect()))
    assert got == brute_force(docs, items, 20)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert search_documents(docs, items.limit(0)).collect() == []
    assert search_documents(docs.limit(0), items).collect() == []


def test_rows_are_grouped_by_their_whole_mask():
    present = np.random.default_rng(1).random((200, 130)) < 0.5
    present[::3] = present[0]
    order, starts = mask_groups(present)
    groups = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
    assert sorted(np.concatenate(groups)) == list(range(200))
    assert len(groups) == len({row.tobytes() for row in present})
    assert all((present[g] == present[g[0]]).all() for g in groups)
