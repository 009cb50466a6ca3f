from itertools import permutations

from pyspark.sql import functions as F

from tarmac.llm.filter_audit import audit_filters

filters = lambda: {"short": F.length("text") < 5, "upper": F.col("text").rlike("[A-Z]"), "dots": F.col("text").contains(".")}
FAILS = {"short": lambda t: len(t) < 5, "upper": lambda t: any("A" <= c <= "Z" for c in t), "dots": lambda t: "." in t}


def brute_force(docs, labels):
    names = [*FAILS, "copy"]
    rows = {}
    seen, failing = set(), []
    for doc_id, text, part in sorted(docs, key=lambda d: d[0]):
        failing.append({n for n, f in FAILS.items() if f(text or "") and text is not None} | ({"copy"} if (text or "") in seen else set()))
        seen.add(text or "")
    docs = sorted(docs, key=lambda d: d[0])
    for part in {d[2] or "" for d in docs}:
        mine = [(d[0], failing[i]) for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                rows[part, order, step] = [
                    len(left), len(gone), sum(name in d[1] for d in mine) - len(gone), sum(d[1] == {name} for d in mine),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone),
                ]
    for (part, order, step), counts in rows.items():
        counts.append(sum(c[1] for (p, o, s), c in rows.items() if p == part and o[s - 1] == order[step - 1]))
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_running_the_filters(spark):
    texts = ["plain text", "Upper text", "a.b", "A.", "", None, "with. dot", "Upper. dot", "plain text", "plain text", "A.", "abc"]
    docs = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)} | {99: (1, 1)}
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, mask int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(5, None, None)], "doc_id long, good int, bad int")
    got = audit_filters(frame, filters(), "lang", marks, ["good", "bad"], copies="copy").collect()
    found = {(r.part, tuple(r.filter_order), r.step): tuple(r)[3:] for r in got}
    assert len(got) == len(found) and found == brute_force(docs, labels)


def test_without_copies_or_rows(spark):
    docs = spark.createDataFrame([(1, "A.", "en"), (1, "A.", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, good int")
    rows = audit_filters(docs, filters(), "lang", labels, ["good"]).collect()
    assert len(rows) == 18 and {r.kept for r in rows if r.step == 3} == {0}
    assert audit_filters(docs.limit(0), filters(), "lang", labels, ["good"], "copy").collect() == []
