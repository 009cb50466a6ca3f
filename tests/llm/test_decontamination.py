import random
import re

from tarmac.llm.decontamination import find_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, width=13):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            window = w[i : i + width]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "b", "the", "Éa", "éa", "x1", "K", "k", *(f"w{i}" for i in range(60))])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 13, 14, 30])))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, items[3][1]), (103, "a a a a a a a a a a a a a a a")]
    texts = [None, "", "- -", "a " * 40]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").split(" ")
            parts += [rng.choice([" ", ", ", "-"]).join(passage[rng.randint(0, 2):]).upper(), word()]
        texts.append(" ".join(parts))
    texts.append(" ".join(word() for _ in range(20000)) + " " + items[4][1])
    docs = spark.createDataFrame([(i // 2 if i < 4 else i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    got = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, list(r["items"])) for r in got) == sorted(
        (d.doc_id, d.text or "", *brute_force(d.text, items)) for d in docs.collect()
    )


def test_nearby_terms_empty_tables_and_repeated_rows(spark):
    item = " ".join(f"t{i}" for i in range(13))
    rows = [(1, item.replace("t5 ", "other "))] * 2 + [(None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_hit) for r in find_passages(docs, items).collect())
    assert got == [(0, 13), (1, 0), (1, 0)]
    assert {r.n_hit for r in find_passages(docs, items.limit(0)).collect()} == {0}
    assert find_passages(docs.limit(0), items).collect() == []


def test_near_matches_with_an_inserted_missing_or_replaced_word(spark):
    passage = [f"t{i}" for i in range(13)]
    before = [f"b{i}" for i in range(20)]
    texts = {}
    for i in range(13):
        texts[i] = before[:i] + passage[:i] + ["other"] + passage[i + 1 :]
        texts[20 + i] = before[: i + 4] + passage[: max(i, 1)] + ["more"] + passage[max(i, 1) :]
        texts[40 + i] = passage[:i] + passage[i + 1 :] + before
    texts[60], texts[61], texts[62] = passage[::-1], passage[:6] + before, before + passage
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "t5 t5 unseen"), (9, "unseen")], "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(docs, items).collect()}
    near = {i: {(n.start, *n["items"]) for n in r.near} for i, r in got.items()}
    for i in range(13):
        assert got[i].n_hit == 0 and near[i] == {(i, "7")}
        assert any(item == "7" and abs(start - i - 4) <= 1 for start, item in near[20 + i])
        assert any(item == "7" and abs(start) <= 1 for start, item in near[40 + i])
    assert near[60] == near[61] == near[62] == set() and got[62].n_hit == 13
