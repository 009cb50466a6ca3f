import random
import re

import pytest

from tarmac.llm import ngram_join
from tarmac.llm.ngram_join import one_per_group, similar_groups

SCHEMA = "doc_id long, text string, lang string, component_id int"


def brute_force(rows):
    """doc_id -> (set size, least doc_id reachable, other distinct sets linked), comparing every pair."""
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    partners = {d: set() for d in sets}
    for a, b in links:
        if sets[a] != sets[b]:
            partners[a].add(frozenset(sets[b]))
            partners[b].add(frozenset(sets[a]))
    return {d: (len(sets[d]), group[d], len(partners[d])) for d in sets}


def made_up_rows():
    """Invented texts: copies at every similarity around the threshold, a shared passage, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one", "É a", "é a", "x" * 5000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy + passage * (rng.random() < 0.3)))
    texts += ["hot copy of one text in many rows of it"] * 40
    texts.append(" ".join(word() for _ in range(20000)))
    rng.shuffle(texts)
    return [(i * 3 + 1, t, "en", 7) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    got = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 75).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_groups_of_real_prose_equal_brute_force(small_docs):
    rows = [(r.doc_id, r.text) for r in small_docs.collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_groups(small_docs).collect()}
    assert got == brute_force(rows)


def test_every_link_of_a_large_group_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SETS", 16)
    words = [f"w{i}" for i in range(100)]
    # Each text changes one or two places of the same made-up text; texts far from each other stay unlinked.
    rows = [(i, " ".join(f"x{i}" if j in (i, 3 * i % 100) else w for j, w in enumerate(words))) for i in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = brute_force(rows)
    assert got == expected
    assert 0 < min(n for *_, n in expected.values()) < max(n for *_, n in expected.values())


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f", None, 1), (2, "a b c d e f", None, 1), (2, "a b c d e f", None, 1), (None, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 2), (2, 2, 2), (2, 2, 2)]
    assert one_per_group(docs).columns == docs.columns
    assert similar_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [50, 90])
def test_one_document_of_each_group_stays(spark, percent):
    rows = [(i, " ".join(str((j + i // 4) % 97) for j in range(60)), None, 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {r.component_id for r in similar_groups(docs, percent=percent).collect()}
    assert sorted(r.doc_id for r in one_per_group(docs, percent=percent).collect()) == sorted(groups)
