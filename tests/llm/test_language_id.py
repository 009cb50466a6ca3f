import random

import pyarrow as pa

from tarmac.llm.language_id import LanguageFilters, learn_filters, predict_language


def test_held_out_prose_is_recognized(spark, small_docs):
    docs = small_docs.where("length(text) > 40")
    filters = learn_filters(docs.where("doc_id % 5 > 0"))
    held = predict_language(docs.where("doc_id % 5 = 0"), filters).collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held) > 0


def test_filters_return_all_languages_of_a_gram():
    grams = {name: random.Random(i).sample(range(1 << 40), 300) for i, name in enumerate(f"l{k}" for k in range(70))}
    grams["l3"].append(int.from_bytes(b"hello", "little"))
    grams["l69"].append(int.from_bytes(b"hello", "little"))
    filters = LanguageFilters.build(grams)
    counts = filters.counts(pa.array(["Hello", None, "12345"]))
    assert set(counts[0].nonzero()[0]) >= {3, 69} and counts[0].sum() < 4 and not counts[1].any()


def test_odd_texts(spark):
    # Made-up rows: no letters, no text, an unknown script, an extra column named like a result.
    rows = [(1, "the cat and the dog", "en", "x"), (2, "le chat et le chien", "fr", "x"), (None, None, "en", None),
            (3, "12 - 34", None, None), (4, "名前", None, None), (4, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    filters = learn_filters(docs)
    got = {(r.doc_id, r.text): (r.lang_pred, r.score) for r in predict_language(docs, filters).collect()}
    assert got[1, "the cat and the dog"][0] == "en" and got[2, "le chat et le chien"][0] == "fr"
    assert got[None, None] == got[3, "12 - 34"] == got[4, ""] == ("und", 0) and got[4, "名前"] == ("en", 0)
    nothing = learn_filters(docs.limit(0))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}
    assert predict_language(docs.limit(0), filters).collect() == []


def test_texts_shorter_than_an_ngram_have_a_language(spark):
    # Made-up texts; most are English.
    rows = [(i, "the dog and a cat. and so the end", "en") for i in range(30)] + [(100 + i, "das von, von. ab von der", "de") for i in range(20)]
    filters = learn_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = spark.createDataFrame([("Von.",), ("von",), ("the",), ("And",)], "text string")
    assert {r.text: r.lang_pred for r in predict_language(short, filters).collect()} == {"Von.": "de", "von": "de", "the": "en", "And": "en"}
