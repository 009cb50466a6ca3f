"""The stages from documents to packed sequences on made-up documents with odd rows and clashing columns."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_their_columns(spark, tmp_path, tokenizer_dir):
    rng = random.Random(9)
    words = {"en": ["the", "and", "with", "house", "river", "stone", "water"], "de": ["der", "und", "nicht", "haus", "fluss", "stein", "wasser"]}
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "er", "ing", "en"]) for _ in range(n))
    item = prose("en", 40)
    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["en", "de"] * 10)}
    texts |= {100: (texts[3][0] + " more", "de"), 101: (None, "en"), 102: ("", None), 103: ("12 34 !", "en"), 104: (item, "en"), 105: ("\u0436\u0438\u0437\u043d\u044c " * 30, None)}
    extra = ["row", "kept", "items", "score", "n_removed", "_rest", "_words"]
    rows = [(i, text, lang, "src", 5, *(f"{c}{i}" for c in extra)) for i, (text, lang) in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in docs.collect() for c in extra)
    assert left["language"] == set(range(20)) | {100, 104}
    assert left["near_duplicates"] == left["repeated_passages"] == set(range(20)) | {104}
    assert left["decontamination"] == set(range(20))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(20))
