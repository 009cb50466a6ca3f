import random
import re
from collections import Counter

from tarmac.llm.quality import QualityRule, cascade, default_rules, order_rules, text_measures
from pyspark.sql import functions as F

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark, small_docs):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "a b c a b c", "x\n\n x\nx\n x\r\n", "#*<é>  名前\x0b|\x1f|", "a b c " * 4000]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [r.text for r in small_docs.select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[n] for n in NAMES) for r in text_measures(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_cascade_keeps_the_same_rows_in_any_order(spark):
    rows = [(1, " ".join(f"plain{i} words, here" for i in range(40))), (2, "### $$$ %%% a"), (3, "same line\n" * 30), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = order_rules(docs, default_rules())
    for order in (rules, rules[::-1]):
        rejected = {r.doc_id for r in text_measures(docs).where(cascade(order).isNotNull()).collect()}
        assert rejected == {2, 3}
    assert order_rules(docs.limit(0), rules)
    late = [QualityRule("first", F.lit(True)), QualityRule("never", F.raise_error(F.lit("evaluated")).isNull())]
    assert {r[0] for r in docs.select(cascade(late)).collect()} == {"first"}


def test_costly_rules_come_later(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 300).alias("text"))
    digest = F.col("text")
    for _ in range(60):
        digest = F.sha2(F.concat(digest, F.col("text")), 512)
    costly, cheap = QualityRule("costly", digest != ""), QualityRule("cheap", F.col("n_words") > 0)
    never = QualityRule("never", F.col("n_words") < 0)
    assert [r.name for r in order_rules(docs, [never, costly, cheap])] == ["cheap", "costly", "never"]
