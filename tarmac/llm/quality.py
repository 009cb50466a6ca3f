"""Text quality rules in a short-circuit cascade, ordered by what each rejects for its cost."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000
# Each sampled row is judged this often when a rule's cost is measured.
SAMPLE_REPEATS = 10


@dataclass(frozen=True)
class QualityRule:
    """``fails`` is true for texts to reject; it may use the text and the columns of ``text_measures``."""

    name: str
    fails: Column


def default_rules(text: str = "text") -> list[QualityRule]:
    """Rules against markup remains, repeated lines, and texts that hold no prose. Clean prose is far from all bounds."""
    chars = F.col(text)
    return [
        QualityRule("symbols", F.expr("n_symbols > 0.2 * n_words")),
        QualityRule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(chars, "\n"))),
        QualityRule("word_length", F.expr("word_chars < 2 * n_words or word_chars > 20 * n_words")),
        QualityRule("few_letters", F.regexp_count(chars, F.lit(r"\p{L}")) * 2 < F.col("word_chars")),
    ]


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of each whole text; existing columns of these names are replaced. A NULL text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in windows of three words that occur
    twice or more in the text, the first one included.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    split = docs.drop(*names).withColumns({
        "_words": F.filter(F.split(value, SPACE), lambda w: w != ""),
        "_lines": lines,
        "n_symbols": F.length(value) - F.length(F.regexp_replace(value, r"[#*$%&|<>]+", "")),
    })
    # Sorting brings equal windows together. The low bits of each hash hold the window's place, as many as needed.
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_symbols": F.col("n_symbols").cast("long"),
        "_low": F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 2)) as int)) - 1"),
        "_windows": F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0))),
    }).drop("_words", "_lines")
    low = F.col("_low")
    placed = hashed.withColumn("_windows", F.sort_array(F.transform("_windows", lambda x, i: x.bitwiseOR(low) - low + i)))
    same = lambda x, y: F.coalesce(x.bitwiseOR(low) == y.bitwiseOR(low), F.lit(False))
    repeats = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | same(x, F.get("_windows", i - 1)))
    found = placed.withColumn("_windows", repeats).withColumn(
        "_windows", F.sort_array(F.transform("_windows", lambda x: x.bitwiseAND(low)))
    )
    covered = F.transform("_windows", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_windows", i + 1) - x, F.lit(3).cast("long"))))
    return found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("_windows", "_low")


def order_rules(docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS) -> list[QualityRule]:
    """Rules by falling rejection per cost, both taken from about ``sample_rows`` rows of ``docs``.

    A rule's cost is the time it takes beyond that of a rule which does nothing, so starting a job doesn't count. The
    order changes how much work the cascade does, never which rows it keeps.
    """
    shared_folder(docs.sparkSession)
    total = docs.count()
    drawn = text_measures(docs.sample(min(1.0, sample_rows / total), seed=1) if total else docs).checkpoint()
    repeated = drawn.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def measure(fails: Column) -> tuple[float, float]:
        """The share of rows rejected, and the shortest of three times in seconds."""
        times = []
        for _ in range(3):
            start = time.perf_counter()
            rejected = repeated.agg(F.avg(F.coalesce(fails, F.lit(False)).cast("int"))).first()[0] or 0.0
            times.append(time.perf_counter() - start)
        return rejected, min(times)

    _, idle = measure(F.col("n_words") < 0)

    def worth(rule: QualityRule) -> float:
        rejected, seconds = measure(rule.fails)
        return rejected / max(seconds - idle, 1e-3)

    return sorted(rules, key=worth, reverse=True)


def cascade(rules: Sequence[QualityRule]) -> Column:
    """Name of the first rule, in the given order, that a row fails; later ones are not evaluated. NULL if none."""
    verdict: Column | None = None
    for rule in rules:
        verdict = F.when(rule.fails, rule.name) if verdict is None else verdict.when(rule.fails, rule.name)
    return F.lit(None).cast("string") if verdict is None else verdict
