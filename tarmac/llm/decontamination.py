"""Find benchmark passages in documents with a positional index of their rarest terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.url_filter import LOWER, UPPER
from tarmac.session import shared_folder

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RAREST = 3
"""Terms of each window that are looked up; the rest is compared in the few texts where these stand right."""
SLOP = 2
"""Places by which terms of a near match may be off their distance in the passage."""
CELL = 16
"""Starts compared in one number; RAREST * (CELL + SLOP) bits must fit into 63."""
BROADCAST_TERMS = 500_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")


def _small(terms: DataFrame) -> DataFrame:
    """Broadcast a table of terms if it has few rows; else Spark shuffles both sides."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows ``(window, words, items)``; an item with fewer words is one window."""
    words = items.select(F.col("item_id").cast("string"), _words(F.translate("text", UPPER, LOWER)).alias("all")).where("size(all) > 0")
    starts = words.select("item_id", "all", F.explode(F.expr(f"sequence(1, greatest(1, size(all) - {width - 1}))")).alias("start"))
    windows = starts.select("item_id", F.slice("all", F.col("start"), width).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items")).withColumn("window", F.xxhash64("words"))


def _starts(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Places where a window may stand: ``(_row, window, start, same)``, ``same`` if all its rarest terms agree on it.

    A term at position ``p`` that the window has at offset ``o`` speaks for the start ``p - o``. Starts are kept as bits:
    one number holds the starts that each of a window's terms speaks for within a cell of ``CELL`` places, and the first
    ``SLOP`` places of the next cell. Lists are intersected by AND, and shifted lists tell which terms stand close by.
    """
    start = F.col("pos") - F.col("offset") + SLOP
    placed = postings.join(_small(wanted), "term").select("_row", "window", "terms", "place", start.alias("start")).where("start >= 0")
    cells = F.expr(f"if(start % {CELL} < {SLOP} and start >= {CELL}, array(0, 1), array(0))")
    placed = placed.select("*", F.explode(cells).alias("back")).selectExpr(
        "_row", "window", "terms", f"start div {CELL} - back as cell",
        f"shiftleft(1L, cast(place * {CELL + SLOP} + start % {CELL} + back * {CELL} as int)) as bit",
    )
    met = placed.groupBy("_row", "window", "cell").agg(F.bit_or("bit").alias("bits"), F.first("terms").alias("terms"))
    lists = [F.shiftrightunsigned("bits", i * (CELL + SLOP)).bitwiseAND((1 << CELL + SLOP) - 1) for i in range(RAREST)]
    same = reduce(Column.bitwiseAND, (F.when(F.col("terms") > i, one).otherwise(-1) for i, one in enumerate(lists)))
    later = [reduce(Column.bitwiseOR, (F.shiftright(one, d) for d in range(SLOP + 1))) for one in lists]
    close = reduce(Column.bitwiseOR, (one.bitwiseAND(later[j]) for i, one in enumerate(lists) for j in range(RAREST) if i != j))
    met = met.select("_row", "window", "cell", same.alias("same"), close.alias("close")).where(f"(same | close) & {(1 << CELL) - 1} <> 0")
    return met.select("*", F.explode(F.sequence(F.lit(0), F.lit(CELL - 1))).alias("i")).where("shiftright(same | close, i) & 1 = 1").selectExpr(
        "_row", "window", f"cast(cell * {CELL} + i - {SLOP} as int) as start", "shiftright(same, i) & 1 = 1 as same"
    )


def find_passages(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item, and find passages that come close.

    Words are runs of letters and digits (all non-ASCII characters count as letters), A-Z in lower case. ``docs``
    needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns of ``docs`` stay unless
    named like the new ones. Every input row gives one row with ``n_words``, ``n_hit`` (words inside an exact
    occurrence of ``width`` consecutive item words, or of a whole shorter item), ``items`` (ids of the items, as
    sorted strings) and ``near``: windows that the document has nowhere exactly, but nearly, as ``(start, items)`` with
    the word, from 0, where the passage would begin (below 0 if its first words are missing). Near means that two of the
    window's three rarest terms stand at most ``SLOP`` places off their distance, and that three quarters of its
    different words stand there. So passages with a word inserted, left out or replaced are found. NULL and wordless
    texts have no words and no hits; repeated rows count each; NULL item ids are not reported.
    """
    shared_folder(docs.sparkSession)
    windows = _windows(items, width).checkpoint()
    docs = docs.drop("n_words", "n_hit", "items", "near").withColumn("_row", F.xxhash64("doc_id", "text"))
    postings = lambda: docs.select("_row", F.posexplode(_words(F.lower("text"))).alias("pos", "term"))

    places = windows.select("window", F.posexplode(F.transform("words", F.lower)).alias("offset", "term"))
    vocabulary = places.select("term").distinct()
    counts = postings().join(_small(vocabulary), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "term").groupBy("window", "term").agg(F.min("offset").alias("offset"), F.first("n").alias("n"))
    ranked = ranked.groupBy("window").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "term", "offset"))), 1, RAREST).alias("rare"))
    wanted = ranked.join(windows.select("window", F.size(F.array_distinct(F.transform("words", F.lower))).alias("distinct")), "window")
    # A window of which no document has two terms, or its only one, occurs nowhere and comes close to nothing.
    wanted = wanted.withColumn("terms", F.least("distinct", F.lit(RAREST))).where("size(rare) >= least(terms, 2)")
    wanted = wanted.select("window", "terms", F.posexplode("rare").alias("place", "r"))
    wanted = wanted.selectExpr("window", "terms", "place", "r.term", "r.offset").checkpoint()

    found = _starts(postings(), wanted).join(windows, "window")
    found = found.groupBy("_row").agg(F.collect_list(F.struct("start", "same", "words", "items")).alias("_found"))

    text = F.translate("text", UPPER, LOWER)
    joined = docs.join(found, "_row", "left").withColumn(
        "_words", F.when(F.col("_found").isNull(), _words(F.col("text"))).otherwise(_words(text))
    )
    exact = F.filter("_found", lambda f: f.same & (f.start >= 0) & (F.slice(F.col("_words"), F.greatest(f.start, F.lit(0)) + 1, F.size(f.words)) == f.words))
    hits = joined.select("*", F.size("_words").cast("long").alias("n_words"), F.coalesce(exact, F.array()).alias("_exact"))
    inside = F.flatten(F.transform("_exact", lambda f: F.sequence(f.start, f.start + F.size(f.words) - 1)))

    def comes_close(f: Column) -> Column:
        around = F.slice(F.col("_words"), F.greatest(f.start, F.lit(0)) + 1, F.size(f.words) + F.least(f.start, F.lit(0)) + SLOP)
        return F.size(F.array_intersect(around, f.words)) * 4 >= F.size(F.array_distinct(f.words)) * 3

    elsewhere = lambda f: ~F.array_contains(F.transform("_exact", lambda e: e.words), f.words)
    near = F.filter(F.coalesce("_found", F.array()), lambda f: comes_close(f) & elsewhere(f))
    return hits.select(
        *(c for c in docs.columns if c != "_row"),
        "n_words",
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.transform("_exact", lambda f: f["items"])))).alias("items"),
        F.sort_array(F.transform(near, lambda f: F.struct(f.start.alias("start"), F.sort_array(f["items"]).alias("items")))).alias("near"),
    )


def contaminated() -> Column:
    """Whether a twentieth or more of a document's words lie in benchmark passages."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")
