"""The corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import contaminated, find_passages
from tarmac.llm.filter_audit import audit_filters
from tarmac.llm.html_text import extract_main_text
from tarmac.llm.language_id import learn_filters, predict_language
from tarmac.llm.ngram_join import similar_groups
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import SPACE, cascade, default_rules, order_rules, text_measures
from tarmac.llm.ranked_search import search_documents
from tarmac.llm.sharding import interleave_shards
from tarmac.llm.suffix_dedup import remove_repeats
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.url_filter import UrlRule, judge_urls
from tarmac.session import run_folder

URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
SPAM_WORDS = ["spam", "bets", "casino", "pills"]
SPAM_GLOBS = [f"{before}{word}{after}" for word in SPAM_WORDS for before in ("", "*.", "*-") for after in ("", "/**", ".**", "-**")]
"""Blocked where no rule decides: hosts that name what they advertise as a whole word between dots, hyphens and their ends."""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Whether a document is kept from training: a fifth of all, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity of 0.75 or more."""
    return similar_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = table(spark, tables_dir, "documents")
    filters = learn_filters(docs.where(~held_out()).select("doc_id", "text", "lang"))
    predicted = predict_language(docs.select("doc_id", "text"), filters)
    return predicted.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, SPAM_GLOBS).drop("url")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts that share the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = text_measures(docs)
    rules = order_rules(docs, default_rules())
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(cascade(rules).isNull()).alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word passages of benchmark items, and of which."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_passages(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "near",
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    cleaned = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), 1024, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as flat token files, and what a reader of these files finds for every document."""
    folder = run_folder(spark, "tokens")
    write_token_files(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), folder, end_id=1, width=2)
    return read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 50)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common filters remove from each language in every order, and what good and toxic texts go with it."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "lang", text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words")
    )
    filters = {
        "A": F.expr("size(words) < 200"),
        "B": F.expr("100 * size(array_distinct(words)) < 50 * size(words)"),
        "C": F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * 3,
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    audited = audit_filters(docs, filters, "lang", table(spark, tables_dir, "labels"), ["quality", "toxic"], copies="E")
    return audited.select(
        "part", F.array_join("filter_order", "").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_quality").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )
