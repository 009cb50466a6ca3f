"""From raw documents to packed training sequences, one stage after another.

Each stage is ``(name, function)``; the function takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
in the columns of ``documents``. The last stage returns the packed sequences. Documents may have further columns of any
name; all but the last stage return them unchanged. Rows with a NULL or wordless text go at the first stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.carried import carry_columns
from tarmac.llm.decontamination import contaminated, find_passages
from tarmac.llm.language_id import learn_filters, predict_language
from tarmac.llm.ngram_join import one_per_group
from tarmac.llm.packing import pack_documents
from tarmac.llm.queries import table, tokenizer
from tarmac.llm.suffix_dedup import drop_repeats
from tarmac.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language; what these look like is learned from the labelled ones.

    A text of some length goes too if no language knows anything in it; shorter ones stay.
    """
    filters = learn_filters(docs.select("doc_id", "text", "lang"))
    known = lambda rows: predict_language(rows, filters).where("lang_pred <> 'und' and (score > 0 or length(text) < 50)")
    return carry_columns(docs, ["doc_id", "text"], known)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return carry_columns(docs, ["doc_id", "text", "n_chars"], drop_repeats)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    items = table(spark, tables_dir, "benchmark")
    return carry_columns(docs, ["doc_id", "text"], lambda rows: find_passages(rows, items).where(~contaminated()))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), 1024, end_id=0)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeats),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again for the next."""
    docs, folder = table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
