"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as ``(spark, docs,
data_dir)``, and all but the last return documents with the same columns.  ``run``
writes each stage's result as Parquet to the shared checkpoint folder and reads it again, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_leaks
from ledgerline.llm.language_id import distance_limits, in_known_language, learn, with_language
from ledgerline.llm.packing import pack
from ledgerline.llm.queries import read, tokenizer_file
from ledgerline.llm.secret_scan import redacted
from ledgerline.llm.simhash import near_duplicates
from ledgerline.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learns languages from the labelled documents and drops those whose text is in none.

    Dropped are null texts, texts without letters, and texts that lie farther from every learned language than
    labelled texts of their length do.  A document that resembles
    two languages is in one of them and stays.  Without labelled documents there is
    no language to learn, and every text with letters stays.
    """
    code = learn(docs)
    if code is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    column = f"language_{uuid4().hex}"
    found = with_language(docs, code, column)
    limits = distance_limits(found.filter(F.col("lang").isNotNull()), column)
    return found.filter(in_known_language(limits, column)).drop(column)


def _dropping(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` but those whose ``doc_id`` is in what ``rejected`` returns.

    It is given the texts with a new ``doc_id`` each, so rows that share an id or have none are told apart.
    """
    checkpoint_dir(docs.sparkSession)
    key = f"row_{uuid4().hex}"
    rows = docs.withColumn(key, F.monotonically_increasing_id()).checkpoint()
    found = rejected(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(found, key, "left_anti").drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    All texts without words are copies of each other, null ones included, so one of them stays.
    """

    def copies(texts: DataFrame) -> DataFrame:
        return near_duplicates(texts, shingle=3, threshold=2).filter(F.col("doc_id") != F.col("component_id"))

    return _dropping(docs, copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold at least 80 % of a benchmark item; null and empty texts hold none and stay."""
    benchmark = read(spark, data_dir, "benchmark")
    return _dropping(docs, lambda texts: benchmark_leaks(texts, benchmark, ngram=5, similarity=0.8))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    docs = docs.withColumn("text", redacted(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in training sequences of 2,048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
