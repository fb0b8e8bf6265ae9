"""The corpus operators applied to the tables of a data folder: each job is ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_leaks
from ledgerline.llm.language_id import learn, predict_language
from ledgerline.llm.lattice_lm import score_documents
from ledgerline.llm.license_scan import find_licenses
from ledgerline.llm.nearest_vectors import nearest
from ledgerline.llm.packing import pack
from ledgerline.llm.quality_votes import learn_voters, score_quality
from ledgerline.llm.secret_scan import find_secrets
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.substring_dedup import remove_repeats
from ledgerline.llm.token_counts import token_counts


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(modulus: int) -> F.Column:
    """A document's fold: the CRC-32 of its id's text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return token_counts(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the held-out fold measures accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out")
    code = learn(docs.filter(fold(4) != 2))
    return predict_language(docs, code).select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles differ in at most 2 bits."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, threshold=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the share of the item found."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), ngram=5, similarity=0.8)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return find_secrets(read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(read(spark, data_dir, "documents"), containment=0.8)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier in the corpus."""
    kept = remove_repeats(read(spark, data_dir, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six of seven folds."""
    docs = read(spark, data_dir, "documents")
    scored = score_documents(docs, fold(7) != 2, tokenizer_file("piece_bpe_32k.model"))
    held_out = F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two of three folds; the held-out fold measures accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    scored = score_quality(docs, learn_voters(docs, read(spark, data_dir, "labels"), learn_from=fold(3) != 1))
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
