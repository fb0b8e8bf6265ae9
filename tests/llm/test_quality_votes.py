"""Quality scores: accuracy on held-out documents, and defined results for odd ones."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm.quality_votes import BLOCK_ROWS, NO_TEXT, PIECE_BYTES, REPEATED_WORD, learn_voters, score_quality, term_counts, vote

from .texts import ODD_TEXTS, documents

LABELS = "doc_id long, quality int, score double"


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(docs.filter(held_out), learn_voters(docs.filter(~held_out), labels)).join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in scored.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[0] > 0.9 and right[1] > 0.98


def test_odd_texts_and_labels(spark):
    texts = [*ODD_TEXTS, "plain words in a row", "plain words in a line", "## !! ## !!", "## !! ##", "## !! ##"]
    n = len(ODD_TEXTS)
    labels = spark.createDataFrame([(n, 1, 0.0), (n, 1, 0.0), (n + 2, 0, 0.0), (n + 3, None, 0.0), (0, 7, 0.0), (None, 1, 0.0), (99, 1, 0.0)], LABELS)
    docs = documents(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_voters(docs, labels)).collect()}
    assert set(scores) == set(range(len(texts))) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1]  # null and empty
    assert scores[n + 1] > 0.5 > scores[n + 3] == scores[n + 4]
    again = documents(spark, ["a", "a", None], [None, 5, 5])
    assert score_quality(again, learn_voters(docs, labels)).count() == 3


def test_nothing_to_learn_from(spark):
    docs, none = documents(spark, ["a", None]), spark.createDataFrame([], LABELS)
    assert learn_voters(docs, none) is None
    assert [r["score"] for r in score_quality(docs, None).collect()] == [0.5, 0.5]
    voters = learn_voters(docs, spark.createDataFrame([(0, 1, 0.0)], LABELS))
    assert score_quality(documents(spark, []), voters).count() == 0
    assert {r["score"] for r in score_quality(docs, voters).collect()} == {1.0}


def test_counts_cover_long_texts_and_keep_rows_apart():
    long = "ab cd " * (PIECE_BYTES // 4)
    texts = ["", "x x x", long, None, "y"] + ["z z"] * (2 * BLOCK_ROWS)
    counts = np.concatenate([c for _, _, c in term_counts(pa.array(texts))])
    assert len(counts) == len(texts)
    assert (counts[:, NO_TEXT] == [not t for t in texts]).all()
    assert counts[:5, REPEATED_WORD].tolist() == [0, 2, 0, 0, 0] and (counts[5:, REPEATED_WORD] == 1).all()
    pairs = counts.sum(axis=1) - counts[:, NO_TEXT] - counts[:, REPEATED_WORD]
    assert pairs.tolist() == [len(t or "") for t in texts]


def test_nearer_neighbours_weigh_more():
    known, labels = np.eye(3), np.array([1.0, 0.0, 0.0])
    scores = vote(np.array([[0.9, 0.1, 0.0], [0.1, 0.9, 0.0]]), known, labels, neighbours=2, sharpness=1)
    assert np.allclose(scores, [0.9, 0.1])
    assert np.allclose(vote(np.zeros((1, 3)), known, labels, 9, 8), 1 / 3)
