"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text becomes its byte pairs and the words that it says twice in a row, weighted by how
few documents of the corpus have them, and is projected to the directions in which labelled texts differ most (latent-semantic
analysis).  The labelled texts in that space are broadcast; every document is
compared with all of them exactly, block by block, and its nearest ones vote with their
labels, each by its similarity.

Document frequencies cover the whole corpus.  The labelled texts are a
sample of at most ``voters`` different ones, so what is broadcast does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, byte_slices, word_bounds

TERMS = 1536
NO_TEXT, REPEATED_WORD = 0, 1
REPEATED_WORD_WEIGHT = 8  # one term among hundreds of byte pairs
BLOCK_ROWS = 256
PIECE_BYTES = 1 << 19

# The term of each byte pair; digits are alike.
_PAIRS = np.arange(1 << 16, dtype=np.uint32)
_TERM = (2 + (_PAIRS * np.uint32(0x9E3779B1) >> np.uint32(8)) % (TERMS - 2)).astype(np.int64)
_SAME_DIGIT = np.arange(256, dtype=np.uint8)
_SAME_DIGIT[ord("0") : ord("9") + 1] = ord("0")


def term_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """How often each term stands in each text, as (first row, end row, counts), for at most 256 rows at a time.

    Long texts are counted in pieces.
    """
    for first, end, data, offsets in byte_slices(texts):
        for low in range(0, end - first, BLOCK_ROWS):
            own = offsets[low : low + BLOCK_ROWS + 1]
            rows = len(own) - 1
            counts = np.zeros(rows * TERMS, dtype=np.int64)
            for at in range(int(own[0]), int(own[-1]), PIECE_BYTES):
                to = min(at + PIECE_BYTES, int(own[-1]))
                now = _SAME_DIGIT[data[at:to]]
                after = np.append(_SAME_DIGIT[data[at + 1 : to + 1]], np.uint8(0))[: to - at]
                last = own[1:] - 1 - at
                after[last[(last >= 0) & (last < to - at)]] = 0x0A  # a text's end is like a line's
                cuts = np.clip(own, at, to) - at
                row = np.repeat(np.arange(rows), np.diff(cuts))
                counts += np.bincount(row * TERMS + _TERM[now.astype(np.uint16) << 8 | after], minlength=len(counts))
                again = row[repeated_words(data[at:to], cuts)]
                counts += np.bincount(again * TERMS + REPEATED_WORD, minlength=len(counts))
            counts = counts.reshape(rows, TERMS)
            counts[np.diff(own) == 0, NO_TEXT] = 1
            yield first + low, first + low + rows, counts


def repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin that have the length and the first, middle and last letter of the word before them."""
    starts, ends, first_words = word_bounds(data, offsets, WHITE_SPACE)
    looks = np.stack([ends - starts, data[starts], data[(starts + ends) // 2], data[ends - 1]])
    again = np.zeros(len(starts) + 1, dtype=bool)
    again[1:-1] = (looks[:, 1:] == looks[:, :-1]).all(axis=0)
    again[first_words] = False
    return starts[again[:-1]]


@dataclass(frozen=True)
class Voters:
    """Labelled texts as unit vectors (voters x dimensions), their labels, and how to bring any text there."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def latent(counts: np.ndarray, rarity: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Term counts as unit vectors in the latent space; a text in none of its directions is the zero vector."""
    weighted = _unit(np.log1p(counts).astype(np.float32) * rarity)
    return _unit(weighted @ directions)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term stands, and the number of documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS + 1, dtype=np.int64)  # the last entry counts documents
        for batch in batches:
            for first, end, counts in term_counts(batch["text"]):
                seen[:-1] += (counts > 0).sum(axis=0)
                seen[-1] += end - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(seen)], ["term", "n"])

    summed = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.bincount(summed["term"], summed["n"], TERMS + 1)
    return total[:-1], int(total[-1])


def learn_voters(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    learn_from: F.Column | None = None,
    voters: int = 6144,
    dimensions: int = 96,
) -> Voters | None:
    """Learns from the rows of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``; None if there is none.

    ``learn_from`` is a condition on the rows whose labels may be used; term frequencies come from all rows.  Copies of a text are one voter with their mean label.  Of more than
    ``voters`` different texts, a random sample votes.  Null texts are empty ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).filter("label in (0, 1)")
    taught = docs if learn_from is None else docs.filter(learn_from)
    hashed = taught.select("doc_id", F.xxhash64(text).alias("text_hash"))
    votes = hashed.join(known, "doc_id").groupBy("text_hash").agg(F.avg("label").alias("label"))
    chosen = votes.orderBy(F.xxhash64("text_hash"), "text_hash").limit(voters).toPandas()
    if not len(chosen):
        return None
    wanted = docs.sparkSession.createDataFrame(chosen[["text_hash"]])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, dtype=np.int64)
        for batch in batches:
            hashes, places = np.unique(batch["text_hash"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(places[~np.isin(hashes, done)]))
            done = np.union1d(done, hashes)
            for first, end, counts in term_counts(batch["text"]):
                rows = pa.array([c.tobytes() for c in np.log1p(counts).astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["text_hash"].slice(first, end - first), rows], ["text_hash", "counts"])

    texts = taught.select("text", F.xxhash64(text).alias("text_hash")).join(F.broadcast(wanted), "text_hash", "left_semi")
    counted = texts.select("text", "text_hash").mapInArrow(count, "text_hash long, counts binary")
    sample = counted.groupBy("text_hash").agg(F.first("counts").alias("counts")).toPandas().merge(chosen, on="text_hash").sort_values("text_hash")
    logs = np.frombuffer(b"".join(sample["counts"]), dtype=np.float16).reshape(len(sample), TERMS)

    present, total = document_frequencies(docs)
    rarity = np.log((1 + total) / (1 + present)).astype(np.float32) + np.float32(0.1)
    rarity[REPEATED_WORD] *= REPEATED_WORD_WEIGHT
    weighted = _unit(logs.astype(np.float32) * rarity)
    _, axes = np.linalg.eigh(weighted.T @ weighted)  # the right singular vectors, smallest first
    directions = np.ascontiguousarray(axes[:, ::-1][:, :dimensions])
    return Voters(rarity, directions, _unit(weighted @ directions), sample["label"].to_numpy(np.float32))


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
    """Mean label of the nearest known vectors by cosine, each weighted by a power of its similarity."""
    cosine = vectors @ known.T
    near = np.argpartition(-cosine, min(neighbours, len(known)) - 1, axis=1)[:, :neighbours]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** sharpness
    return np.clip((weight * labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def score_quality(docs: DataFrame, voters: Voters | None, neighbours: int = 15, sharpness: float = 8.0) -> DataFrame:
    """``doc_id`` and ``score``: from 0 to 1, how likely the whole text has label 1.

    Every row gets a score, also null and empty texts (they are alike) and rows that repeat an id.
    Without voters all scores are 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if voters is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((voters.rarity, voters.directions, voters.vectors, voters.labels))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, directions, known, labels = shared.value
        for batch in batches:
            for first, end, counts in term_counts(batch["text"]):
                scores = vote(latent(counts, rarity, directions), known, labels, neighbours, sharpness)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
