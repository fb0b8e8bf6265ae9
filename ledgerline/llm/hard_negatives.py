"""Hard negatives for contrastive training: rows of other labels that score high, but below the positives.

The anchors form a minimum spanning tree.  A row's score at a tree's child differs from its
score at the parent by at most the edge's length times the row's own length, so one exact score
bounds the next ones along the tree.  Only rows whose bounds reach into a window that is still
open (the range wanted for a positive, above the worst row kept so far) are scored anew.

Anchors are taken in blocks of bounded size.  Each block is broadcast and reads the table twice:
for the positives, then for the negatives.  Every task keeps only the best rows of
each window, and these are merged by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_ROWS = 2048


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the points, parents first; each one's parent (the first has none: -1) and distance to it."""
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left = np.ones(len(points), dtype=bool)
    order = []
    for _ in range(len(points)):
        at = int(np.where(left, near, np.inf).argmin()) if order else 0
        order.append(at)
        left[at] = False
        apart = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], at
    return np.array(order, dtype=np.int64), parent, near


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as rows of ``width`` components; missing ones are 0, further ones are left out."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


class OpenWindows:
    """For each anchor and window, the best rows found so far whose score lies between two limits."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.floor, self.high, self.keep = low.astype(float), high, keep
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.ids = np.zeros((*low.shape, keep), dtype=np.int64)

    def overlap(self, anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which rows, with a score from ``low`` to ``high``, could still enter a window."""
        return ((high >= self.floor[anchor][:, None]) & (low <= self.high[anchor][:, None])).any(axis=0)

    def add(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for window, (floor, high) in enumerate(zip(self.floor[anchor], self.high[anchor], strict=True)):
            fits = (scores >= floor) & (scores <= high)
            if fits.any():
                all_scores = np.concatenate([self.scores[anchor, window], scores[fits]])
                all_ids = np.concatenate([self.ids[anchor, window], ids[fits]])
                best = np.lexsort((all_ids, -all_scores))[: self.keep]
                self.scores[anchor, window], self.ids[anchor, window] = all_scores[best], all_ids[best]
                self.floor[anchor, window] = max(floor, all_scores[best[-1]])


def best_in_windows(
    rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, keep: int, same_label: bool
) -> DataFrame:
    """The ``keep`` best rows of each anchor and window (``low`` and ``high``: anchors x windows): ``anchor``,
    ``slot`` (both by position), ``rank`` from 1, ``vec_id`` and ``score``."""
    points = anchors["vector"]
    shared = rows.sparkSession.sparkContext.broadcast((points, anchors["vec_id"], anchors["label"], *spanning_tree(points), low, high))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, own_ids, own_labels, order, parent, length, low, high = shared.value
        found = OpenWindows(low, high, keep)
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATE_ROWS):
                part = batch.slice(at, CANDIDATE_ROWS)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = matrix(part["vector"], points.shape[1])
                norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
                lowest, highest = np.zeros((len(points), len(ids))), np.zeros((len(points), len(ids)))
                exact = np.zeros((len(points), len(ids)), dtype=bool)
                for anchor in order:
                    above = parent[anchor]
                    if above < 0:
                        lowest[anchor] = highest[anchor] = vectors @ points[anchor]
                        exact[anchor] = True
                    else:
                        lowest[anchor] = lowest[above] - length[anchor] * norms
                        highest[anchor] = highest[above] + length[anchor] * norms
                        exact[anchor] = exact[above] & (length[anchor] == 0)
                    wanted = ((labels == own_labels[anchor]) == same_label) & (ids != own_ids[anchor])
                    wanted &= found.overlap(anchor, lowest[anchor], highest[anchor])
                    again = np.flatnonzero(wanted & ~exact[anchor])
                    if len(again):
                        lowest[anchor, again] = highest[anchor, again] = vectors[again] @ points[anchor]
                        exact[anchor, again] = True
                    if wanted.any():
                        found.add(anchor, lowest[anchor, wanted], ids[wanted])
        anchor, slot, place = np.nonzero(np.isfinite(found.scores))
        columns = [anchor, slot, found.ids[anchor, slot, place], found.scores[anchor, slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "vec_id", "score"])

    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    partial = rows.mapInArrow(search, "anchor long, slot long, vec_id long, score double")
    return partial.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` (as a number) and ``vector`` (components times ``scale``, rounded down) of the usable rows."""
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: x * scale - F.pmod(x * scale, F.lit(1.0)))  # floor() would make longs
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", whole)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: F.Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: int = 256,
    block: int = 2048,
) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels below it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  Scores are inner products of the vectors times ``scale``, rounded down, so they are whole
    numbers that do not depend on the order of summation (up to 2**53).  A negative's score is
    from ``lowest`` to ``highest`` per cent of the positive's.  Higher scores come first, then smaller ids.
    Returned are ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Rows take no part if their id, label or vector is null or a component is null or not finite.
    Vectors of different lengths are compared over the components that both have.  Rows
    that repeat an id are all compared, but not with each other, and one of them is the anchor.  A positive
    below 0 has no negatives, and an anchor alone with its label has no positives.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, scale)
    chosen = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    blocks = max(1, -(-chosen.count() // block))
    mined = []
    for number in range(blocks):
        own = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        column = own["vector"].combine_chunks()
        anchors = {
            "vec_id": own["vec_id"].to_numpy(),
            "label": own["label"].to_numpy(),
            "vector": matrix(column, int(column.value_lengths().to_numpy().max())),
        }
        everything = np.full((own.num_rows, 1), np.inf)
        best = best_in_windows(rows, anchors, -everything, everything, positives, same_label=True).toPandas()
        if not len(best):
            continue
        score = best["score"].to_numpy().astype(np.int64)
        low, high = np.full((own.num_rows, positives), np.inf), np.full((own.num_rows, positives), -np.inf)
        low[best["anchor"], best["rank"] - 1] = -(-lowest * score // 100)
        high[best["anchor"], best["rank"] - 1] = highest * score // 100
        best["anchor_id"] = anchors["vec_id"][best["anchor"]]
        best["positive_score"], best["slot"] = score, (best["rank"] - 1).astype(np.int64)
        known = spark.createDataFrame(best[["anchor", "slot", "anchor_id", "vec_id", "positive_score"]]).withColumnRenamed("vec_id", "positive_id")
        below = best_in_windows(rows, anchors, low, high, negatives, same_label=False)
        mined.append(below.join(F.broadcast(known), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"),
        ))
    if not mined:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, mined)
