"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample is split in halves until the parts are small, which gives
balanced clusters wherever the vectors are dense.  Every vector goes to the list of its
nearest centroid, and one near a boundary also to the lists of other centroids that
are about as near.  Centroids are found by walking a graph that links each to its
neighbours.  A query reads the lists whose centroid is at most some ratio farther than the
nearest one, and is compared with their vectors exactly.  The ratio is measured: it is the one at which
some of the queries, searched exactly, would have found nearly all of their neighbours.

Equal vectors are one entry with its smallest ids, so copies of a vector cost
nothing, and long lists are cut into blocks for different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


MOST_COPIES = 4  # lists that hold one vector
GRAPH_LISTS = 24  # lists that a query finds by the graph alone


@dataclass(frozen=True)
class CentroidGraph:
    """Cluster centres, each with links to its nearest others, and the entry points of a search.

    ``largest`` is the greatest length of an indexed vector.  With a further
    component that brings all vectors to that length, the nearest vector in space is the one with
    the largest inner product.
    """

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    largest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.largest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)]) / self.largest

    def search(self, points: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``keep`` nearest centroids of each point, nearest first.

        All points walk at once.  In each step a point visits the links of the nearest centroid
        that it has not yet been at, and stops when none of its ``keep`` nearest is left.
        """
        keep = min(keep, len(self.centroids))
        everyone = np.arange(len(points))

        def distance(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(((points[rows][:, None, :] - self.centroids[ids]) ** 2).sum(axis=2), 0))

        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        near = distance(everyone, ids)
        order = np.argsort(near, axis=1)[:, :keep]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        missing = keep - ids.shape[1]
        ids = np.pad(ids, ((0, 0), (0, missing)), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, missing)), constant_values=np.inf)
        been = near == np.inf
        going = everyone
        while len(going):
            open_near = np.where(been[going], np.inf, near[going])
            best = open_near.argmin(axis=1)
            some = np.isfinite(open_near[np.arange(len(going)), best])
            going, best = going[some], best[some]
            been[going, best] = True
            found = self.links[ids[going, best]]
            fresh = distance(going, found)
            fresh[(found[:, :, None] == ids[going][:, None, :]).any(axis=2)] = np.inf
            all_ids = np.concatenate([ids[going], found], axis=1)
            all_near = np.concatenate([near[going], fresh], axis=1)
            all_been = np.concatenate([been[going], np.isinf(fresh)], axis=1)
            order = np.argsort(all_near, axis=1, kind="stable")[:, :keep]
            ids[going], near[going], been[going] = (np.take_along_axis(a, order, 1) for a in (all_ids, all_near, all_been))
        return ids, near


    def all_distances(self, points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(axis=1)[:, None] - 2 * points @ self.centroids.T + (self.centroids**2).sum(axis=1)
        return np.sqrt(np.maximum(square, 0))

    def lists_within(self, points: np.ndarray, ratio: float, sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The lists that each point reads, as pairs (point, list): all up to ``ratio`` times as far as the
        nearest, and more until they hold ``rows`` rows.  Points that read more than the graph search
        keeps are compared with all centroids."""

        def reading(ids: np.ndarray, near: np.ndarray) -> np.ndarray:
            own = np.where(ids >= 0, sizes[ids], 0)
            return (near <= ratio * near[:, :1] + 1e-12) | (np.cumsum(own, axis=1) - own < rows)

        ids, near = self.search(points, GRAPH_LISTS)
        read = reading(ids, near)
        more = read[:, -1]
        point, place = np.nonzero(read & ~more[:, None])
        near = self.all_distances(points[more])
        order = np.argsort(near, axis=1, kind="stable")
        wide, at = np.nonzero(reading(order, np.take_along_axis(near, order, axis=1)))
        return np.concatenate([point, np.flatnonzero(more)[wide]]), np.concatenate([ids[point, place], order[wide, at]])


def centroid_graph(sample: np.ndarray, largest: float, part: int, degree: int = 16) -> CentroidGraph:
    """Clusters of at most ``part`` sampled vectors, from halving along the direction in which they spread most."""
    graph = CentroidGraph(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), largest)
    points = graph.lifted(sample)
    rng = np.random.default_rng(7)
    parts, centroids = [np.arange(len(points))], []
    while parts:
        own = parts.pop()
        middle = points[own].mean(axis=0)
        if len(own) <= part:
            centroids.append(middle)
            continue
        spread, direction = points[own] - middle, rng.normal(size=points.shape[1])
        for _ in range(8):  # power iteration
            direction = spread.T @ (spread @ direction)
            direction /= np.linalg.norm(direction) or 1.0
        order = np.argsort(spread @ direction, kind="stable")
        parts += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    centres = np.array(centroids)
    links = np.zeros((len(centres), min(degree, len(centres))), dtype=np.int64)
    for at in range(0, len(centres), 512):
        apart = (centres[at : at + 512] ** 2).sum(1)[:, None] - 2 * centres[at : at + 512] @ centres.T + (centres**2).sum(1)
        links[at : at + 512] = np.argsort(apart, axis=1)[:, : links.shape[1]]
    return CentroidGraph(centres, links, np.arange(0, len(centres), max(1, int(len(centres) ** 0.5) // 2)), largest)


def best_pairs(asking: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each asking vector, at least its ``k`` known ones with the largest inner products, all ties included, as (asking, known, score).

    Each score is summed in order of the components, so that equal vectors get equal scores.
    """
    rough = asking @ known.T
    least = -np.partition(-rough, min(k, len(known)) - 1, axis=1)[:, min(k, len(known)) - 1 :][:, :1]
    rounding = 1e-12 * np.linalg.norm(asking, axis=1, keepdims=True) * np.linalg.norm(known, axis=1).max() * len(known.T)
    row, column = np.nonzero(rough >= least - rounding)
    score = np.zeros(len(row))
    for x, y in zip(asking.T, known.T, strict=True):
        score += x[row] * y[column]
    return row, column, score


def _unit(points: np.ndarray) -> np.ndarray:
    """Queries in the space of the centroids: a query's length changes no order, and its further component is 0."""
    return np.column_stack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros(len(points))])


def measured_ratio(postings: DataFrame, judges: list, graph: CentroidGraph, k: int, recall: float) -> float:
    """The least distance ratio at which the ``judges`` (``vector``, ``entry``) find the share ``recall`` of their ``k`` nearest entries.

    The judges are compared with every posting (``list``, ``vector``, ``ids``), exactly.
    """
    if not judges:
        return 1.0
    asking = np.array([j["vector"] for j in judges])
    keep = MOST_COPIES * (k + 1)  # an entry stands in several lists

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            score = asking @ np.stack(batch["vector"].to_numpy(zero_copy_only=False)).T
            top = np.argpartition(-score, min(keep, batch.num_rows) - 1, axis=1)[:, :keep]
            judge = np.repeat(np.arange(len(asking)), top.shape[1])
            columns = [judge, np.take_along_axis(score, top, 1).ravel(), batch["list"].to_numpy()[top.ravel()], batch["entry"].to_numpy()[top.ravel()]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["judge", "score", "list", "entry"])

    first = Window.partitionBy("judge").orderBy(F.desc("score"), "entry")
    scored = postings.select("list", "vector", F.element_at("ids", 1).alias("entry")).mapInArrow(best, "judge long, score double, list long, entry long")
    found = scored.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= keep).toPandas()
    apart = graph.all_distances(_unit(asking))
    apart /= np.maximum(apart.min(axis=1, keepdims=True), 1e-12)
    found["ratio"] = apart[found["judge"], found["list"]]
    needed = []
    for judge, own in found.groupby("judge"):
        entries = own[own["entry"] != judges[judge]["entry"]].groupby("entry").agg({"score": "max", "ratio": "min"})
        needed.append(entries.nlargest(k, "score")["ratio"])
    needed = pd.concat(needed)
    return float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are null and zero vectors, those with null or non-finite components,
    and those of another dimension than most.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (size["size"] if size else 0))


def nearest(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 50_000,
    list_rows: int = 200,
    boundary: float = 1.1,
    recall: float = 0.95,
    judges: int = 100,
    shard_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``vec_id``.  ``score`` is the inner product of the vectors as given;
    ties go to the smaller id.  Clusters are fitted on about ``sample_rows`` rows, and
    all rows are indexed.  A vector is in the lists of centroids up to
    ``boundary`` times as far as its nearest.  A query reads those up to the ratio at which
    ``judges`` of the queries find the share ``recall`` of their neighbours, however many lists that takes, and
    at least as many as hold ``k`` others.  Rows without an id or with an unusable vector take no
    part; repeated rows count as rows of their own.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable(vectors, id_column, vector_column)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = (
        rows.withColumn("place", F.row_number().over(copies))
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    size = entries.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not size["n"]:
        return spark.createDataFrame([], schema)
    share = min(1.0, sample_rows / size["n"])
    sampled = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = np.array([r["vector"] for r in entries.filter(sampled).select("vector").collect()] or [entries.first()["vector"]])
    clusters = centroid_graph(sample, float(size["longest"]) ** 0.5, max(1, int(list_rows * share)))
    graph = spark.sparkContext.broadcast(clusters)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, near = graph.value.search(graph.value.lifted(np.stack(part["vector"].to_numpy(zero_copy_only=False))), MOST_COPIES)
                row, column = np.nonzero((near <= boundary * near[:, :1] + 1e-12) & (ids >= 0))
                taken = [c.take(pa.array(row)) for c in part.columns]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row, column]), *taken], ["list", *part.schema.names])

    postings = entries.mapInArrow(post, "list long, vector array<double>, ids array<long>").checkpoint()
    lengths = postings.groupBy("list").agg(F.count(F.lit(1)).alias("rows")).toPandas()  # no more rows than centroids
    rows_in = np.zeros(len(clusters.centroids), dtype=np.int64)
    rows_in[lengths["list"]] = lengths["rows"]
    # Neighbouring lists share a shard of about ``shard_rows`` rows, and a longer list has several to itself.
    lengths = lengths.sort_values("list")
    lengths["shards"] = -(-lengths["rows"] // shard_rows)
    together = (lengths["rows"].where(lengths["shards"] == 1, 0).cumsum() // shard_rows).to_numpy()
    own = lengths["shards"].to_numpy() > 1
    starts = np.flatnonzero(np.concatenate([[True], (together[1:] != together[:-1]) | own[1:] | own[:-1]]))
    first = np.cumsum(lengths["shards"].to_numpy()[starts]) - lengths["shards"].to_numpy()[starts]
    lengths["first"] = np.repeat(first, np.diff([*starts, len(lengths)]))

    def with_shards(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(spark.createDataFrame(lengths[["list", "first", "shards"]])), "list")

    postings = with_shards(postings).withColumn("shard", F.col("first") + F.pmod(F.xxhash64("ids"), F.col("shards")))

    asked = rows.filter(is_query)
    different = asked.groupBy("vector").agg(F.min("vec_id").alias("asked_id"))
    some = different.orderBy(F.xxhash64("asked_id"), "asked_id").limit(judges)
    judging = entries.join(F.broadcast(some), "vector").select("vector", F.element_at("ids", 1).alias("entry")).collect()
    ratio = measured_ratio(postings, judging, clusters, k, recall)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                points = _unit(np.stack(part["vector"].to_numpy(zero_copy_only=False)))
                row, lists = graph.value.lists_within(points, ratio, rows_in, MOST_COPIES * (k + 1))
                taken = [c.take(pa.array(row)) for c in part.columns]
                yield pa.RecordBatch.from_arrays([pa.array(lists), *taken], ["list", *part.schema.names])

    queries = different.mapInArrow(ask, "list long, vector array<double>, asked_id long")
    queries = with_shards(queries).withColumn("shard", F.explode(F.sequence("first", F.col("first") + F.col("shards") - 1)))

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        """Each query's best entries of one shard."""
        found = []
        if len(asking) and len(there):
            entry = there["ids"].str[0].to_numpy()
            known = np.stack(there["vector"].to_numpy())
            places = there.groupby("list").indices
            for number, own in asking.groupby("list").indices.items():
                for at in range(0, len(own) if number in places else 0, 500):
                    part = asking.iloc[own[at : at + 500]]
                    row, column, score = best_pairs(np.stack(part["vector"].to_numpy()), known[places[number]], k + 1)
                    found.append(pd.DataFrame({"asked_id": part["asked_id"].to_numpy()[row], "at": places[number][column], "score": score}))
        if not found:
            return pd.DataFrame({"asked_id": [], "ids": [], "score": []}, dtype=object)
        found = pd.concat(found)
        found["entry"] = entry[found["at"]]
        found = found.sort_values(["asked_id", "score", "entry"], ascending=[True, False, True]).drop_duplicates(["asked_id", "entry"])
        found = found[found.groupby("asked_id").cumcount() <= k]
        return pd.DataFrame({"asked_id": found["asked_id"], "ids": there["ids"].to_numpy()[found["at"]], "score": found["score"]})

    met = queries.groupBy("shard").cogroup(postings.groupBy("shard")).applyInPandas(compare, "asked_id long, ids array<long>, score double")
    # A vector met in several lists counts once.
    found = met.withColumn("vec_id", F.explode("ids")).groupBy("asked_id", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), "vec_id"]
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("asked_id").orderBy(*order))).filter(F.col("place") <= k + 1)
    found = found.groupBy("asked_id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    # Queries with equal vectors share one answer, each without itself.
    asked = asked.join(different, "vector").select(F.col("vec_id").alias("query_id"), "asked_id").join(found, "asked_id")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", "f.score"
    )
