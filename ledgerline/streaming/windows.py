"""Windowed results of a stream under the batch jobs' lateness rule.

Whether a row is late depends on the greatest record time of its source partition so
far, so each micro-batch starts from where the one before it ended.  A batch stores
what it adds to each window, and a window's result merges all batches that touched it.
Both are kept in folders named by batch id, and a batch reads only its own and earlier
ones, so a retried batch gives the same result.

Every ``MERGED`` batches their sums are merged into one folder, every ``MERGED`` of those
into a larger one, and so on.  A batch id alone says which folders there are, and the number that a
batch reads grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import activity
from ledgerline.sources.sinks import JSON_OPTIONS
from ledgerline.streaming.io import batch_folder, exists, write_batch

WINDOW = ["key", "window_start", "window_end"]
MERGED = 16


def _sums_root(state_dir: str, span: int) -> str:
    return f"{state_dir}/sums" if span == 1 else f"{state_dir}/sums-of-{span}"


def sum_folders(spark: SparkSession, state_dir: str, first: int, end: int, widest: int | None = None) -> list[str]:
    """Folders that together hold the window sums of batches ``first`` to ``end`` - 1, each batch once.

    None of them merges more than ``widest`` batches.  A merged folder that is missing is replaced by its parts.
    """
    folders = []
    while first < end:
        span = 1
        while first % (span * MERGED) == 0 and first + span * MERGED <= end and span * MERGED <= (widest or end):
            span *= MERGED
        while span > 1 and not exists(spark, f"{batch_folder(_sums_root(state_dir, span), first + span - 1)}/_SUCCESS"):
            span //= MERGED
        folders.append(batch_folder(_sums_root(state_dir, span), first + span - 1))
        first += span
    return folders


def _merge_sums(spark: SparkSession, state_dir: str, batch_id: int, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Merges the sums of every span of batches that ends with this one."""
    end, span = batch_id + 1, MERGED
    while end % span == 0:
        parts = spark.read.parquet(*sum_folders(spark, state_dir, end - span, end, span // MERGED))
        # In order of time, so that later batches skip the files of old windows.
        ordered = merged(parts).repartitionByRange("window_start").sortWithinPartitions("window_start")
        write_batch(ordered, _sums_root(state_dir, span), batch_id)
        span *= MERGED


def publish_windows(
    batch: DataFrame,
    batch_id: int,
    out_dir: str,
    state_dir: str,
    late: str,
    summed: Callable[[DataFrame], DataFrame],
    merged: Callable[[DataFrame], DataFrame],
    published: Callable[[DataFrame], DataFrame] = lambda results: results,
) -> None:
    """Add a micro-batch of counted rows to its windows and publish those windows' results.

    ``late`` names the column of ``with_lateness`` that marks rows to drop, ``summed``
    gives one row per window of a batch, and ``merged`` one per window of several batches.
    Records are keyed by ``key`` and window; the last one of a window is its result.
    """
    spark = batch.sparkSession
    times_dir, sums_dir = f"{state_dir}/stream-times", _sums_root(state_dir, 1)
    batch.persist()
    times = batch.groupBy("source_partition").agg(F.max("record_ts").alias("stream_time"))
    before = spark.read.parquet(batch_folder(times_dir, batch_id - 1)) if batch_id else times.limit(0)
    latest = before.unionByName(times).groupBy("source_partition").agg(F.max("stream_time").alias("stream_time"))
    write_batch(latest, times_dir, batch_id)
    kept = activity.with_lateness(batch, before=before).filter(~F.col(late))
    write_batch(summed(kept), sums_dir, batch_id)
    batch.unpersist()
    _merge_sums(spark, state_dir, batch_id, merged)

    touched = spark.read.parquet(batch_folder(sums_dir, batch_id)).select("key", "window_start")
    sums = spark.read.parquet(*sum_folders(spark, state_dir, 0, batch_id + 1)).filter(
        F.col("window_start") >= touched.agg(F.min("window_start")).scalar()
    )
    results = published(merged(sums.join(touched, ["key", "window_start"], "left_semi")))
    write_batch(results.select(*WINDOW, F.to_json(F.struct(*results.columns), JSON_OPTIONS).alias("value")), out_dir, batch_id)
