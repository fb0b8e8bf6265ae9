"""Stream sources and sinks: landed topics in, keyed JSON and tables out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.sinks import JSON_OPTIONS

# Copies of one record are dropped when they are read within this time of each other.
COPY_DELAY = "7 days"


def read_topic(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed topic folder as a stream, from its earliest file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drop_copies(
    topic: DataFrame, keys: tuple[str, ...] = ("source_partition", "seq"), delay: str = COPY_DELAY, read_at: str | None = None
) -> DataFrame:
    """Each record of a topic once, with the time of reading as ``read_at`` if that is named.

    The watermark that bounds the state is on the time of reading (the same if a batch is
    retried), so no record is late, however old it or its file is.
    """
    time = read_at or "_read_at"
    once = topic.withColumn(time, F.current_timestamp()).withWatermark(time, delay).dropDuplicatesWithinWatermark([*keys])
    return once if read_at else once.drop(time)


def keyed_json(df: DataFrame, key: Column | str, value_cols: list[str] | None = None) -> DataFrame:
    """``key``/``value`` records: the value is the row (or ``value_cols``) as JSON."""
    k = F.col(key) if isinstance(key, str) else key
    cols = value_cols or df.columns
    return df.select(k.cast("string").alias("key"), F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value"))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder.

    A retry keeps a folder that was written completely, because streams that read it
    would take new files for new records, and replaces one that was not.  The rows are
    worked out in either case, since a stateful query commits its state that way.
    """
    folder = batch_folder(root, batch_id)
    if exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").format("noop").save()
    else:
        df.write.mode("overwrite").format(fmt).save(folder)


def read_output(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch`` under ``root``, with their ``batch`` id."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def latest_by(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The last row per key by ``order`` (the last update of each window or key)."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.col(order)).alias("_r")).select("_r.*")
