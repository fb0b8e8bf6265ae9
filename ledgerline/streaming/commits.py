"""Several outputs of one streaming query, committed together.

Each micro-batch writes its outputs to folders named by its id and then one manifest,
which is what makes them count.  A batch that stopped before its manifest is done again: outputs
that it wrote completely stay, the rest are replaced.  Readers take the outputs of
batches that have a manifest, so they never see a part of a batch.

A manifest also names the folders that make up a table that the query keeps up to
date, so the next batch starts from exactly what the last one left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.streaming.io import batch_folder, exists


def _manifest(root: str, batch_id: int) -> str:
    return f"{root}/manifests/{batch_id:012d}.json"


def commit(spark: SparkSession, root: str, batch_id: int, tables: dict[str, list[str]]) -> None:
    """Makes a batch count.  The manifest gets its name only when it is complete."""
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(_manifest(root, batch_id))
    draft = jvm.org.apache.hadoop.fs.Path(f"{_manifest(root, batch_id)}.draft")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, True)
    out.write(json.dumps({"batch": batch_id, "tables": tables}).encode())
    out.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not commit batch {batch_id} under {root}")


def committed(spark: SparkSession, root: str, batch_id: int) -> dict[str, list[str]] | None:
    """The folders of the kept tables as a batch left them, or None if it was not committed."""
    if not exists(spark, _manifest(root, batch_id)):
        return None
    return json.loads(spark.read.text(_manifest(root, batch_id), wholetext=True).first()[0])["tables"]


def last_committed(spark: SparkSession, root: str) -> int | None:
    """The id of the last committed batch.  Batches commit in order."""
    if not exists(spark, f"{root}/manifests"):
        return None
    return spark.read.json(f"{root}/manifests/*.json", schema="batch long").agg(F.max("batch")).first()[0]


def read_committed(spark: SparkSession, root: str, output: str) -> DataFrame:
    """An output of all committed batches, with their ``batch`` id."""
    last = last_committed(spark, root)
    if last is None:
        raise FileNotFoundError(f"no committed batches under {root}")
    # The first batch has a folder for every output, which gives the schema.
    schema = spark.read.parquet(batch_folder(f"{root}/{output}", 0)).schema
    return spark.read.schema(schema.add("batch", "long")).parquet(f"{root}/{output}").filter(F.col("batch") <= last)
