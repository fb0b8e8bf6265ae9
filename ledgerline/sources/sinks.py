"""Batch writers: keyed JSON outputs, versioned tables and the audit log.

Versioned tables (accounts, customers) keep every version readable: each write
goes to a new ``version=<n>`` folder and readers pick a version, the latest by
default.  Parquet has no in-place update, so this is how an upsert is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# JSON options that keep timestamps to the microsecond in both directions.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def publish_records(df: DataFrame, path: str, key: Column | str = "customer_id") -> None:
    """Append rows as ``key`` / ``value`` (JSON of the whole row) records."""
    k = F.col(key) if isinstance(key, str) else key
    value = F.to_json(F.struct(*df.columns), JSON_OPTIONS)
    df.select(k.cast("string").alias("key"), value.alias("value")).write.mode(
        "append"
    ).parquet(path)


def publish_once(df: DataFrame, path: str, ids: list[str], key: str = "customer_id") -> None:
    """Append the rows that the topic at ``path`` does not hold yet, as ``key`` / ``value`` records with their ``ids``.

    ``ids`` are never null and name a row once.  A run that stopped halfway is completed by the next.
    """
    spark = df.sparkSession
    records = df.select(*ids, F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value"))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        held = spark.read.schema(records.schema).parquet(path).select(*ids)
        records = records.join(held, ids, "left_anti")
    records.write.mode("append").parquet(path)


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers under ``root``; a write that failed leaves one that is not complete."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        written = not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if status.isDirectory() and name.startswith("version=") and written:
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns its number.

    Every version is kept, and record ids hardly repeat, so files are compressed with zstd: it
    shrinks hexadecimal ids and JSON to about two thirds of what Spark's default leaves.
    """
    versions = _versions(df.sparkSession, root, complete=False)
    n = (versions[-1] + 1) if versions else 1
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root.rstrip('/')}/version={n}")
    return n


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether a version of the table at ``root`` was written completely."""
    return bool(_versions(spark, root))


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of a versioned table (the latest when ``version`` is None)."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no versions under {root}")
    n = versions[-1] if version is None else version
    return spark.read.parquet(f"{root.rstrip('/')}/version={n}")


def append_accounts(new_accounts: DataFrame, root: str) -> int:
    """Store newly opened accounts: the latest version plus the new rows, as a new version."""
    spark = new_accounts.sparkSession
    if _versions(spark, root):
        current = read_version(spark, root)
        combined = current.unionByName(new_accounts, allowMissingColumns=True)
    else:
        combined = new_accounts
    return write_version(combined, root)


def append_audit_log(rows: DataFrame, path: str) -> None:
    """Append audit rows, partitioned by the date of their transaction time."""
    rows.withColumn("date", F.to_date("transaction_time")).write.mode("append").partitionBy("date").parquet(path)
