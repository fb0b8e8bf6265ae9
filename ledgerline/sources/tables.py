"""Readers for the landed topics and the customer, account and audit tables.

Each topic is landed as Parquet with the envelope columns (``key``,
``source_partition``, ``seq``, ``record_ts``).  Readers only name the file;
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def topic_path(data_dir: str, name: str) -> str:
    """Path of a table for a streaming read.  Streams take folders or patterns, and this pattern fits one file as well."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))
