"""Structured Streaming forms of the jobs.

Topics are landed as folders of Parquet files and read with the file source
from the earliest file on first start.  Every query has its own checkpoint, so
a restart resumes where it stopped.  Sinks written from ``foreachBatch`` write
each micro-batch to a folder named by its batch id with overwrite, so a retried
batch replaces its own output and each output is exactly-once on its own.
"""
