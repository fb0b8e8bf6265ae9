"""Run one batch job and write its result.

    python -m ledgerline <job> <data_dir> <output_path> [--format parquet|json|csv] [--mode overwrite|append]

``<job>`` is a function name in ``ledgerline.plans.jobs`` (for example
``risk_evaluation`` or ``account_postings``); ``python -m ledgerline --list``
prints them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.plans import jobs
from ledgerline.session import apply_job_settings


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledgerline batch job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not (args.data_dir and args.output):
        parser.error("data_dir and output are required")
    spark = apply_job_settings(SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate())
    getattr(jobs, args.job)(spark, args.data_dir).write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
