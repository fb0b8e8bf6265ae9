"""The command-line runner lists the jobs and writes a job's result."""

import contextlib
import io
import os
import tempfile

from ledgerline.__main__ import job_names, main
from ledgerline.plans import jobs

from .conftest import data_dir


def test_lists_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["--list"])
    listed = buf.getvalue().split()
    assert listed == job_names()
    assert "risk_evaluation" in listed and "account_postings" in listed


def test_runs_a_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "large")
    main(["large_transactions", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.large_transactions(spark, data_dir("sf0.001")).count()
