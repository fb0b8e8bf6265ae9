"""ledgerline: bank-transaction analytics on Spark.

Every job is a ``DataFrame -> DataFrame`` function or a Structured Streaming
query built from the same functions.  The modules are:

``sources``    reading the landed topics and tables, decoding raw JSON, writing
               keyed JSON outputs, versioned tables and the audit log.
``functions``  column expressions: record validity, risk score, record stamps.
``operators``  the table operations: rule tables, windows and lateness, the
               ledger, audit events, reports, graph and sketch operators.
``plans``      one function per named job, taking ``(spark, data_dir)``.
``streaming``  the streaming forms of the jobs, checkpointed and restartable.
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so that executors run the
    Python parts of the jobs (Arrow folds, grouped merges, stateful streaming
    functions) without the package being installed on them."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
