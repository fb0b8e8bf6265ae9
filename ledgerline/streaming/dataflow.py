"""The whole analytics dataflow as streaming queries over one staged read.

One query reads the transactions topic, drops landed copies and stages each
micro-batch (valid records to ``staging``, the rest to ``quarantine``).  Every
analytics output is its own checkpointed query over the staging folder, so each
output is exactly-once on its own and they converge; a stop and restart resumes
every query from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.quality import invalid_reason
from ledgerline.streaming import jobs
from ledgerline.streaming.io import write_batch

OUTPUTS = (
    "large-transactions", "risk-evaluated-transactions", "suspicious-transactions", "transaction-stats",
    "customer-balances", "transaction-timeline",
)


def start_staging(spark: SparkSession, events_dir: str, staging_dir: str, quarantine_dir: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    src = jobs.staged_events(spark, events_dir, max_files_per_trigger).withColumn("reason", invalid_reason())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(F.col("reason").isNull()).drop("reason"), staging_dir, batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        batch.unpersist()

    return jobs._start(src, checkpoint, trigger, sink=sink, outputs=[staging_dir, quarantine_dir])


def start_dataflow(spark: SparkSession, events_dir: str, rules_dir: str, root: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery]:
    """Start staging and every analytics output under ``root`` (outputs and checkpoints).

    With ``trigger={"availableNow": True}`` the staging query is run to the end
    first and the outputs then process everything staged.
    """
    def p(*parts: str) -> str:
        return os.path.join(root, *parts)

    queries = {"staging": start_staging(spark, events_dir, p("staging"), p("quarantine"), p("checkpoints", "staging"),
                                        trigger, max_files_per_trigger)}
    if trigger and trigger.get("availableNow"):
        queries["staging"].awaitTermination()
    staged = os.path.join(p("staging"), "batch=*")
    queries["large-transactions"] = jobs.start_large_transactions(
        spark, staged, p("large-transactions"), p("quarantine-large"), p("checkpoints", "large"), trigger)
    queries["risk-evaluated-transactions"] = jobs.start_risk_evaluation(
        spark, staged, rules_dir, p("risk-evaluated-transactions"), p("checkpoints", "risk"), trigger)
    queries["suspicious-transactions"] = jobs.start_velocity_alerts(
        spark, staged, p("suspicious-transactions"), p("checkpoints", "velocity"), trigger)
    queries["transaction-stats"] = jobs.start_hourly_stats(
        spark, staged, p("transaction-stats"), p("checkpoints", "hourly"), trigger)
    queries["customer-balances"] = jobs.start_balance_state(
        spark, staged, p("customer-balances"), p("checkpoints", "balances"), trigger)
    queries["transaction-timeline"] = jobs.start_customer_timeline(
        spark, staged, p("transaction-timeline"), p("checkpoints", "timeline"), trigger)
    return queries
