"""Bounded-lateness forms of the run streams.

When run records are known to arrive within a fixed delay, the stream state
can be bounded by an event-time watermark instead of a ledger: duplicates are
dropped within the watermark and tumbling or sliding windows are emitted once
the watermark passes their end (append mode), after which their state is
freed.  Rows later than the delay are dropped by Spark, so these forms trade
"however late" exactness for constant state; the ledger-based jobs in
``runlens.streaming.jobs`` keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.common import is_failed, is_status
from runlens.session import output_root


def hourly_trend_stream(runs: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Streaming run counts per start hour, emitted once the watermark on
    ``started_at`` passes the end of the hour."""
    unique = (
        runs.select("tenant_id", "id", "status", "started_at")
        .filter(F.col("started_at").isNotNull())
        .withWatermark("started_at", delay)
        .dropDuplicatesWithinWatermark(["tenant_id", "id"])
    )
    return unique.groupBy(F.window("started_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_status("status", "success")).alias("successful"),
        F.count_if(is_failed("status")).alias("failed"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "successful", "failed")


def failure_alert_stream(runs: DataFrame, delay: str = "2 hours", threshold: int = 10) -> DataFrame:
    """Per tenant, one-hour windows sliding every five minutes whose failed-run
    count exceeds ``threshold``, emitted once the watermark passes them."""
    failed = (
        runs.select("tenant_id", "id", "status", "started_at")
        .filter(F.col("started_at").isNotNull() & is_failed("status"))
        .withWatermark("started_at", delay)
        .dropDuplicatesWithinWatermark(["tenant_id", "id"])
    )
    counts = failed.groupBy("tenant_id", F.window("started_at", "1 hour", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    return counts.filter(F.col("failures") > threshold).select(
        "tenant_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures"
    )


def run_to_parquet(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run an append-mode stream over everything available into a checkpointed
    Parquet sink (exactly once across restarts) and return the sink."""
    root = f"{output_root(spark)}/streams/{name}"
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/sink")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/sink")
