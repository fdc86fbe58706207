"""Streaming the request log: de-duplicated ingestion and hourly cost totals.

Both jobs run as Structured Streaming queries with a checkpoint, so a stopped job
resumes where it left off; run them with ``availableNow`` to process what has arrived
and stop, or with a processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions import pricing
from lakeops.operators import requests as req
from lakeops.operators.merge import SnapshotTable, by_day
from lakeops.streaming.sources import parquet_stream, run_to_end


def request_log_stream_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              available_now: bool = True) -> DataFrame:
    """Add each new (request_id, status) snapshot of the log to the table at ``sink`` once.

    Each micro-batch is merged into the table, so rows count however late their file arrives. A
    replayed micro-batch is recognised by its id and skipped.
    Returns the table's rows.
    """
    table = SnapshotTable(spark, sink)

    def once(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["request_id", "status"])

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*req.REQUEST_COLUMNS)
        if not rows.isEmpty():
            table.merge(rows, once, f"epoch-{epoch_id}")

    stream = parquet_stream(spark, source)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
    out = table.read(once)
    if out is None:
        return spark.createDataFrame([], stream.select(*req.REQUEST_COLUMNS).schema)
    return out


def _hour_totals(final_rows: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", "start_time")
    return (final_rows.groupBy(hour.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 pricing.total_cost("data_processed_mb").alias("cost_usd"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "requests", "cost_usd"))


def stream_cost_per_hour(spark: SparkSession, source: str, state_root: str, totals_root: str,
                         checkpoint: str, available_now: bool = True) -> DataFrame:
    """Hourly request counts and cost over each request's final state, as a stream.

    Each micro-batch is merged into a table of final request states keyed by request_id
    (the preference order makes repeats, late rows and replays harmless). The totals of the
    days that were written are then recomputed from that table and merged into the totals
    table keyed by window_start: after every micro-batch of a continuous run, and else once,
    when all that has arrived is merged. The state table is partitioned by day and keeps only
    the SQL-free columns the totals need; the totals table has one row per hour. A replayed
    micro-batch is recognised by its batch id and skipped. Returns the totals.
    """
    states = SnapshotTable(spark, state_root, partition=by_day("start_time"))
    totals = SnapshotTable(spark, totals_root)
    keep = ["status", "start_time", "end_time", "total_elapsed_time_ms", "data_processed_mb"]

    def final(df: DataFrame) -> DataFrame:
        return req.final_requests(df, keep)

    def newest(df: DataFrame) -> DataFrame:
        return (df.groupBy("window_start")
                .agg(F.max_by(F.struct("window_end", "requests", "cost_usd", "_epoch"),
                              F.col("_epoch")).alias("_r"))
                .select("window_start", "_r.*"))

    def add_totals() -> None:
        # the totals' commits name the version of the states that they cover
        covered = max((int(tag.removeprefix("states-")) for tag in totals.committed_batches()
                       if tag.startswith("states-")), default=-1)
        current = states.read(final, states.parts_since(covered))
        if current is not None:
            version = states.version()
            totals.merge(_hour_totals(current).withColumn("_epoch", F.lit(version)), newest,
                         f"states-{version}")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("status") != F.lit(req.RUNNING)).select("request_id", *keep)
        if not rows.isEmpty():
            states.merge(rows, final, f"epoch-{epoch_id}")
        if not available_now:
            add_totals()

    writer = (parquet_stream(spark, source).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
        add_totals()
    out = totals.read(newest)
    if out is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, "
                "cost_usd decimal(38,7)")
    return out.drop("_epoch")
