"""Streaming saved pipeline-run pages into a runs table keyed by run id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.timefn import instant_from_text
from lakeops.operators import inventory as inv
from lakeops.operators.merge import SnapshotTable
from lakeops.sources import pages as P
from lakeops.streaming.sources import parquet_stream, run_to_end

RUN_COLUMNS = ["workspace", "runId", "pipelineName", "status", "runStart", "runEnd",
               "durationInMs", "lastUpdated"]


def run_records_of(pages: DataFrame) -> DataFrame:
    """Run records of usable 'runs' / 'run' pages in one micro-batch (no per-url
    de-duplication: the merge keeps each run's newest record anyway)."""
    parsed = inv.parsed(pages.where(F.col("listing").isin("runs", "run"))).where(P.is_usable())
    inv_by = F.from_json(P.field("invokedBy"), inv.INVOKED_BY_TYPE)
    return inv.records(parsed).select(
        "workspace", "fetched_at", "page_id", "pos",
        P.field("runId").alias("runId"), P.field("pipelineName").alias("pipelineName"),
        P.field("status").alias("status"),
        instant_from_text(P.field("runStart")).alias("runStart"),
        instant_from_text(P.field("runEnd")).alias("runEnd"),
        P.field("durationInMs").try_cast("bigint").alias("durationInMs"),
        inv_by["invokedByType"].alias("invokedBy_invokedByType"),
        instant_from_text(P.field("lastUpdated")).alias("lastUpdated"),
    ).where(F.col("runId").isNotNull())


def newest_records(df: DataFrame) -> DataFrame:
    return P.latest_per_key(df, ["runId"], ["lastUpdated", "fetched_at", "page_id", "pos"])


def stream_runs_upsert(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       available_now: bool = True) -> DataFrame:
    """Upsert every run record arriving in saved pages into a runs table: a record
    replaces the stored one only when its lastUpdated is later (or equal and fetched
    later). Micro-batches replayed after a restart are skipped by batch id."""
    table = SnapshotTable(spark, table_root)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(run_records_of(batch), newest_records, f"epoch-{epoch_id}")

    writer = (parquet_stream(spark, source).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
    out = table.read(newest_records)
    if out is None:
        return spark.createDataFrame(
            [], "workspace string, runId string, pipelineName string, status string, "
                "runStart timestamp, runEnd timestamp, durationInMs bigint, lastUpdated timestamp")
    return out.select(*RUN_COLUMNS)
