"""Workspace inventory jobs over a folder of tables: each takes (spark, data_dir) and
reads ``inventory_pages.parquet`` (validation also reads ``directory_pages.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeops.operators import inventory as ops, listings
from lakeops.operators.merge import SnapshotTable, upsert_files
from lakeops.session import job_folder, materialize
from lakeops.sources import pages as P
from lakeops.sources.sinks import write_single_csv
from lakeops.sources.tables import read_table, table_path


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_pages")


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource of every subscription and group, from all pages; also saved as one
    CSV file under the checkpoint folder."""
    raw = _pages(spark, data_dir)
    ops.check_complete(raw, ["resources"])
    resources = materialize(ops.resource_inventory(raw))
    write_single_csv(resources, f"{job_folder(spark, 'resource_inventory')}/resources.csv")
    return resources


def workflow_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline definitions per workspace."""
    raw = _pages(spark, data_dir)
    ops.check_complete(raw, ["pipelines"])
    return ops.workflow_inventory(raw)


def trigger_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triggers per workspace."""
    raw = _pages(spark, data_dir)
    ops.check_complete(raw, ["triggers"])
    return ops.trigger_inventory(raw)


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every listing with all its fields. A table and a CSV export per
    listing, with a column for each field, are saved under the checkpoint folder."""
    folder = job_folder(spark, "flatten_listings")
    listings.flatten_listings(_pages(spark, data_dir)).write.parquet(f"{folder}/records")
    listings.save_listing_tables(f"{folder}/records", folder, spark)
    return spark.read.parquet(f"{folder}/records")


def listing_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of all saved listings, with their common type and how often they are filled."""
    return listings.listing_field_types(read_table(spark, data_dir, "directory_pages"),
                                        _pages(spark, data_dir))


def run_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of the runs looked up one by one."""
    return ops.run_status_lookup(_pages(spark, data_dir))


def runs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run in its most recently updated state."""
    return ops.runs_latest(_pages(spark, data_dir))


def workflow_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run outcomes and durations per pipeline."""
    return ops.workflow_run_stats(_pages(spark, data_dir))


def run_duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p95 of successful run durations per workspace."""
    return ops.run_duration_percentiles_approx(_pages(spark, data_dir))


def workflow_call_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines reachable through Execute Pipeline activities."""
    return ops.workflow_call_closure(_pages(spark, data_dir))


def trigger_schedule_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily firings of started schedule triggers."""
    return ops.trigger_schedule_expansion(_pages(spark, data_dir))


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled firings that started no run."""
    return ops.missed_scheduled_runs(_pages(spark, data_dir))


def resources_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource counts by cost center, environment and type."""
    return ops.resources_by_cost_center(_pages(spark, data_dir))


def untagged_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources that cannot be charged back."""
    return ops.untagged_resources(_pages(spark, data_dir))


def stale_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines without a run in the last 30 days."""
    return ops.stale_workflows(_pages(spark, data_dir))


def workspace_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines, started triggers, runs and failure rate per workspace."""
    return ops.workspace_activity_summary(_pages(spark, data_dir))


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs grouped by masked error message."""
    return ops.failure_message_groups(_pages(spark, data_dir))


def workflow_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a pipeline kept failing, and when it worked again."""
    return ops.workflow_outages(_pages(spark, data_dir))


def validate_response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per saved directory and inventory page; pages that are not ok are saved to a
    quarantine table under the checkpoint folder."""
    return quarantine_response_pages(read_table(spark, data_dir, "directory_pages"),
                                     _pages(spark, data_dir),
                                     job_folder(spark, "page_quarantine"))


RUN_TABLE_COLUMNS = ["workspace", "runId", "pipelineName", "status", "runStart", "runEnd",
                     "durationInMs", "invokedBy_invokedByType", "lastUpdated"]


def run_rows(pages: DataFrame) -> DataFrame:
    """Run records of saved pages with the fetch time used to break ties."""
    return ops.run_records(pages).where("runId IS NOT NULL").select(
        *RUN_TABLE_COLUMNS, "fetched_at", "page_id", "pos")


def newest_run_pick(df: DataFrame) -> DataFrame:
    """Per runId the record with the greatest lastUpdated, ties to the later fetch."""
    return P.latest_per_key(df, ["runId"], ["lastUpdated", "fetched_at", "page_id", "pos"])


def upsert_run_pages(table: SnapshotTable, page_files: list[str]) -> DataFrame:
    """Merge saved run pages, file by file, into a runs table keyed by runId."""
    upsert_files(table, page_files, run_rows, newest_run_pick)
    merged = table.read(newest_run_pick)
    if merged is None:
        merged = run_rows(table.spark.read.parquet(*page_files)).limit(0)
    return merged.select(*RUN_TABLE_COLUMNS)


def runs_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every saved run page into a new runs table and return its content."""
    files = sorted(spark.read.parquet(table_path(data_dir, "inventory_pages")).inputFiles())
    table = SnapshotTable(spark, job_folder(spark, "runs_latest_upsert"))
    return upsert_run_pages(table, files)


def run_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out failure predictions for the latest fifth of runs."""
    from lakeops.operators.run_model import run_failure_classifier as classify

    return classify(_pages(spark, data_dir))


def quarantine_response_pages(directory_raw: DataFrame, inventory_raw: DataFrame,
                              quarantine_path: str) -> DataFrame:
    """Write every saved page whose verdict is not ok, with its verdict, to a new
    quarantine table (error bodies are kept, never dropped); return all verdicts."""
    from pyspark.sql import functions as F

    verdicts = ops.validate_response_pages(directory_raw, inventory_raw)
    bad = verdicts.where(F.col("verdict") != "ok")
    d = bad.where(F.col("source") == "directory").join(
        directory_raw.dropDuplicates(["page_id"]), "page_id")
    i = bad.where(F.col("source") == "inventory").join(inventory_raw, "page_id")
    cols = ["source", "page_id", "verdict", "url", "fetched_at", "status_code", "body"]
    d.select(*cols).unionByName(i.select(*cols)).write.mode("errorifexists").parquet(
        quarantine_path)
    return verdicts
