"""Landing-folder jobs over a folder of tables: each takes (spark, data_dir) and reads
``landing_files.parquet`` (listing plus content) and ``copy_manifest.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import files as ops
from lakeops.operators.landed_rows import landed_lines
from lakeops.session import job_folder, materialize
from lakeops.sources.files import write_contents
from lakeops.sources.sinks import write_new_table
from lakeops.sources.tables import read_table

AS_OF = dt.datetime(2026, 4, 1)


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and MD5 of every landing file, and whether the listed length matches."""
    return ops.file_checksums(read_table(spark, data_dir, "landing_files"))


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files with byte-identical content."""
    return ops.duplicate_file_contents(read_table(spark, data_dir, "landing_files"))


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes of every landing folder, including subfolders."""
    return ops.folder_size_rollup(read_table(spark, data_dir, "landing_files"))


def manifest_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files against the copy manifest: missing, failed, skipped, stale, orphan.

    The names to copy again are saved as a table under the checkpoint folder."""
    verdicts = materialize(ops.manifest_verification(
        read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "copy_manifest")))
    write_recopy_list(verdicts, job_folder(spark, "recopy_list"))
    return verdicts


def write_recopy_list(verdicts: DataFrame, path: str) -> None:
    """Save the names that need copying again as a new table."""
    ops.recopy_list(verdicts).write.mode("errorifexists").parquet(path)


def ingest_settled_files(spark: SparkSession, files: DataFrame, manifest_root: str,
                         dst_root: str, as_of: dt.datetime = AS_OF,
                         settle_minutes: int = ops.SETTLE_MINUTES) -> DataFrame:
    """Copy the settled files the manifest does not hold as they are, then append their
    manifest rows to the Parquet table at ``manifest_root``. Returns the appended rows.

    A second run right after finds every file held and copies nothing.
    """
    manifest = spark.read.option("recursiveFileLookup", "true").parquet(manifest_root)
    chosen = ops.settled_files(files, manifest, as_of, settle_minutes)
    written = write_contents(chosen.select("name", "content"), dst_root, "replace").withColumn(
        "copied_at", F.current_timestamp())
    batch = f"{manifest_root}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    written.select(*manifest.columns).write.mode("errorifexists").parquet(batch)
    return spark.read.parquet(batch).select("name", "length", "md5", "status")


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all landed text files, saved as a table; unreadable lines go to a quarantine
    table beside it, with their path, line number and reason."""
    folder = job_folder(spark, "landed_rows")
    lines = materialize(landed_lines(read_table(spark, data_dir, "landing_files")))
    write_new_table(lines.where("reason is not null").select("path", "line_no", "line", "reason"),
                    f"{folder}/quarantine")
    write_new_table(lines.where("reason is null").drop("line", "reason"), f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")
