"""Watching a landing tree as a stream and copying each new file exactly once.

A run over what has arrived lists the tree once, on executors, and appends the new names to
a folder of arrivals, which is then read as a stream. A continuous run watches the tree by
Spark's ``binaryFile`` source, which skips empty files and names starting with ``_`` or ``.``
and starts a listing job for every large folder. Both remember in the checkpoint what they have
read, so a restart picks up only new files, and a file that changes later is not copied again.
A sweep after a run copies whatever the manifest does not hold yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeops.sources.files import MANIFEST_SCHEMA, copy_tree, list_tree, relative_name
from lakeops.streaming.sources import parquet_stream, run_to_end

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def finished_folders(spark: SparkSession, manifest_root: str) -> list[str]:
    """The manifest's folders whose write came to its end; a crash leaves others behind."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{manifest_root}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(mark.getPath().getParent().toString()) for mark in fs.globStatus(pattern) or []]


def read_manifest(spark: SparkSession, manifest_root: str) -> DataFrame:
    """Every manifest row written so far (all runs and micro-batches)."""
    folders = finished_folders(spark, manifest_root)
    if not folders:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*folders)


def sweep_missed_files(spark: SparkSession, src_root: str, dst_root: str,
                       manifest_root: str) -> int:
    """Copy files of the tree that the manifest does not name yet; append their rows."""
    known = read_manifest(spark, manifest_root).select("name")
    missed = list_tree(spark, src_root).select("name").join(known, "name", "left_anti")
    rows = copy_tree(spark, src_root, dst_root, "replace", missed)
    target = f"{manifest_root}/sweep-{uuid.uuid4().hex}"
    rows.write.parquet(target)
    return spark.read.parquet(target).count()


def arrivals(spark: SparkSession, src_root: str, folder: str) -> DataFrame:
    """The tree's file names as a stream, from ``folder``, to which new ones are added first."""
    listed = list_tree(spark, src_root).select("name")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        listed = listed.join(spark.read.schema("name string").parquet(folder), "name", "left_anti")
    listed.write.mode("append").parquet(folder)
    return parquet_stream(spark, folder)


def watched(spark: SparkSession, src_root: str) -> DataFrame:
    """The tree's file names as a stream that goes on for as long as files arrive."""
    # only paths travel through the stream (the file source skips reading bytes it is not
    # asked for)
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d")
            .load(src_root).select(relative_name("path", src_root).alias("name")))


def stream_new_files(spark: SparkSession, src_root: str, dst_root: str, manifest_root: str,
                     checkpoint: str, available_now: bool = True) -> DataFrame:
    """Copy each file that appears under ``src_root`` once, recording (name, length, md5,
    status) in a manifest folder; then sweep up files the stream source skips.

    Each micro-batch copies its new files (streamed in chunks, not held as rows) and then
    writes their manifest rows to a folder ``<manifest_root>/batch-<id>-<attempt>``. After a
    crash the micro-batch is replayed: it does nothing if that folder was finished, and
    copies its files anew if not. Returns the whole manifest.
    """
    stream = (arrivals(spark, src_root, f"{checkpoint}/arrivals") if available_now
              else watched(spark, src_root))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        done = (folder.rpartition("/")[2] for folder in finished_folders(spark, manifest_root))
        if any(name.startswith(f"batch-{epoch_id}-") for name in done):
            return
        known = read_manifest(spark, manifest_root).select("name")
        todo = batch.join(known, "name", "left_anti")
        copy_tree(spark, src_root, dst_root, "replace", todo).write.parquet(
            f"{manifest_root}/batch-{epoch_id}-{uuid.uuid4().hex}")

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
        sweep_missed_files(spark, src_root, dst_root, manifest_root)
    return read_manifest(spark, manifest_root)
