"""Landing-folder files: checksums, duplicates, folder sizes, manifest checks and the
selection of files ready to copy.

The inputs are DataFrames of files with ``path``, ``modification_time``, ``length`` (as a
listing reports it) and ``content`` (the bytes read), like a ``binaryFile`` scan, and a
copy manifest with ``name, length, md5, status, copied_at``. Checksums are the built-in
``md5`` and ``octet_length`` expressions, evaluated on executors next to the bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SETTLE_MINUTES = 5


def content_md5(content: Column | str = "content") -> Column:
    """MD5 of the bytes as 32 lower-case hex digits."""
    c = F.col(content) if isinstance(content, str) else content
    return F.md5(c)


def file_checksums(files: DataFrame) -> DataFrame:
    """Per file: listed length, content length, MD5 and whether the lengths agree."""
    size = F.octet_length("content").cast("bigint")
    return files.select("path", F.col("length").alias("listed_length"),
                        size.alias("content_length"), content_md5().alias("md5"),
                        (size == F.col("length")).alias("length_matches"))


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Groups of at least two paths with byte-identical content, paths sorted."""
    keyed = files.select(content_md5().alias("md5"),
                         F.octet_length("content").cast("bigint").alias("content_length"),
                         "path")
    return (keyed.groupBy("md5", "content_length")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("files") >= 2))


def folder_size_rollup(files: DataFrame) -> DataFrame:
    """Files and listed bytes of every folder, each including everything beneath it.

    Each file contributes one row per enclosing folder; the aggregation is partial per
    task, so the top folders, which every file reaches, are combined map-side.
    """
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                          lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    rows = (files.where(F.size(F.split("path", "/")) > 1)
            .select(F.explode(folders).alias("folder"), "length"))
    return (rows.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
            .select("folder", F.size(F.split("folder", "/")).cast("int").alias("depth"),
                    "files", "bytes"))


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """Per name the manifest row with the greatest copied_at, then the smallest status."""
    order = F.struct((-F.unix_micros("copied_at")).alias("t"), F.col("status").alias("s"))
    return (manifest.groupBy("name")
            .agg(F.min_by(F.struct("length", "md5", "status", "copied_at"), order).alias("_m"))
            .select("name", "_m.*"))


def manifest_verification(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """A verdict per landing path and per manifest name without a landing file:
    orphan, missing, failed, skipped, stale or ok."""
    current = files.select(F.col("path").alias("name"), content_md5().alias("current_md5"),
                           F.octet_length("content").cast("bigint").alias("current_length"),
                           F.lit(True).alias("_landed"))
    latest = latest_manifest(manifest).withColumn("_listed", F.lit(True))
    both = current.join(latest, "name", "full")
    verdict = (F.when(F.col("_landed").isNull(), "orphan")
               .when(F.col("_listed").isNull(), "missing")
               .when(F.col("status").isin("failed", "skipped"), F.col("status"))
               .when((F.col("status") == "copied")
                     & (~F.col("md5").eqNullSafe(F.col("current_md5"))
                        | ~F.col("length").eqNullSafe(F.col("current_length"))), "stale")
               .otherwise("ok"))
    return both.select("name", verdict.alias("verdict"), F.col("md5").alias("manifest_md5"),
                       "current_md5")


def recopy_list(verdicts: DataFrame) -> DataFrame:
    """Names that need copying again: missing, failed or stale."""
    return verdicts.where(F.col("verdict").isin("missing", "failed", "stale")).select("name")


def settled_files(files: DataFrame, manifest: DataFrame, as_of: dt.datetime,
                  settle_minutes: int = SETTLE_MINUTES) -> DataFrame:
    """Files whose writer has finished and which the manifest does not hold as they are:
    ``(name, length, md5, status='copied', content)`` to copy and record.

    Settled: modified before ``as_of`` minus the settle time, and the bytes read equal
    the listed length. Held: the name's latest manifest row says 'copied' with this
    content's length and MD5.
    """
    cutoff = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) \
        - settle_minutes * 60_000_000
    size = F.octet_length("content").cast("bigint")
    ready = files.where((F.unix_micros("modification_time") < F.lit(cutoff))
                        & (size == F.col("length")))
    cand = ready.select(F.col("path").alias("name"), size.alias("length"),
                        content_md5().alias("md5"), "content")
    held = (latest_manifest(manifest)
            .where(F.col("status") == "copied")
            .select("name", "length", "md5"))
    return (cand.join(held, ["name", "length", "md5"], "left_anti")
            .select("name", "length", "md5", F.lit("copied").alias("status"), "content"))
