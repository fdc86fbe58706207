"""Table upkeep: commit histories, compaction plans, compaction, versions and restore.

Reports read two tables a lake keeps about itself: ``table_audit`` (one row per commit
of a table) and ``table_files`` (data files now present). Compaction and restore work
on Parquet folders through the Hadoop FileSystem API, so they run against any storage
Spark can reach.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeops.functions.timefn import utc_date
from lakeops.operators.merge import SnapshotTable
from lakeops.session import materialize
from lakeops.sources.files import list_tree, move_files

DEFAULT_TARGET_FILE_BYTES = 1 << 30


def _distinct_commits(audit: DataFrame) -> DataFrame:
    # rows equal in (table_path, version) are exact copies
    return audit.dropDuplicates(["table_path", "version"])


def table_history(audit: DataFrame, files: DataFrame) -> DataFrame:
    """One row per commit, newest first per table, with the files it still has live."""
    live = files.groupBy("table_path", "version").agg(F.count(F.lit(1)).alias("live_files"))
    return (_distinct_commits(audit)
            .join(live, ["table_path", "version"], "left")
            .withColumn("live_files", F.coalesce("live_files", F.lit(0)).cast("bigint"))
            .orderBy(F.col("table_path").asc(), F.col("version").desc()))


def current_table_versions(audit: DataFrame) -> DataFrame:
    """Current version per table, its commit time and operation, and version gaps."""
    commits = _distinct_commits(audit)
    last = F.max_by(F.struct("committed_at", "operation"), F.col("version"))
    return (commits.groupBy("table_path")
            .agg(F.max("version").alias("current_version"), last.alias("_l"),
                 F.count(F.lit(1)).alias("commits"),
                 F.count(F.when(F.col("operation") == "RESTORE", 1)).alias("restores"))
            .select("table_path", "current_version",
                    F.col("_l.committed_at").alias("committed_at"),
                    F.col("_l.operation").alias("last_operation"), "commits",
                    (F.col("current_version") + 1 - F.col("commits")).alias("missing_versions"),
                    "restores"))


def table_growth(audit: DataFrame) -> DataFrame:
    """Daily commits, rows written and net files per table, with running totals."""
    daily = (_distinct_commits(audit)
             .groupBy("table_path", utc_date("committed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("commits"),
                  F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
                  F.sum(F.col("files_added") - F.col("files_removed")).cast("bigint")
                  .alias("net_files")))
    w = (Window.partitionBy("table_path").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily
            .withColumn("cumulative_rows", F.sum("rows_written").over(w).cast("bigint"))
            .withColumn("cumulative_net_files", F.sum("net_files").over(w).cast("bigint")))


def compaction_plan(files: DataFrame, audit: DataFrame,
                    target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Per table folder: files, bytes, small files and the files compaction would leave.

    Small files (below ``target_bytes``) of a partition are rewritten when the partition
    has at least two of them, into ceil(small bytes / target) files.
    """
    tables = audit.select("table_path").distinct().withColumn("is_table", F.lit(True))
    small = F.col("size_bytes") < F.lit(target_bytes)
    parts = (files.groupBy("table_path", "partition_values")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"),
                  F.count(F.when(small, 1)).alias("ns"),
                  F.sum(F.when(small, F.col("size_bytes"))).alias("bs")))
    rewritten = F.when(F.col("ns") >= 2, F.col("ns")).otherwise(F.lit(0))
    become = F.when(F.col("ns") >= 2, F.ceil(F.col("bs") / F.lit(target_bytes))).otherwise(F.lit(0))
    per_table = (parts.groupBy("table_path")
                 .agg(F.sum("n").alias("files_before"), F.sum("b").alias("bytes"),
                      F.sum("ns").alias("small_files"),
                      (F.sum("n") - F.sum(rewritten) + F.sum(become)).alias("files_after")))
    out = per_table.join(tables, "table_path", "left").withColumn(
        "is_table", F.coalesce("is_table", F.lit(False)))
    def plan(c: str):
        return F.when(F.col("is_table"), F.col(c).cast("bigint"))

    return out.select("table_path", "is_table",
                      F.when(F.col("is_table"), "ok").otherwise("not_a_table").alias("status"),
                      plan("files_before").alias("files_before"), plan("bytes").alias("bytes"),
                      plan("small_files").alias("small_files"),
                      plan("files_after").alias("files_after"))


def vacuum_candidates(files: DataFrame, actions: DataFrame, audit: DataFrame,
                      as_of: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """Data files that no version current within ``retention`` before ``as_of`` (UTC) uses.

    The oldest version still needed is the last one committed before that period (all are
    needed when there is none). Files changed within it may belong to an unfinished write
    and are left out. Deleting the listed files leaves every needed version readable.
    """
    cutoff = F.lit((as_of - retention).replace(tzinfo=dt.timezone.utc))
    oldest = audit.groupBy("table_path").agg(
        F.max(F.when(F.col("committed_at") < cutoff, F.col("version"))).alias("oldest"))
    settled = (files.where(F.col("modification_time") < cutoff)
               .select("table_path", "file_path", "size_bytes").dropDuplicates(["file_path"])
               .join(oldest, "table_path"))
    added, until = F.col("action") == "add", F.col("version") <= F.col("oldest")
    uses = actions.join(oldest, "table_path").groupBy("table_path", "file_path").agg(
        F.max_by(F.when(until, added), F.when(until, F.col("version"))).alias("at_oldest"),
        F.max(added & ~F.coalesce(until, F.lit(False))).alias("later"),
        F.max(F.when(F.col("action") == "remove", F.col("version"))).alias("removed_version"))
    used = F.coalesce("at_oldest", F.lit(False)) | F.coalesce("later", F.lit(False))
    return (settled.join(uses, ["table_path", "file_path"], "left").where(~used)
            .select("table_path", "file_path", "size_bytes", "removed_version"))


def restorable_versions(audit: DataFrame, actions: DataFrame, files: DataFrame) -> DataFrame:
    """Every audited version of each table, and whether all its data files are still there.

    A commit changes the number and size of the files in use by what it adds and removes, so
    the state of a version is a running total over its table's commits, whatever the number of
    files.
    """
    commits = Window.partitionBy("table_path", "file_path").orderBy("version")
    added = (F.col("action") == "add").cast("int")
    present = files.groupBy("file_path").agg(F.max("size_bytes").alias("size"))
    changes = (actions.select("table_path", "file_path", "version", added.alias("used")).distinct()
               .withColumn("change", F.col("used") - F.coalesce(F.lag("used").over(commits),
                                                                F.lit(0)))
               .where("change <> 0").join(present, "file_path", "left")
               .groupBy("table_path", "version")
               .agg(F.sum("change").alias("files"),
                    F.sum(F.when(F.col("size").isNull(), F.col("change"))).alias("missing"),
                    F.sum(F.col("change") * F.col("size")).alias("bytes")))
    so_far = (Window.partitionBy("table_path").orderBy("version")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast("bigint")

    return (changes.join(_distinct_commits(audit).select("table_path", "version", "committed_at"),
                         ["table_path", "version"], "full")
            .select("table_path", "version", "committed_at", total("files").alias("files"),
                    total("missing").alias("missing_files"), total("bytes").alias("bytes"))
            .where("committed_at is not null")
            .withColumn("restorable", F.col("missing_files") == 0))


# ------------------------------------------------------------------------------------
# Folder operations (Hadoop FileSystem through the session's JVM)
# ------------------------------------------------------------------------------------

class DataFiles(NamedTuple):
    """What a table folder holds: file count, bytes, latest change, one relative path."""

    count: int
    size: int
    newest: int
    sample: str | None


class _Fs:
    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(self, path: str) -> list:
        return list(self.fs.listStatus(self.Path(path)))

    def data_files(self, path: str) -> DataFiles:
        """Sums over the visible data files below ``path`` (names starting with _ or . are
        skipped)."""
        count, size, newest, sample = 0, 0, 0, None
        root = self.qualified(path)
        it = self.fs.listFiles(self.Path(root), True)
        while it.hasNext():
            status = it.next()
            inner = _relative(str(status.getPath().toString()), root)
            if not any(part.startswith(("_", ".")) for part in inner.split("/")):
                count, size = count + 1, size + status.getLen()
                newest, sample = max(newest, status.getModificationTime()), inner
        return DataFiles(count, size, newest, sample)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.Path(path))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.Path(path))

    def qualified(self, path: str) -> str:
        return str(self.fs.makeQualified(self.Path(path)).toString()).rstrip("/")

    def uri(self, path: str) -> str:
        """The path with spaces and the like encoded, for readers outside Spark."""
        return str(self.Path(path).toUri().toString())

    def move(self, src: str, dst: str) -> None:
        parent = dst.rsplit("/", 1)[0]
        self.fs.mkdirs(self.Path(parent))
        if not self.fs.rename(self.Path(src), self.Path(dst)):
            raise OSError(f"could not move {src} to {dst}")


def _relative(path: str, root: str) -> str:
    return path[len(root):].lstrip("/")


def _partition_columns(file: str) -> list[str]:
    """Names of the ``column=value`` folders above a data file."""
    return [seg.split("=", 1)[0] for seg in file.split("/")[:-1] if "=" in seg]


def _read_whole(spark: SparkSession, root: str, part_cols: list[str]) -> DataFrame:
    """All rows with the columns of all files; partition values stay the text they are in
    the folder names, so ``code=007`` keeps its zeros."""
    merged = spark.read.option("mergeSchema", "true").parquet(root).schema
    return spark.read.schema(T.StructType([
        T.StructField(f.name, T.StringType()) if f.name in part_cols else f
        for f in merged])).parquet(root)


def _write_spread(df: DataFrame, folder: str, tasks: int, part_cols: list[str]) -> None:
    """Write a new Parquet folder by ``tasks`` equal tasks, split by the partition columns."""
    if part_cols:
        spread = df.withColumn("_spread", F.rand(7)).repartitionByRange(
            tasks, *part_cols, "_spread").drop("_spread")
        spread.write.partitionBy(*part_cols).mode("errorifexists").parquet(folder)
    else:
        df.repartition(tasks).write.mode("errorifexists").parquet(folder)


def compact_table(spark: SparkSession, path: str,
                  target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> tuple[int, int]:
    """Rewrite a Parquet table folder into about ceil(bytes / target) files, at least one
    for each partition folder. Returns (files before, files after).

    Rows are dealt in equal ranges of the partition columns, so a large partition is written
    by several tasks and small ones share a task. The new files are written completely to a
    hidden staging folder next to the table while the old ones are still being read. Then
    two folder renames swap them: the old folder becomes a hidden
    ``_replaced-<table>-<stamp>`` sibling and the staging folder takes the table's place.
    Nothing is deleted; the replaced files stay until someone removes them. A table that
    changed meanwhile is left alone and reported as an error. A folder holding a transaction
    log (``_delta_log``) is refused, since reading it as plain Parquet would bring back
    removed rows.
    """
    fs = _Fs(spark, path)
    root = fs.qualified(path)
    if fs.exists(f"{root}/_delta_log"):
        raise ValueError(f"{path} is a transaction-log table; compact it with its own engine")
    before = fs.data_files(root)
    if before.sample is None:
        raise ValueError(f"{path} holds no data files")
    part_cols = _partition_columns(before.sample)
    df = _read_whole(spark, root, part_cols)
    n_out = max(1, min(before.count, math.ceil(before.size / target_bytes)))
    parent, _, name = root.rpartition("/")
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    staging = f"{parent}/_compacting-{name}-{stamp}"
    if not part_cols and df.rdd.getNumPartitions() >= n_out:
        # each task reads its share of the files, which is smaller than the rows in a shuffle
        df.coalesce(n_out).write.mode("errorifexists").parquet(staging)
    else:
        _write_spread(df, staging, n_out, part_cols)
    if fs.data_files(root) != before:
        raise RuntimeError(f"{path} changed while it was compacted; nothing was replaced")
    fs.move(root, f"{parent}/_replaced-{name}-{stamp}")
    fs.move(staging, root)
    return before.count, fs.data_files(root).count


def _below(path: Column, root: str) -> Column:
    """A file's path relative to ``root``, whichever way its URI writes the slashes."""
    def bare(uri: Column) -> Column:
        return F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+", "")
    return F.substring(bare(path), F.length(bare(F.lit(root))) + 2, F.lit(1 << 30))


def compact_small_files(spark: SparkSession, path: str,
                        target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> dict[str, int]:
    """Merge a Parquet table's small files into files of about ``target_bytes`` and leave the
    others alone.

    Small means less than half the target; a partition folder with only one small file keeps
    it. Returns the numbers of files ``replaced``, ``written`` and ``kept``. The new files are
    written to a hidden folder beside the table first. Then the small ones are moved to a
    hidden ``_replaced-<table>-<stamp>`` folder and the new ones take their place, so files
    that were added meanwhile stay. A reader that starts during these moves can miss rows;
    after an interruption every row is still in one of the three folders. Nothing is deleted.
    """
    fs = _Fs(spark, path)
    root = fs.qualified(path)
    if fs.exists(f"{root}/_delta_log"):
        raise ValueError(f"{path} is a transaction-log table; compact it with its own engine")
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
              .select(_below(F.col("path"), root).alias("name"), "length",
                      F.col("_metadata.file_path").alias("_file")))
    small = F.col("length") < target_bytes / 2
    folder = Window.partitionBy(F.regexp_extract("name", "^(.*/)?", 0))
    files = materialize(listed.withColumn(
        "replaced", small & (F.count_if(small).over(folder) > 1)))
    chosen = files.where("replaced")
    total, replaced, size, sample = files.agg(
        F.count("*"), F.count_if("replaced"), F.sum(F.when(F.col("replaced"), F.col("length"))),
        F.min("name")).first()
    if not replaced:
        return {"replaced": 0, "written": 0, "kept": total}
    # The size filter keeps Spark from opening large files at all.
    part_cols = _partition_columns(sample)
    table = _read_whole(spark, root, part_cols)
    candidates = table.where(F.col("_metadata.file_size") < math.ceil(target_bytes / 2))
    rows = (candidates.withColumn("_file", F.col("_metadata.file_path"))
            .join(F.broadcast(chosen.select("_file")), "_file", "left_semi")
            .select(*table.columns))
    parent, _, name = root.rpartition("/")
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    staging = f"{parent}/_compacting-{name}-{stamp}"
    n_out = max(1, math.ceil(size / target_bytes))
    if not part_cols and (n_out == 1 or candidates.rdd.getNumPartitions() >= 4 * n_out):
        # each task reads its share of the files, which is smaller than the rows in a shuffle;
        # with four parts or more for each, the new files are about equal
        rows.coalesce(n_out).write.mode("errorifexists").parquet(staging)
    else:
        _write_spread(rows, staging, n_out, part_cols)
    table_uri, new, old = map(fs.uri, (root, staging, f"{parent}/_replaced-{name}-{stamp}"))
    written = materialize(list_tree(spark, new).where("name rlike '[.]parquet$'")
                          .where("name not rlike '(^|/)[._]'"))
    move_files(table_uri, old, chosen)
    return {"replaced": replaced, "written": move_files(new, table_uri, written),
            "kept": total - replaced}


def list_children(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(name, path) of the immediate children of ``root``, each once, in listing order."""
    fs = _Fs(spark, root)
    seen: dict[str, str] = {}
    for st in fs.children(root):
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        seen.setdefault(name, str(st.getPath().toString()))
    return list(seen.items())


COMPACTION_SCHEMA = ("table string, status string, files_before bigint, files_after bigint, "
                     "error string")


def compact_all_tables(spark: SparkSession, root: str,
                       target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Compact every table folder under ``root``, one table at a time; a failure becomes
    an error row and the remaining tables still run."""
    rows = []
    for name, path in list_children(spark, root):
        try:
            before, after = compact_table(spark, path, target_bytes)
            rows.append((name, "ok", before, after, None))
        except Exception as exc:  # each table's failure is reported, not raised
            before = None
            try:
                before = _Fs(spark, path).data_files(path).count
            except Exception:
                before = None
            message = (str(exc).strip().splitlines() or [type(exc).__name__])[0]
            rows.append((name, "error", before, None, message or type(exc).__name__))
    return spark.createDataFrame(rows, COMPACTION_SCHEMA)


# ------------------------------------------------------------------------------------
# Versioned tables
# ------------------------------------------------------------------------------------

class VersionedTable(SnapshotTable):
    """A table whose every commit is a full snapshot, with its history in the commit
    markers: operation, source version (restores) and commit time."""

    def commit(self, df: DataFrame, operation: str, source_version: int | None = None) -> int:
        """Write ``df`` as the next version, recording the operation."""
        info = json.dumps({"operation": operation, "source_version": source_version,
                           "committed_at_ms": int(time.time() * 1000),
                           "nonce": uuid.uuid4().hex})
        return self.commit_snapshot(df, info)

    def history(self) -> DataFrame:
        """``(version, operation, source_version, committed_at)``, newest first."""
        rows = []
        for n, tag in sorted(self._commits().items(), reverse=True):
            info = json.loads(tag)
            rows.append((n, info["operation"], info["source_version"],
                         info["committed_at_ms"]))
        df = self.spark.createDataFrame(
            rows, "version bigint, operation string, source_version bigint, ms bigint")
        return df.select("version", "operation", "source_version",
                         F.timestamp_millis("ms").alias("committed_at"))

    def read_version(self, n: int) -> DataFrame:
        if n not in self._commits():
            raise ValueError(f"version {n} does not exist")
        return self.spark.read.parquet(f"{self.root}/v={n}")

    def restore(self, n: int) -> int:
        """Make version ``n`` current again as a new RESTORE version; an unknown version
        is rejected before anything is written."""
        snapshot = self.read_version(n)
        return self.commit(snapshot, "RESTORE", n)

    def restore_preview(self, n: int, key: str) -> DataFrame:
        """What restoring version ``n`` would do to each row, by its unique ``key``: 'added',
        'removed' or 'changed' with the names of the differing columns. Writes nothing."""
        older, current = self.read_version(n), self.read()
        both = (older.select(key, F.struct(*older.columns).alias("old"))
                .join(current.select(key, F.struct(*current.columns).alias("new")), key, "full"))
        names = older.columns + [c for c in current.columns if c not in older.columns]

        def value(side: str, columns: list[str], name: str):
            return F.col(side)[name] if name in columns else F.lit(None)

        differing = F.array_compact(F.array(*(
            F.when(~value("old", older.columns, c).eqNullSafe(value("new", current.columns, c)),
                   F.lit(c)) for c in names)))
        change = (F.when(F.col("new").isNull(), "added").when(F.col("old").isNull(), "removed")
                  .when(F.size("changed_columns") > 0, "changed"))
        return (both.withColumn("changed_columns", differing).withColumn("change", change)
                .where("change is not null")
                .select(key, "change", F.when(F.col("change") == "changed",
                                              F.col("changed_columns")).alias("changed_columns")))
