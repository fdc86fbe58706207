"""Table upkeep and shared-table jobs over a folder of tables: each takes
(spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeops.operators import shares, upkeep
from lakeops.sources.tables import read_table


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small files per table and the files compaction to 1 GiB would leave."""
    return upkeep.compaction_plan(read_table(spark, data_dir, "table_files"),
                                  read_table(spark, data_dir, "table_audit"))


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history of each table with its live files, newest first."""
    return upkeep.table_history(read_table(spark, data_dir, "table_audit"),
                                read_table(spark, data_dir, "table_files"))


def current_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version and version gaps of every table."""
    return upkeep.current_table_versions(read_table(spark, data_dir, "table_audit"))


def table_vacuum_candidates(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = dt.datetime(2026, 4, 1),
                            retention: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Data files that can be deleted without losing a version of the retention period."""
    return upkeep.vacuum_candidates(
        read_table(spark, data_dir, "table_files"),
        read_table(spark, data_dir, "table_file_actions"),
        read_table(spark, data_dir, "table_audit"), as_of, retention)


def restorable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which versions of each table have all their data files left."""
    return upkeep.restorable_versions(read_table(spark, data_dir, "table_audit"),
                                      read_table(spark, data_dir, "table_file_actions"),
                                      read_table(spark, data_dir, "table_files"))


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and files written per table, with running totals."""
    return upkeep.table_growth(read_table(spark, data_dir, "table_audit"))


def list_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table the shares offer."""
    return shares.list_shared_tables(read_table(spark, data_dir, "shared_catalog"))


def resolve_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared names that resolve to several locations when compared without case."""
    return shares.resolve_shared_names(read_table(spark, data_dir, "shared_catalog"))
