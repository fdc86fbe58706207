"""Shared tables: the catalog of tables offered by data shares, and reading one by its
three-part name ``share.schema.table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ShareError(LookupError):
    """A shared-table name the catalog does not offer, or offers at several places."""


def list_shared_tables(catalog: DataFrame) -> DataFrame:
    """Distinct (share, schema, name), compared exactly, in name order."""
    return (catalog.select("share", "schema", "name").distinct()
            .orderBy("share", "schema", "name"))


def resolve_shared_names(catalog: DataFrame) -> DataFrame:
    """Per lower-cased ``share.schema.name``: its entries, locations and formats, and
    whether it resolves to more than one location."""
    entries = catalog.select("share", "schema", "name", "location", "format").distinct()
    ref = F.lower(F.concat_ws(".", "share", "schema", "name"))
    return (entries.groupBy(ref.alias("ref"))
            .agg(F.count_distinct("share", "schema", "name", "location").alias("entries"),
                 F.array_sort(F.collect_set("location")).alias("locations"),
                 F.array_sort(F.collect_set("format")).alias("formats"))
            .withColumn("ambiguous", F.size("locations") > 1))


def locate_shared_table(catalog: DataFrame, name: str) -> tuple[str, str]:
    """(format, location) of ``share.schema.table``; fails on an unknown or ambiguous name
    before any data is read."""
    parts = name.split(".")
    if len(parts) != 3 or not all(parts):
        raise ShareError(f"shared table names have three parts: {name!r}")
    share, schema, table = parts
    hits = (catalog.where((F.col("share") == share) & (F.col("schema") == schema)
                          & (F.col("name") == table))
            .select("format", "location").distinct().limit(2).collect())
    if not hits:
        raise ShareError(f"no shared table named {name}")
    if len(hits) > 1:
        raise ShareError(f"shared table {name} points at several locations")
    return hits[0]["format"], hits[0]["location"]


def scan_shared_table(spark: SparkSession, catalog: DataFrame, name: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Read a shared table by its three-part name, in the format the catalog gives."""
    fmt, location = locate_shared_table(catalog, name)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if options:
        reader = reader.options(**options)
    return reader.load(location)
