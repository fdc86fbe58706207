"""Which tables logged SQL builds from which others, and which nobody reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from lakeops.functions import pricing, sqltext
from lakeops.session import materialize


def statements(history: DataFrame) -> DataFrame:
    """Completed requests, once each, with what their SQL names: ``written`` (the table or view
    that it creates or fills), ``dropped``, ``read`` (after FROM and JOIN) and ``is_view``.

    The names are taken before the rows are shuffled, so the SQL text isn't.
    """
    named = (history.where(F.col("status") == "Completed")
             .withColumn("statement", sqltext.without_literals("query_text"))
             .select("request_id", "start_time", "data_processed_mb",
                     sqltext.name_after("statement", sqltext.WRITTEN_NAME).alias("written"),
                     sqltext.name_after("statement", sqltext.DROPPED_NAME).alias("dropped"),
                     sqltext.name_after("statement", sqltext.VIEW_NAME).isNotNull()
                     .alias("is_view"),
                     sqltext.names_read("statement").alias("read")))
    return named.where("written is not null or dropped is not null or size(read) > 0") \
        .dropDuplicates(["request_id"])


def table_lineage(history: DataFrame) -> DataFrame:
    """One row per (target, source): how many requests built the one from the other, and when
    first and last."""
    return (statements(history).where("written is not null")
            .select(F.col("written").alias("target"), F.explode("read").alias("source"),
                    "start_time")
            .groupBy("target", "source")
            .agg(F.count("*").alias("requests"), F.min("start_time").alias("first_built"),
                 F.max("start_time").alias("last_built")))


def reads_through_views(reads: DataFrame, views: DataFrame) -> DataFrame:
    """``reads`` (name, at) and what they read through views, at any depth.

    ``views`` holds (name, at, read) for every CREATE VIEW; a view reads what its latest
    definition before the read names. Each round opens one level.
    """
    seen = newest = materialize(reads.distinct())
    names = views.select("name").distinct()
    while True:
        asked = newest.join(names, "name", "left_semi").select(
            "name", "at", F.lit(None).cast("array<string>").alias("read"), F.lit(0).alias("kind"))
        events = asked.unionByName(views.select("name", "at", "read", F.lit(1).alias("kind")))
        # a definition at the very time of a read comes after it
        before = (Window.partitionBy("name").orderBy("at", "kind")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        deeper = (events.withColumn("defined", F.last("read", ignorenulls=True).over(before))
                  .where("kind = 0").select(F.explode("defined").alias("name"), "at").distinct())
        newest = materialize(deeper.join(seen, ["name", "at"], "left_anti"))
        if newest.isEmpty():
            return seen
        seen = seen.unionByName(newest)


def unread_tables(history: DataFrame, since: dt.datetime) -> DataFrame:
    """Written tables and views that still exist and that nothing has read from ``since`` on,
    with the number and cost of the writes after the last read."""
    found = materialize(statements(history))
    reads = found.select(F.explode("read").alias("name"), F.col("start_time").alias("at"))
    views = found.where("is_view").select(F.col("written").alias("name"),
                                          F.col("start_time").alias("at"), "read")
    last_read = reads_through_views(reads, views).groupBy("name").agg(
        F.max("at").alias("last_read"))
    dropped = found.where("dropped is not null").groupBy(F.col("dropped").alias("name")).agg(
        F.max("start_time").alias("dropped_at"))
    writes = found.where("written is not null").select(
        F.col("written").alias("name"), "start_time", "data_processed_mb")
    unread = (writes.groupBy("name").agg(F.max("start_time").alias("written_at"))
              .join(last_read, "name", "left").join(dropped, "name", "left")
              .where(F.col("last_read").isNull() | (F.col("last_read") < F.lit(since)))
              .where("dropped_at is null or dropped_at <= written_at")
              .select("name", "last_read"))
    unserved = F.col("last_read").isNull() | (F.col("start_time") > F.col("last_read"))
    return (unread.join(writes, "name").groupBy(F.col("name").alias("table_name"), "last_read")
            .agg(F.count_if(unserved).alias("writes"),
                 pricing.total_cost(F.when(unserved, F.col("data_processed_mb")))
                 .alias("cost_usd")))
