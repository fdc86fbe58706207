"""Activity under the names of users who left the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakeops.functions.timefn import utc_wall_clock
from lakeops.operators import directory
from lakeops.sources import pages as P


def _name(column: str) -> Column:
    return F.lower(F.trim(column))


def departed_users(raw: DataFrame) -> DataFrame:
    """Users that an earlier crawl of their tenant lists and its latest doesn't, with the
    time from which they are known to be gone."""
    latest = directory.latest_crawls(raw).join(
        directory.crawls(raw).select("tenant_id", "crawl_id", F.col("crawl_time").alias("gone_at")),
        ["tenant_id", "crawl_id"]).withColumnRenamed("crawl_id", "latest_crawl")
    listed = (directory.users(directory.usable_pages(raw, ("id", "userPrincipalName")))
              .select("tenant_id", "crawl_id", P.field("id").alias("user_id"),
                      P.field("userPrincipalName").alias("user_principal_name"),
                      F.struct("fetched_at", "page_id", "pos").alias("seen"))
              .where("user_id is not null").join(latest, "tenant_id"))
    return (listed.groupBy("tenant_id", "user_id", "gone_at")
            .agg(F.max_by("user_principal_name", "seen").alias("user_principal_name"),
                 F.max(F.col("crawl_id") == F.col("latest_crawl")).alias("listed"))
            .where("not listed").drop("listed"))


def departed_user_activity(raw: DataFrame, history: DataFrame, audit: DataFrame) -> DataFrame:
    """Requests and table commits since each departed user left, and the last of any time.

    Names are compared trimmed and without case. Users without activity have zeros.
    """
    gone = departed_users(raw)
    actions = (history.select(_name("login_name").alias("name"), F.col("start_time").alias("at"),
                              "request_id", F.lit(None).alias("commit"))
               .unionByName(audit.select(
                   _name("user_name").alias("name"),
                   utc_wall_clock("committed_at").alias("at"),
                   F.lit(None).alias("request_id"),
                   F.struct("table_path", "version").alias("commit"))))
    since = F.col("at") >= F.col("gone_at")
    done = (gone.withColumn("name", _name("user_principal_name")).join(actions, "name")
            .groupBy("tenant_id", "user_id")
            .agg(F.count_distinct(F.when(since, F.col("request_id"))).alias("requests"),
                 F.count_distinct(F.when(since, F.col("commit"))).alias("commits"),
                 F.max("at").alias("last_active")))
    return gone.join(done, ["tenant_id", "user_id"], "left").select(
        "tenant_id", "user_id", "user_principal_name", "gone_at",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("commits", F.lit(0)).alias("commits"), "last_active")
