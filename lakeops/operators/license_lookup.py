"""Finding the names of licenses that the catalog lacks, by asking the API about holders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakeops.operators import directory
from lakeops.session import materialize
from lakeops.sources import pages as P
from lakeops.sources.fetch import Fetch, fetch_paged
from lakeops.sources.sinks import write_new_table


def unnamed_holdings(directory_raw: DataFrame, catalog_raw: DataFrame, key_col: str = "GUID",
                     name_col: str = "Nome do produto") -> DataFrame:
    """Distinct (tenant_id, user_id, sku_id) of each tenant's latest crawl whose license the
    catalog doesn't name.

    Ids compare exactly. A catalog row without a name leaves its license unnamed, even if
    another row names it.
    """
    held = (directory.latest_crawl_users(directory_raw, ("id", "assignedLicenses"))
            .select("tenant_id", P.field("id").alias("user_id"),
                    F.explode(directory.licenses_of()).alias("license"))
            .select("tenant_id", "user_id", F.col("license.skuId").alias("sku_id"))
            .where("user_id is not null and sku_id is not null").distinct())
    named = (directory.catalog_rows(catalog_raw, None, key_col, name_col)
             .groupBy(F.col("GUID").alias("sku_id"))
             .agg(F.every(F.col("name").isNotNull()).alias("named")).where("named"))
    return held.join(named, "sku_id", "left_anti").select("tenant_id", "user_id", "sku_id")


def representatives(holdings: DataFrame) -> DataFrame:
    """(tenant_id, user_id, sku_ids): the holder with the greatest id stands for a license."""
    return (holdings.groupBy("tenant_id", "sku_id").agg(F.max("user_id").alias("user_id"))
            .groupBy("tenant_id", "user_id")
            .agg(F.sort_array(F.collect_list("sku_id")).alias("sku_ids")))


def license_detail_lookup(asked: DataFrame, url_of: Column, fetch: Fetch, pages_path: str,
                          retries: int = 4, pause_s: float = 1.0) -> DataFrame:
    """Ask the API for the license details of every user in ``asked``, as given by
    ``representatives``, once each.

    ``url_of`` makes a user's URL. All answers are saved as a new table at ``pages_path``, for
    reports to read. Returns per user the number of licenses asked for, the status of the
    answer, and how many licenses it lists and how many of those asked for it names; both are
    null without a successful answer, as for users who no longer exist.
    """
    asked = materialize(asked.withColumn("start_url", url_of))
    pages = fetch_paged(asked.select("start_url"), fetch, retries=retries, pause_s=pause_s)
    write_new_table(asked.select("tenant_id", "user_id", "start_url").join(pages, "start_url"),
                    pages_path)
    answers = P.parse_pages(asked.sparkSession.read.parquet(pages_path), None).select(
        "tenant_id", "user_id", "seq", "status_code", F.size("records").alias("n"),
        F.transform(F.filter("records", lambda r: r["skuPartNumber"].isNotNull()),
                    lambda r: r["skuId"]).alias("named"))
    per_user = answers.groupBy("tenant_id", "user_id").agg(
        F.max_by("status_code", "seq").alias("status_code"), F.sum("n").alias("licenses"),
        F.flatten(F.collect_list("named")).alias("named"))
    answered = F.col("status_code") == 200
    return asked.join(per_user, ["tenant_id", "user_id"], "left").select(
        "tenant_id", "user_id", F.size("sku_ids").cast("bigint").alias("skus"), "status_code",
        F.when(answered, F.col("licenses")).alias("licenses"),
        F.when(answered, F.size(F.array_intersect("sku_ids", "named"))).cast("bigint")
        .alias("named_skus"))


def license_lookup_plan(holdings: DataFrame) -> DataFrame:
    """Few users of each tenant who together hold every unnamed license, picked greedily.

    Each pick holds the most licenses that no earlier pick holds; on a tie the greatest id
    wins. Returns (tenant_id, step, user_id, new_skus). Of users who hold the same licenses
    only one matters, so the rounds run over distinct combinations; there are at most as many
    rounds as a tenant has unnamed licenses.
    """
    spark = holdings.sparkSession
    schema = "tenant_id string, step int, user_id string, new_skus array<string>"
    combinations = materialize(
        holdings.groupBy("tenant_id", "user_id")
        .agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
        .groupBy("tenant_id", "skus").agg(F.max("user_id").alias("user_id")))
    picks: list[tuple] = []
    while True:
        covered = (spark.createDataFrame(picks, schema).groupBy("tenant_id")
                   .agg(F.flatten(F.collect_list("new_skus")).alias("covered")))
        new = F.array_except("skus", F.coalesce("covered", F.array().cast("array<string>")))
        best = (combinations.join(F.broadcast(covered), "tenant_id", "left")
                .select("tenant_id", "user_id", new.alias("new_skus")).where("size(new_skus) > 0")
                .groupBy("tenant_id")
                .agg(F.max(F.struct(F.size("new_skus"), "user_id", "new_skus")).alias("pick"))
                .select("tenant_id", "pick.user_id", "pick.new_skus").collect())
        if not best:
            return spark.createDataFrame(picks, schema)
        step = picks[-1][1] + 1 if picks else 1
        picks += [(tenant, step, user, skus) for tenant, user, skus in best]
