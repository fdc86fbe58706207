"""What the license seats of each department cost a month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from lakeops.operators import directory
from lakeops.sources import pages as P


def license_seat_cost(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Seats and cost per priced month, tenant, department and SKU.

    A month counts the seats of the tenant's last crawl that began before the month's end.
    Seats without a price stay, with a null cost; of several prices the highest counts.
    """
    months = prices.select("month").distinct().withColumn(
        "month_end", F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)
        .cast("timestamp_ntz"))
    chosen = (directory.crawls(raw).join(months, F.col("crawl_time") < F.col("month_end"))
              .groupBy("month", "tenant_id")
              .agg(F.max_by("crawl_id", F.struct("crawl_time", "crawl_id")).alias("crawl_id")))
    pages = raw.join(chosen, ["tenant_id", "crawl_id"], "left_semi")
    holders = directory.latest_user_records(directory.users(directory.usable_pages(
        pages, ("id", "department", "assignedLicenses"))), ["tenant_id", "crawl_id", "user_id"])
    seats = (holders
             .select("tenant_id", "crawl_id", "user_id",
                     F.coalesce(P.field("department"), F.lit("(unknown)")).alias("department"),
                     F.explode(F.array_distinct(F.transform(
                         directory.licenses_of(), lambda held: F.lower(held["skuId"]))))
                     .alias("sku_id"))
             .where("sku_id is not null")
             .groupBy("tenant_id", "crawl_id", "department", "sku_id")
             .agg(F.count("*").alias("seats")))
    priced = prices.groupBy("month", F.lower("sku_id").alias("sku_id")).agg(
        F.max("seat_price_cents").alias("seat_price_cents"))
    cents = (F.col("seats") * F.col("seat_price_cents")).cast("decimal(20,0)")
    return (seats.join(chosen, ["tenant_id", "crawl_id"])
            .join(priced, ["month", "sku_id"], "left")
            .select("month", "tenant_id", "department", "sku_id", "seats", "seat_price_cents",
                    (cents * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("cost_usd")))
