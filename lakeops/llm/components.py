"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeops.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) of linked ids; ``links`` has the columns a and b.

    The smallest id of a component names it and has no row of its own.
    Each pass hangs larger neighbours, then smaller ones, on the smallest neighbour, until
    every component is a star. Only counts reach the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"),
                         F.col("low").alias("b")).where("a != b").distinct())
        edges = materialize(small)
        ends = (edges.select(F.col("a").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below"))
                .union(edges.select("b", F.lit(0), F.lit(1)))
                .groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")))
        if ends.where("above > 1 or above > 0 and below > 0").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
