"""Following next-page links between saved pages, as Spark joins.

Each page points to the next one by URL. The position of every page in its chain is
found by pointer jumping: every round doubles the distance each pointer spans, so a chain
of n pages needs about log2(n) join rounds, whatever the number of chains. Lineage is cut
with a reliable ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BrokenChainError(ValueError):
    """A page links to a page that was not saved, two links repeat, or links loop."""


def _first_or_none(df: DataFrame):
    rows = df.limit(1).collect()
    return rows[0] if rows else None


def follow_links(pages: DataFrame, group: list[str], url: str = "url",
                 link: str = "next_link") -> DataFrame:
    """``(group..., url, head, pos)`` for every page: the first page of its chain and the
    0-based number of links followed from it.

    ``pages`` holds one row per (group, url). Raises :class:`BrokenChainError` when a link
    points to a url that is not a page of the same group, when two pages link to the same
    url, or when links form a loop.
    """
    nodes = pages.select(*group, F.col(url).alias("url"), F.col(link).alias("next"))
    targets = nodes.select(*group, F.col("url").alias("next"))
    missing = _first_or_none(
        nodes.where(F.col("next").isNotNull()).join(targets, [*group, "next"], "left_anti"))
    if missing is not None:
        raise BrokenChainError(f"linked page was not saved: {missing['next']}")
    repeated = _first_or_none(
        nodes.where(F.col("next").isNotNull()).groupBy(*group, "next").count()
        .where(F.col("count") > 1))
    if repeated is not None:
        raise BrokenChainError(f"link repeats: {repeated['next']}")

    # predecessor pointers; a chain's first page points to itself at distance 0
    preds = nodes.where(F.col("next").isNotNull()).select(
        *group, F.col("next").alias("url"), F.col("url").alias("p"))
    state = (nodes.select(*group, "url")
             .join(preds, [*group, "url"], "left")
             .select(*group, "url",
                     F.coalesce("p", "url").alias("p"),
                     F.when(F.col("p").isNull(), 0).otherwise(1).cast("bigint").alias("d")))
    longest = state.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)) + 1)
    for i in range(rounds):
        step = state.select(*group, F.col("url").alias("p"), F.col("p").alias("pp"),
                            F.col("d").alias("pd"))
        state = (state.join(step, [*group, "p"], "left")
                 .select(*group, "url",
                         F.coalesce("pp", "p").alias("p"),
                         (F.col("d") + F.when(F.col("pp") == F.col("p"), 0)
                          .otherwise(F.coalesce("pd", F.lit(0)))).alias("d")))
        if i % 4 == 3:
            state = state.checkpoint()
    # converged when every pointer reaches a page that points to itself
    heads = state.where(F.col("url") == F.col("p")).select(*group, F.col("url").alias("p"))
    loose = _first_or_none(state.join(heads, [*group, "p"], "left_anti"))
    if loose is not None:
        raise BrokenChainError(f"links loop through {loose['url']}")
    return state.select(*group, "url", F.col("p").alias("head"), F.col("d").alias("pos"))
