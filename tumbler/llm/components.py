"""Connected components of a link table by alternating stars.

Links point from the larger node to the smaller.  One round first hands every larger
neighbour of a node to the smallest node next to it (large star), then links the smaller
neighbours of a node to the smallest among them (small star).  Long chains fold up in a
logarithmic number of rounds.  Only minima per node are gathered, never neighbour lists, so
a hub that most nodes link to is aggregated before the shuffle, and the join back to the
links can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbler.llm.common import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node that isn't the smallest of its component: ``node``, ``component``
    (that smallest node).  Nodes may be of any orderable type.  Links with a null end and
    links of a node to itself connect nothing; repeated links count once."""
    a, b = F.col(left), F.col(right)
    stars = saved(links.where(a != b)
                  .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .distinct(), "links")
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        stars = saved(_small_star(_large_star(stars)), "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    near = _lowest(links)
    return links.join(near, links.low == near.node, "left").select(
        "high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _lowest(links)
    moved = (links.join(near, links.high == near.node)
             .where(F.col("low") != F.col("lowest"))
             .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    return moved.union(near.select("node", "lowest")).distinct()
