"""Connected components of a link table, by alternating star contraction.

Each step replaces a node's links by links to its smallest neighbour.  Minima are
map-side combined aggregates joined back to the links, so a node that holds a
large share of all links is neither collected nor sorted in one task.  The number
of steps grows with the logarithm of the longest chain, not with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node's neighbourhood."""
    both = links.select("high", "low").unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    ways = both.toDF("node", "other")
    least = ways.groupBy("node").agg(F.min("other").alias("least"))
    return (
        ways.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that is not the smallest itself.

    ``links`` has two columns of one orderable type.  Nulls and links of a node
    to itself are ignored; repeated links count once.
    """
    high, low = links.columns
    links = stored(
        links.where(F.col(high) != F.col(low))
        .select(F.greatest(high, low).alias("high"), F.least(high, low).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
