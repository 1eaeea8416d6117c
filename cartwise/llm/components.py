"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import saved


def _stars(links: DataFrame) -> DataFrame:
    """One round: move every node's larger neighbours, then its smaller ones, to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("to"))
    larger = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
    larger = larger.distinct()
    least = larger.groupBy("node").agg(F.min("low").alias("to"))
    smaller = larger.join(least, "node").where("low > to").select(F.col("low").alias("node"), F.col("to").alias("low"))
    return smaller.unionByName(least.select("node", F.col("to").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for each node whose links reach a smaller one: the smallest that they reach.

    Links are bigint pairs in either order; repeated links, self links and
    nulls do no harm.  The rounds take a number of steps that grows with the
    logarithm of the longest chain.  Every round is written, so a lost
    executor costs one round at most, and no group is gathered in one task.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low")
    now, before = saved(pairs.distinct()), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select("node", F.col("low").alias("component"))
        now, before = saved(_stars(now)), state
