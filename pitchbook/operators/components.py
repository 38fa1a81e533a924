"""Connected components of a table of links, by alternating star steps.

Each step replaces links by links to a smaller neighbour, until every node
hangs directly on the smallest node it can reach.  A step is a group-by with
partial aggregation and a join, so a node with very many links is spread over
tasks; the number of steps grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchbook.sources.sinks import stored


def _stars(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Links from nodes to the smallest neighbour that they learn about from a common neighbour.

    With ``only_smaller`` a node connects its smaller neighbours (and itself),
    else its larger ones.
    """
    both = links if only_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = both.join(least, "a")
    if only_smaller:
        near = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    else:
        near = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node it is connected with.

    Nodes without a link to another node have no row.  Links may repeat and
    point either way; links with a null end connect nothing.
    """
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(now.where("a > b").distinct(), "links")
    state = None
    while True:
        last, state = state, tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == last or not state[0]:
            break
        now = stored(_stars(_stars(now, only_smaller=False), only_smaller=True), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
