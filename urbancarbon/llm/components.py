"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``: long), the smallest node that it can reach, as ``node``, ``component``.

    Alternates two steps until nothing changes (Kiveris et al., 2014): each node ties its larger neighbours to its
    smallest neighbour, then its smaller neighbours.  The number of rounds grows with the logarithm of a component's
    size.  A node with very many links costs no more than others: minima are combined before the shuffle, and the
    links meet them in a join whose large partitions Spark can split.
    """
    tied = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    now = work.save(links.where("a != b").select(*tied).distinct())
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before and state[0]:
        before = state
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = work.save(smaller.union(least).distinct())
    return now.select("node", F.col("root").alias("component")).union(now.select("root", "root").distinct())
