"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved


def with_least(links: DataFrame) -> DataFrame:
    """Add to each link ``u``-``v`` the least node that ``u`` is linked to."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for all nodes ``u`` and ``v`` of ``links``.

    Two steps alternate until nothing changes: every node's larger neighbours
    are hung on its least neighbour, then its smaller ones and itself.  Links
    thus turn into stars around the least nodes in a few rounds, whatever the
    length of the chains, and no task ever holds a component.
    """
    links = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        large = (with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")))
        large = large.where("u <> v").distinct()
        small = with_least(large)
        small = (small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(small.select("u", F.col("least").alias("v"))).distinct())
        links = saved(small, "links")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
