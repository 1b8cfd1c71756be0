"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.session import checkpoint_root


def _state(links: DataFrame) -> DataFrame:
    """The links in the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(links.sparkSession)
    return links.checkpoint()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node of ``links``: the smallest node it is connected to.

    Each round points every node's larger neighbours, and then every node's smaller
    ones, at the smallest node around it. Links turn into stars within a few rounds,
    whatever the shape of a component, and no task holds a component. Links with a
    null end are ignored, and so is their order. The nodes are integers.

    The joins are told to shuffle: every round would otherwise build its lookup tables in
    the Spark driver, where those of earlier rounds still take up memory.
    """
    edges = _state(links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    loops, edges = edges.filter("node = to"), edges.filter("node > to")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.filter("to > node").join(lowest.hint("merge"), "node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest.hint("merge"), "node")
        edges = _state(small.select("node", F.col("low").alias("to"))
                       .unionByName(small.select(F.col("to").alias("node"), F.col("low").alias("to")))
                       .filter("node > to").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select("node", F.col("to").alias("component"))
    alone = edges.select("to").unionByName(loops.select("to")).distinct().join(
        stars.select("node"), F.col("to") == F.col("node"), "left_anti")
    return stars.unionByName(alone.select(F.col("to").alias("node"), F.col("to").alias("component")))
