"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialforge.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of links (a, b); a component is named by its smallest node.

    In every round each node joins the neighbour, or itself, that comes first
    in hash order, and the links are redrawn between the nodes joined to. A
    good share of the nodes goes each time, whatever the graph's shape, so
    rounds grow with the logarithm of its size.
    """
    first = lambda node: F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    nodes = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("at", F.col("node")), "nodes")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = stored(
            both.groupBy("a").agg(F.min(first("b")).alias("other"))
            .select(F.col("a").alias("at"), F.least(first("a"), F.col("other"))["node"].alias("to")), "joined"
        )
        nodes = stored(nodes.join(joined, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "nodes")
        ends = [joined.select(F.col("at").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").filter("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links"
        )
    names = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(names, "at").select("node", "component")
