"""Connected components by alternating star contractions.

The graph is kept as links from a vertex to a smaller one. Each round hangs
every link's upper end below the smallest known neighbour of its lower end,
then hangs all smaller neighbours of a vertex below the smallest of them.
Links only move towards the component's smallest vertex, so the loop ends
when nothing changes, after about log(n) rounds. A vertex that many links
share is met by one row with its minimum, which is combined before the
shuffle, and Spark can split that join. Every round is checkpointed in the
session's checkpoint folder, so a lost executor never forces a recompute of
earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighbourly.sources.tables import checkpoint_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex with an edge to another one in the
    undirected graph of (src, dst); component is the smallest vertex."""
    checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    state = _signature(links)
    while True:
        below = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        raised = links.join(below, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        lowest = raised.groupBy("high").agg(F.min("low").alias("least"))
        gathered = raised.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = gathered.where(F.col("high") != F.col("low")).distinct().checkpoint()
        before, state = state, _signature(links)
        if before == state:
            break
    roots = links.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component, component_size) for every vertex of the
    undirected graph given by (src, dst) edges; component is the smallest
    vertex id of the component as text."""
    labels = component_roots(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("vertex", "component", "component_size")
