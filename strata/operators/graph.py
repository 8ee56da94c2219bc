"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewired in two alternating steps: every node hands its larger neighbours to
the smallest node it knows, then its smaller ones. Components shrink to stars around their
smallest node within about as many rounds as the logarithm of the longest chain, and
the edges never grow in number. Each round is one job, whose lineage is cut by
checkpointing to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import checkpoint_dir


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    Connects a group with one edge per member instead of all pairs. The group
    minimum is an aggregate joined back, so a huge group is never gathered into
    one task.
    """
    m = members.select(F.col(node).alias("node"), F.col(group).alias("group")).where(
        F.col("node").isNotNull() & F.col("group").isNotNull()
    )
    roots = m.groupBy("group").agg(F.min("node").alias("root"))
    return m.join(roots, "group").where(F.col("node") != F.col("root")).select(
        F.col("node").alias("src"), F.col("root").alias("dst")
    ).distinct()


def _rewired(edges: DataFrame, key: str, other: str) -> DataFrame:
    """(node, root) for each edge: ``other`` joined to the smallest node that ``key`` knows, itself included."""
    roots = edges.groupBy(key).agg(F.least(F.col(key), F.min(other)).alias("root"))
    return edges.join(roots, key).select(F.col(key).alias("own"), F.col(other).alias("node"), "root")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Edges with a null end
    or the same node at both ends link nothing.
    """
    checkpoint_dir(nodes.sparkSession)
    up = lambda df, a, b: df.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("high", "low"), F.lit(1 << 31)))).head())
    stars = up(edges.where("src IS NOT NULL AND dst IS NOT NULL"), "src", "dst").checkpoint()
    before, now = None, state(stars)
    while before != now and now[0]:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = up(_rewired(both, "high", "low").where("node > own"), "node", "root")
        small = _rewired(large, "high", "low")
        stars = up(small.select("node", "root").unionByName(small.select(F.col("own").alias("node"), "root")), "node", "root").checkpoint()
        before, now = now, state(stars)
    found = nodes.select("node").distinct().join(stars.select(F.col("high").alias("node"), F.col("low").alias("component")), "node", "left")
    return found.select("node", F.coalesce("component", "node").alias("component"))
