"""Connected road networks: segments meeting at an exact endpoint belong to one network.

Links are built without pairing segments: every segment ending at a point links to the
smallest code ending there (a star per point), so a junction where many roads meet costs one
row per road, not one per pair. Components come from the alternating large-star / small-star
edge rewriting of Kiveris et al. (SoCC 2014): each round rewires every edge towards the
smallest node it can see, so long chains of roads collapse in a number of rounds that grows
with the logarithm of their length. Every round is written out to keep lineage short. Near the end one
node can be the neighbour of almost every other; the smallest neighbours are therefore written out
before they are joined, which lets adaptive execution split such a node's edges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geometry import wkb_to_parts
from roadpulse.functions.sizing import materialize


def segment_endpoints(road_segments: DataFrame) -> DataFrame:
    """(tmc, x, y) for the first and last vertex of every part of every distinct decodable geometry."""
    distinct = road_segments.where(F.col("wkb_geometry").isNotNull()).select("tmc", "wkb_geometry").distinct()
    parts = distinct.select("tmc", wkb_to_parts("wkb_geometry").alias("parts")).where(F.col("parts").isNotNull())
    ends = parts.select(
        "tmc",
        F.explode(
            F.flatten(
                F.transform(
                    F.filter("parts", lambda p: F.size(p) > 0),
                    lambda p: F.array(p[0], F.element_at(p, -1)),
                )
            )
        ).alias("v"),
    )
    return ends.select("tmc", F.col("v.x").alias("x"), F.col("v.y").alias("y")).distinct()


def endpoint_links(endpoints: DataFrame) -> DataFrame:
    """Edges (a, b) linking every code at a shared endpoint to the smallest code there."""
    rep = endpoints.groupBy("x", "y").agg(F.min("tmc").alias("rep"))
    return (
        endpoints.join(rep, ["x", "y"])
        .where(F.col("tmc") != F.col("rep"))
        .select(F.col("tmc").alias("a"), F.col("rep").alias("b"))
        .distinct()
    )


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops removed."""
    e = edges.where(F.col("a") != F.col("b"))
    return e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller), self-loops removed."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = _undirected(edges)
    least = materialize(both.groupBy("a").agg(F.min("b").alias("_mb")).select("a", F.least("a", "_mb").alias("m")))
    larger = both.where(F.col("b") > F.col("a")).join(least, "a")
    # Repeated edges are harmless to the small-star step, which removes them.
    rewired = larger.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rewired.where(F.col("a") != F.col("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = _undirected(edges).where(F.col("b") < F.col("a"))
    least = materialize(smaller.groupBy("a").agg(F.min("b").alias("m")))
    to_least = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(to_least.union(least.select("a", F.col("m").alias("b"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id reachable from ``node``.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b`` and is read as undirected.
    At the fixed point every component is a star around its smallest node; every round before it brings
    some node nearer to its smallest one, so the rounds end.
    """
    current = materialize(_canonical(edges.select("a", "b")))
    changed = not current.isEmpty()
    while changed:
        # Small-star reads the rewired edges twice, so they are written out first.
        following = materialize(_small_star(materialize(_large_star(current))))
        # Both edge sets are distinct, so they are equal when no edge is missing from either side.
        marked = following.withColumn("_n", F.lit(True)).join(current.withColumn("_c", F.lit(True)), ["a", "b"], "full_outer")
        changed = not marked.where(F.col("_n").isNull() | F.col("_c").isNull()).isEmpty()
        current = following
    # Each edge of a star leads from one node to the smallest, so ``a`` is unique.
    roots = current.select("a", F.col("b").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(roots, F.col("node") == F.col("a"), "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def road_network_components(road_segments: DataFrame) -> DataFrame:
    """One row per distinct code: its component (smallest code in it) and the component's size."""
    endpoints = materialize(segment_endpoints(road_segments))
    nodes = endpoints.select(F.col("tmc").alias("node"))
    comp = connected_components(nodes, endpoint_links(endpoints))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tmc"), "component", "size")
