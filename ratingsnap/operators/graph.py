"""Iterative algorithms on undirected graphs.

Each iteration uses an aggregation and a splittable join, so a high-degree node is never collected in
one task. Each iteration is materialized to shared storage, so losing an executor recomputes at most one.
"""

from itertools import count

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

# A walk around a cycle could double indefinitely; this limit covers any chain without overflowing.
_MAX_DOUBLINGS = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(node, neighbour)`` edges with the smallest node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of length n converges in
    about log2(n) iterations. Self-loops are ignored.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
    )
    star_edges = materialize_as_table(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(star_edges):
        star_edges = materialize_as_table(_small_star(_large_star(star_edges)))
    roots = star_edges.selectExpr("low AS node", "low AS component").distinct()
    return union_by_name(
        star_edges.selectExpr("high AS node", "low AS component"), roots
    )


def multi_source_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and ``distance``; ties go to the smallest origin.

    ``edges`` holds each ``(node, neighbour, length)`` once, and ``origins`` holds ``(node, origin)``.
    Edges are relaxed until convergence. Distances also propagate along non-branching walks that double
    on each iteration (pointer jumping), so a long chain takes a few iterations rather than one per edge.
    """
    reversed_edges = edges.selectExpr(
        "neighbour AS node", "node AS neighbour", "length"
    )
    single_hops = walks = materialize_as_table(
        _initial_walks(union_by_name(edges, reversed_edges))
    )
    distances = origins.selectExpr(
        "node", "struct(0L AS distance, origin) AS best", "true AS improved"
    )
    walks_grew = True
    for iteration in count():
        distances = materialize_as_table(
            _relax_distances(distances, single_hops, walks)
        )
        if distances.filter("improved").isEmpty():
            return distances.selectExpr("node", "best.*")
        if walks_grew and iteration < _MAX_DOUBLINGS:
            walks = materialize_as_table(_doubled(walks))
            walks_grew = not walks.filter("grew").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS lowest").withColumnRenamed(
        "high", "low"
    )
    return skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, aggregate(edges, ["high"], "min(low) AS lowest"), ["high"]
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        aggregate(endpoints, ["node"], "any(is_high) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .isEmpty()
    )


def _initial_walks(directed_edges: DataFrame) -> DataFrame:
    """Build one walk per directed edge, from ``node`` to ``target``, with ``via`` as the target's predecessor.

    If ``node`` has degree 2, ``behind`` is its other neighbour, and the walk can extend walks arriving from there.
    """
    degrees = aggregate(
        directed_edges,
        ["node"],
        "count(*) AS degree",
        "min(neighbour) AS one",
        "max(neighbour) AS another",
    )
    return skew_join(
        directed_edges, degrees.filter("degree = 2"), ["node"], "left"
    ).selectExpr(
        "node",
        "IF(neighbour = one, another, one) AS behind",
        "neighbour AS target",
        "node AS via",
        "CAST(length AS BIGINT) AS length",
    )


def _doubled(walks: DataFrame) -> DataFrame:
    """Extend each walk with its continuation, if any. The row count is unchanged."""
    continuations = walks.selectExpr(
        "node AS target", "behind AS via", "struct(target, via, length) AS onward"
    )
    return skew_join(walks, continuations, ["target", "via"], "left").selectExpr(
        "node",
        "behind",
        "coalesce(onward.target, target) AS target",
        "coalesce(onward.via, via) AS via",
        "length + coalesce(onward.length, 0) AS length",
        "onward IS NOT NULL AS grew",
    )


def _relax_distances(
    distances: DataFrame, single_hops: DataFrame, walks: DataFrame
) -> DataFrame:
    """Relax each node's distance over its walks and its edges to newly improved neighbours, keeping the minimum."""
    reached = union_by_name(
        skew_join(walks, distances.selectExpr("node AS target", "best.*"), ["target"]),
        skew_join(
            single_hops,
            distances.filter("improved").selectExpr("node AS target", "best.*"),
            ["target"],
        ),
    )
    candidates = union_by_name(
        reached.selectExpr(
            "node", "struct(distance + length AS distance, origin) AS offer"
        ),
        distances.selectExpr("node", "best AS offer", "best AS held"),
    )
    return aggregate(
        candidates,
        ["node"],
        "min(offer) AS best",
        "NOT min(offer) <=> min(held) AS improved",
    )
