"""Test the graph operators against a reference implementation on chains, a ring, a star and a random graph."""

import heapq
import random
from collections import defaultdict
from unittest import mock

import pytest

from ratingsnap.operators import graph
from tests.support.tables import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def shapes():
    """Return weighted edges and origin nodes. Node IDs are shuffled so their order is independent of the topology."""
    rng = random.Random(4)
    ids = rng.sample(range(-1000, 1000), 520)
    chain = ids[:300]
    ring = ids[300:341]
    star = ids[341:440]
    random_nodes = ids[440:510]
    unreachable = ids[510:519]
    pairs = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], leaf) for leaf in star[1:]),
        *(rng.sample(random_nodes, 2) for _ in range(90)),
        *zip(unreachable, unreachable[1:]),
        (chain[-1], star[1]),
    ]
    edges = [
        (*pair, rng.choice([1, 2]))
        for pair in sorted({tuple(sorted(pair)) for pair in pairs})
    ]
    return edges, [chain[0], ring[0], ring[20], *random_nodes[:4], ids[-1]]


def reference_nearest_origins(edges, origins) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(list)
    for src, dst, length in edges:
        neighbours[src].append((dst, length))
        neighbours[dst].append((src, length))
    nearest = {}
    queue = sorted((0, origin, origin) for origin in origins)
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if node not in nearest:
            nearest[node] = (distance, origin)
            for neighbour, length in neighbours[node]:
                heapq.heappush(queue, (distance + length, origin, neighbour))
    return nearest


@pytest.fixture
def stored_steps():
    with mock.patch.object(
        graph, "materialize_as_table", wraps=graph.materialize_as_table
    ) as spy:
        yield spy


def test_connected_components_converge_in_few_iterations(spark, shapes, stored_steps):
    edges = [(src, dst, 0) for src, dst, _ in shapes[0]]
    expected_components = reference_nearest_origins(
        edges, {node for edge in edges for node in edge[:2]}
    )
    noisy_edges = [*edges, *edges[:5], (edges[0][0], edges[0][0], 0)]
    result_df = graph.connected_components(
        frame(spark, "node BIGINT, neighbour BIGINT, length INT", noisy_edges)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, origin) for node, (_, origin) in expected_components.items()
    )
    assert stored_steps.call_count <= 12


def test_shortest_paths_converge_on_long_chain_in_few_iterations(
    spark, shapes, stored_steps
):
    edges, origins = shapes
    result_df = graph.multi_source_shortest_paths(
        frame(spark, "node BIGINT, neighbour BIGINT, length INT", edges),
        frame(spark, "node BIGINT, origin BIGINT", zip(origins, origins)),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *nearest)
        for node, nearest in reference_nearest_origins(edges, origins).items()
    )
    assert stored_steps.call_count <= 30
