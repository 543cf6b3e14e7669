"""Cluster documents whose fingerprints match, directly or transitively.

Identical fingerprints are first deduplicated into one node, and nodes are compared only if they share a blocking key
(``cell``). Each cell is hash-partitioned into strips of bounded size that are distributed across executors. Instead of
all matching pairs, a strip emits one edge per member, to the smallest node it is connected to. This preserves
connectivity and lets connected components converge in few iterations.

Comparisons within strips connect most of a large near-duplicate cluster. Only nodes still outside their cell's largest
component are then compared with the rest of the cell, one tile (a pair of strips) at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingsnap.llm.batches import slices
from ratingsnap.operators.graph import connected_components
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

TILE_SIDE = 256

# Takes two equal-length arrays of member indices and returns a mask of the pairs that match.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]


def with_representatives(
    fingerprinted: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    cells_sql: str,
    make_pair_test: Callable[[pa.StructArray], PairTest],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``leader``, the smallest ``doc`` in each row's cluster, to materialized ``doc`` and ``fingerprint`` rows.

    ``add_features`` adds columns derived from ``fingerprint``, ``cells_sql`` computes an array of cell ids from those
    columns, and ``make_pair_test`` builds the match predicate for a batch of members with those columns.
    """
    nodes = materialize_distinct_nodes(fingerprinted, add_features)
    components = _find_components(
        nodes.drop("first_doc", "repeats"), cells_sql, make_pair_test, tile_side
    )
    return with_component_representatives(fingerprinted, nodes, components)


def materialize_distinct_nodes(
    fingerprinted: DataFrame,
    add_features: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Materialize one row per ``fingerprint`` with its ``first_doc``, a ``repeats`` flag and a unique ``node`` id."""
    distinct = aggregate(
        fingerprinted,
        ["fingerprint"],
        "min(doc) AS first_doc",
        "count(*) > 1 AS repeats",
    )
    with_features = add_features(distinct) if add_features else distinct
    return materialize_as_table(
        with_features.selectExpr("*", "monotonically_increasing_id() AS node")
    )


def with_component_representatives(
    fingerprinted: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``leader`` to each row: the smallest ``doc`` in the ``component`` containing its fingerprint's node."""
    linked = nodes.select("node", "first_doc").join(components, "node")
    leaders = skew_join(
        linked,
        aggregate(linked, ["component"], "min(first_doc) AS leader"),
        ["component"],
    )
    clustered = nodes.join(leaders.select("node", "leader"), "node", "left").filter(
        "repeats OR leader IS NOT NULL"
    )
    leader_by_fingerprint = clustered.selectExpr(
        "fingerprint", "coalesce(leader, first_doc) AS leader"
    )
    joined = skew_join(fingerprinted, leader_by_fingerprint, ["fingerprint"], "left")
    return joined.selectExpr("* EXCEPT (leader)", "coalesce(leader, doc) AS leader")


def _find_components(
    nodes: DataFrame,
    cells_sql: str,
    make_pair_test: Callable[[pa.StructArray], PairTest],
    tile_side: int,
) -> DataFrame:
    node_cells = nodes.selectExpr("node", f"explode({cells_sql}) AS cell")
    cell_sizes = aggregate(node_cells, ["cell"], "count(*) AS size").filter("size > 1")
    candidates = materialize_as_table(skew_join(node_cells, cell_sizes, ["cell"]))
    strip_id = _strip_id_sql(f"ceil(size / {tile_side})")
    within_strips = candidates.selectExpr(
        "node", "cell", f"{strip_id} AS strip", f"{strip_id} AS facing"
    )
    components = connected_components(_find_edges(within_strips, nodes, make_pair_test))

    oversized_cells = candidates.filter(f"size > {tile_side}")
    if oversized_cells.isEmpty():
        return components
    cross_edges = _find_edges(
        _assign_cross_strips(oversized_cells, components, tile_side),
        nodes,
        make_pair_test,
    )
    return connected_components(
        union_by_name(components.toDF("node", "neighbour"), cross_edges)
    )


def _assign_cross_strips(
    oversized_cells: DataFrame, components: DataFrame, tile_side: int
) -> DataFrame:
    """Assign each node a ``strip`` and the strips to compare it with (``facing``).

    Nodes outside a cell's largest component get separate strips, which are compared with every strip. Strips of the
    largest component are compared only with those.
    """
    joined = oversized_cells.join(components, "node", "left")
    labelled = joined.selectExpr(
        "node", "cell", "coalesce(component, node) AS component"
    )
    strip_counts = aggregate(
        aggregate(labelled, ["cell", "component"], "count(*) AS size"),
        ["cell"],
        "max(struct(size, component)).component AS largest",
        f"ceil((sum(size) - max(size)) / {tile_side}) AS stray_strips",
        f"ceil(max(size) / {tile_side}) AS main_strips",
    )
    return skew_join(
        labelled, strip_counts.filter("stray_strips > 0"), ["cell"]
    ).selectExpr(
        "node",
        "cell",
        f"IF(component = largest, stray_strips + {_strip_id_sql('main_strips')}, {_strip_id_sql('stray_strips')}) AS strip",
        "explode(sequence(0, stray_strips + IF(component = largest, 0, main_strips) - 1)) AS facing",
    )


def _strip_id_sql(n_strips_sql: str) -> str:
    return f"pmod(xxhash64(cell, node), {n_strips_sql})"


def _find_edges(
    assignments: DataFrame,
    nodes: DataFrame,
    make_pair_test: Callable[[pa.StructArray], PairTest],
) -> DataFrame:
    """Compare each ``strip`` with its ``facing`` strip and return enough edges to connect all matching nodes."""
    tile_keys = [
        "cell",
        "least(strip, facing) AS low",
        "greatest(strip, facing) AS high",
    ]
    members_sql = (
        f"collect_list(struct(strip, facing, {', '.join(nodes.columns)})) AS members"
    )
    tiles = aggregate(assignments.join(nodes, "node"), tile_keys, members_sql).select(
        "members"
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slices(batch["members"], 4 << 20)
            if len(chunk)
        ):
            members = chunk.flatten()
            node_ids = members.field("node").to_numpy()
            roots = _find_tile_roots(chunk, make_pair_test(members))
            min_ids = node_ids.copy()
            np.minimum.at(min_ids, roots, node_ids)
            yield pa.record_batch(
                {"node": node_ids, "neighbour": min_ids[roots]}
            ).filter(node_ids != min_ids[roots])

    return tiles.mapInArrow(emit_edges, "node long, neighbour long")


def _find_tile_roots(tiles: pa.ListArray, is_match: PairTest) -> np.ndarray:
    """Return, for each member, the index of the root of its connected component within its tile.

    Pairs at offsets 1, 2, ... are tested across all tiles at once, skipping pairs that are already connected.
    """
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    strip = members.field("strip").to_numpy()
    target_strip = members.field("facing").to_numpy()
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    tile_start = tile_end - np.repeat(sizes, sizes)
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active = active[active + offset < tile_end[active]]
        left = active[
            (target_strip[active] == strip[active + offset])
            & (roots[active] != roots[active + offset])
        ]
        for i in left[is_match(left, left + offset)].tolist():
            if roots[i] != roots[i + offset]:
                tile_roots = roots[tile_start[i] : tile_end[i]]
                tile_roots[tile_roots == roots[i + offset]] = roots[i]
    return roots
