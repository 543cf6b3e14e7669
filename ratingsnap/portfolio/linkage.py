"""Record linkage for entities that share a tax id or a customer code.

Entities that share a code are linked through one representative entity or a node for the code
itself, rather than pairwise. A code therefore adds at most one edge per entity, however common it is.
"""

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal_list
from ratingsnap.functions.text import normalize_code
from ratingsnap.operators.graph import connected_components, multi_source_shortest_paths
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name

# Placeholder values for an unknown code, excluded from linkage.
UNKNOWN_CODES = ("", "T0000000000")

DISTRESS_LEVEL = 9


def entity_codes(entities: DataFrame) -> DataFrame:
    """Return each entity's distinct valid codes across all its versions, formatted as ``afm:...`` or ``cdi:...``."""
    codes = entities.filter("entity_id IS NOT NULL").selectExpr(
        "entity_id",
        f"stack(2, 'afm', {normalize_code('afm')}, 'cdi', {normalize_code('cdi')}) AS (kind, value)",
    )
    valid_codes = codes.filter(f"value NOT IN ({literal_list(UNKNOWN_CODES)})")
    return valid_codes.selectExpr(
        "entity_id", "concat(kind, ':', value) AS code"
    ).distinct()


def clusters(entities: DataFrame) -> DataFrame:
    """Cluster entities into connected components by shared codes.

    Returns every entity with its ``cluster_id`` (the component's smallest entity id) and ``cluster_size``.
    """
    codes = entity_codes(entities)
    edges = skew_join(codes, _shared_codes(codes), ["code"]).selectExpr(
        "entity_id AS node", "first_holder AS neighbour"
    )
    components = connected_components(edges).selectExpr(
        "node AS entity_id", "component"
    )
    with_sizes = skew_join(
        components,
        aggregate(components, ["component"], "count(*) AS members"),
        ["component"],
    )
    all_entities = _entity_ids(entities).join(with_sizes, "entity_id", "left")
    return all_entities.selectExpr(
        "entity_id",
        "coalesce(component, entity_id) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def distress_distances(entities: DataFrame, approvals: DataFrame) -> DataFrame:
    """Return the nearest distressed entity and its distance in ``hops`` for every entity connected to one."""
    latest_levels = aggregate(
        approvals, ["entity_id"], "max_by(grade_level, approved_at) AS grade_level"
    )
    distressed = latest_levels.filter(f"grade_level >= {DISTRESS_LEVEL}").join(
        _entity_ids(entities), "entity_id"
    )
    source_nodes = distressed.selectExpr(
        "CAST(entity_id AS STRING) AS node", "entity_id AS origin"
    )

    # Each hop has length 2: either one direct edge or two edges of length 1 through a code node.
    codes = entity_codes(entities)
    shared_codes = _shared_codes(codes)
    direct_edges = shared_codes.filter("holders = 2").selectExpr(
        "CAST(first_holder AS STRING) AS node",
        "CAST(last_holder AS STRING) AS neighbour",
        "2 AS length",
    )
    code_edges = skew_join(
        codes, shared_codes.filter("holders > 2"), ["code"]
    ).selectExpr(
        "CAST(entity_id AS STRING) AS node", "code AS neighbour", "1 AS length"
    )
    distances = multi_source_shortest_paths(
        union_by_name(direct_edges.distinct(), code_edges), source_nodes
    ).selectExpr(
        "try_cast(node AS BIGINT) AS entity_id",
        "CAST(distance DIV 2 AS INT) AS hops",
        "origin AS nearest_entity_id",
    )
    return distances.filter("entity_id IS NOT NULL")


def _shared_codes(codes: DataFrame) -> DataFrame:
    measures = (
        "count(*) AS holders",
        "min(entity_id) AS first_holder",
        "max(entity_id) AS last_holder",
    )
    return aggregate(codes, ["code"], *measures).filter("holders > 1")


def _entity_ids(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id").filter("entity_id IS NOT NULL").distinct()
