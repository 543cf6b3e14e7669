"""Cluster documents by generating candidate pairs from fingerprints and verifying them against the texts.

Verification is expensive, and a cluster of n near-duplicates needs only n - 1 of its n^2 links, so clusters are
contracted first:

1. Each node is paired with the hubs (minimum nodes) of a few of its buckets. About one candidate per node is verified,
   which connects nearly all of a cluster.
2. Buckets that now lie within one component are resolved. In the rest, only nodes from different components are
   compared, by fingerprint, in fixed-size tiles. A component is compared with an outside node once, however many
   buckets they share.
3. Each outside node's top two candidates are verified, and the components are contracted again. A node with more
   candidates continues with further ones that still cross components, and finally with all of them. The result is the
   same as verifying every candidate pair.

Tiles never carry texts. Texts are fetched only for the candidates being verified and are compared pairwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import map_values, slices
from ratingsnap.llm.documents import DOC_KEY_TYPE
from ratingsnap.llm.linking import (
    TILE_SIDE,
    materialize_distinct_nodes,
    with_component_representatives,
)
from ratingsnap.operators.graph import connected_components
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.key_filter import possibly_matching
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

# Maximum number of candidates verified per node in each pass; None means no limit.
CANDIDATE_LIMITS = (2, 32, None)

_PAIR_BATCH_SIZE = 1 << 16

# Takes fingerprints and two equal-length arrays of indices into them, and returns a score for each pair.
PairScorer = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two documents.

    ``cells`` is SQL that maps a ``fingerprint`` to an array of bucket IDs, and ``hub_cells`` is SQL for the subset that
    near-duplicates share most often. ``screen`` scores non-matches 0, including all pairs that share no bucket, and
    definite matches 1. A pair in between links if ``confirm`` accepts its texts; higher scores are verified first.
    """

    cells: str
    hub_cells: str
    screen: PairScorer
    confirm: Callable[[str, str], bool]


def with_verified_leaders(
    fingerprinted: DataFrame,
    texts: DataFrame,
    rule: LinkRule,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``leader``, the smallest ``doc`` in each row's cluster, to materialized ``doc`` and ``fingerprint`` rows.

    ``texts`` maps each ``doc`` to its ``text``. Equal fingerprints must imply equal texts.
    """
    nodes = materialize_distinct_nodes(fingerprinted)
    node_attrs = nodes.selectExpr("node", "first_doc AS doc", "fingerprint")
    components = connected_components(
        _verify_candidates(
            materialize_as_table(_hub_candidates(node_attrs, rule)), texts, rule
        )
    )
    blocks = _build_blocks(
        materialize_as_table(_with_component(node_attrs.drop("doc"), components)),
        rule.cells,
    )
    tiled = materialize_as_table(
        skew_join(_assign_tiles(blocks, tile_side), node_attrs, ["node"])
    )
    for limit in CANDIDATE_LIMITS:
        candidates = materialize_as_table(
            _cross_component_candidates(tiled, rule.screen, limit)
        )
        num_candidates, max_rank = candidates.selectExpr(
            "count(*)", "max(rank)"
        ).first()
        if (
            num_candidates
            and not (
                links := materialize_as_table(
                    _verify_candidates(candidates, texts, rule)
                )
            ).isEmpty()
        ):
            components = _merge_components(components, connected_components(links))
        if not num_candidates or max_rank != limit:
            break
        at_limit = candidates.filter(f"rank = {limit}").selectExpr(
            "stray AS node", "true AS goes_on"
        )
        pending = skew_join(tiled.drop("component"), at_limit, ["node"], "left").filter(
            "goes_on OR NOT is_left"
        )
        tiled = _with_component(pending.drop("goes_on"), components)
    return with_component_representatives(fingerprinted, nodes, components)


def compare_texts(
    pairs: DataFrame, texts: DataFrame, compare_fn: Callable, sql_type: str
) -> DataFrame:
    """Add ``result``, the value of ``compare_fn`` on both texts, to materialized ``pairs`` of ``doc`` and ``other``.

    Texts are prefiltered to avoid shuffling those that no pair references.
    """
    doc_keys = pairs.selectExpr("explode(array(doc, other)) AS doc")
    pair_texts = materialize_as_table(
        possibly_matching(texts, doc_keys, ["doc"]).dropDuplicates(["doc"])
    )
    joined = skew_join(
        skew_join(pairs, pair_texts, ["doc"]),
        pair_texts.toDF("other", "other_text"),
        ["other"],
    )
    result = map_values(
        F.array("text", "other_text"), lambda pair: compare_fn(*pair), sql_type
    )
    return joined.select(*pairs.columns, result.alias("result"))


def _explode_buckets(nodes: DataFrame, buckets_sql: str, *keep_cols: str) -> DataFrame:
    """Return one row per node and bucket (``cell``), retaining ``keep_cols``.

    The array is projected as a column first. Otherwise its generated code would share a method with the loop over the
    buckets and make that method too long for the JVM to compile. The same applies to the size filter that Spark adds
    before a plain ``explode``.
    """
    with_buckets = nodes.selectExpr(*keep_cols, f"{buckets_sql} AS cells")
    return with_buckets.selectExpr(*keep_cols, "explode_outer(cells) AS cell").filter(
        "cell IS NOT NULL"
    )


def _hub_candidates(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    """Pair each ``node`` with its smallest positively scored hub as ``neighbour``.

    Also keep one bridging candidate for each pair of hubs connected through a node.
    """
    bucketed = _explode_buckets(nodes, rule.hub_cells, "node")
    shared_buckets = aggregate(
        bucketed, ["cell"], "min(node) AS neighbour", "count(*) AS size"
    ).filter("size > 1")
    hubs = materialize_as_table(shared_buckets.drop("size"))
    node_hubs = skew_join(
        possibly_matching(bucketed, hubs, ["cell"]),
        hubs,
        ["cell"],
        where="node != neighbour",
    )
    pairs = skew_join(node_hubs.select("node", "neighbour").distinct(), nodes, ["node"])
    joined = skew_join(pairs, nodes.toDF("neighbour", "other", "facing"), ["neighbour"])
    scored = joined.withColumn(
        "promise", _score_pairs(rule.screen, "fingerprint", "facing")
    )
    hubs_sql = "collect_list(IF(promise > 0, struct(neighbour, promise, doc, other), NULL)) AS hubs"
    by_node = aggregate(scored, ["node"], hubs_sql)
    candidates = by_node.selectExpr(
        "node", "array_min(hubs.neighbour) AS own", "inline(hubs)"
    )
    keys = ["IF(neighbour = own, node, own) AS joined", "neighbour"]
    return aggregate(
        candidates, keys, "max(struct(promise, node, doc, other)) AS best"
    ).select("neighbour", "best.*")


def _score_pairs(scorer: PairScorer, left_col: str, right_col: str) -> Column:
    def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        return pa.array(
            scorer(pa.concat_arrays([left, right]), indices, indices + len(left))
        )

    return F.arrow_udf(score_batch, "double")(left_col, right_col)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return ``node`` and ``neighbour`` for the materialized candidates whose ``doc`` and ``other`` match."""
    compared = compare_texts(
        candidates.filter("promise < 1"), texts, rule.confirm, "boolean"
    )
    return union_by_name(
        candidates.filter("promise = 1"), compared.filter("result").drop("result")
    ).select("node", "neighbour")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, the connected components of a graph whose nodes are their labels."""
    relabelled = _with_component(components.toDF("member", "node"), merges).selectExpr(
        "member AS node", "component"
    )
    return materialize_as_table(union_by_name(relabelled, merges).distinct())


def _cross_component_candidates(
    tiled: DataFrame, scorer: PairScorer, limit: int | None
) -> DataFrame:
    """Return the top ``limit`` candidates per left node (``stray``). ``node`` and ``neighbour`` are component IDs."""
    member = "struct(node, component, doc, fingerprint)"
    sides = (
        f"collect_list(IF(is_left, {member}, NULL)) AS left",
        f"collect_list(IF(is_left, NULL, {member})) AS right",
    )
    tiles = aggregate(tiled, ["block", "among_strays", "tile"], *sides).select(
        "among_strays", "left", "right"
    )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slices(batch, _PAIR_BATCH_SIZE, _pair_count)
        ):
            if _pair_count(chunk):
                yield _best_pairs(chunk, scorer, limit)

    edge_schema = (
        f"node bigint, neighbour bigint, doc {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}"
    )
    candidates = tiles.mapInArrow(
        score_tiles, f"stray bigint, partner bigint, promise double, {edge_schema}"
    )
    rank = (
        "dense_rank() OVER (PARTITION BY stray ORDER BY promise DESC, partner)"
        if limit
        else "0"
    )
    return (
        candidates.selectExpr("*", f"{rank} AS rank")
        .filter(f"rank <= {limit or 0}")
        .distinct()
    )


def _build_blocks(labelled: DataFrame, buckets_sql: str) -> DataFrame:
    """Build blocks of left and right nodes that cover every cross-component pair sharing a bucket.

    The largest component of an unresolved bucket gets a single block, which pairs it with the outside nodes of all
    buckets where it is largest. If a bucket's outside nodes span several components, they are also paired with each
    other in a separate block.
    """
    bucketed = _explode_buckets(labelled, buckets_sql, "node", "component")
    bucket_status = aggregate(
        bucketed, ["cell"], "min(component) != max(component) AS is_open"
    )
    unresolved_buckets = materialize_as_table(
        bucket_status.filter("is_open").select("cell")
    )
    members = materialize_as_table(
        possibly_matching(bucketed, unresolved_buckets, ["cell"])
    )
    sizes = aggregate(members, ["cell", "component"], "count(*) AS size")
    stats = aggregate(
        sizes,
        ["cell"],
        "max(struct(size, component)).component AS largest",
        "count(*) AS components",
    )
    assignments_sql = """array_compact(array(
        named_struct('block', largest, 'among_strays', false, 'is_left', component != largest),
        IF(meets_strays, named_struct('block', cell, 'among_strays', true, 'is_left', true), NULL),
        IF(meets_strays, named_struct('block', cell, 'among_strays', true, 'is_left', false), NULL)))"""
    with_stats = skew_join(members, stats.filter("components > 1"), ["cell"])
    flagged = with_stats.selectExpr(
        "*", "component != largest AND components > 2 AS meets_strays"
    )
    return flagged.selectExpr(
        "node", "component", f"inline({assignments_sql})"
    ).distinct()


def _assign_tiles(blocks: DataFrame, tile_side: int) -> DataFrame:
    """Hash each side of a block into strips, and replicate each node to one ``tile`` per strip on the opposite side."""
    counts = (
        f"ceil(count_if(is_left) / {tile_side:d}) AS lefts",
        f"ceil(count_if(NOT is_left) / {tile_side:d}) AS rights",
    )
    with_counts = skew_join(
        blocks,
        aggregate(blocks, ["block", "among_strays"], *counts),
        ["block", "among_strays"],
    )
    strip = "pmod(xxhash64(node), IF(is_left, lefts, rights)) AS strip"
    exploded = with_counts.selectExpr(
        "*", strip, "explode(sequence(0, IF(is_left, rights, lefts) - 1)) AS facing"
    )
    return exploded.selectExpr(
        *blocks.columns,
        "IF(is_left, strip * rights + facing, facing * rights + strip) AS tile",
    )


def _side_sizes(tiles: pa.RecordBatch) -> list[np.ndarray]:
    return [
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    ]


def _pair_count(tiles: pa.RecordBatch) -> int:
    return np.dot(*_side_sizes(tiles))


def _best_pairs(
    tiles: pa.RecordBatch, scorer: PairScorer, limit: int | None
) -> pa.RecordBatch:
    """Score the cross-component pairs in each tile and keep the top ``limit`` pairs per left node."""
    left_sizes, right_sizes = _side_sizes(tiles)
    members = pa.concat_arrays([tiles["left"].flatten(), tiles["right"].flatten()])
    node_ids = members.field("node").to_numpy()
    labels = members.field("component").to_numpy()
    tile = np.repeat(np.arange(len(tiles)), left_sizes * right_sizes)
    left, right = np.divmod(
        np.arange(len(tile)) - tile.searchsorted(tile), right_sizes[tile]
    )
    left += (np.cumsum(left_sizes) - left_sizes)[tile]
    right += (np.cumsum(right_sizes) - right_sizes)[tile] + left_sizes.sum()

    is_mirrored = tiles["among_strays"].to_numpy(zero_copy_only=False)[tile] & (
        node_ids[left] < node_ids[right]
    )
    left, right = np.array([left, right])[
        :, (labels[left] != labels[right]) & ~is_mirrored
    ]
    scores = scorer(members.field("fingerprint"), left, right)
    candidates = np.flatnonzero(scores)
    ranked = candidates[
        np.lexsort((node_ids[right[candidates]], -scores[candidates], left[candidates]))
    ]
    best = ranked[
        np.arange(len(ranked)) - left[ranked].searchsorted(left[ranked])
        < (limit or len(ranked))
    ]
    left = left[best]
    right = right[best]
    docs = members.field("doc")
    edge_cols = {
        "node": labels[left],
        "neighbour": labels[right],
        "doc": docs.take(left),
        "other": docs.take(right),
    }
    return pa.record_batch(
        {
            "stray": node_ids[left],
            "partner": node_ids[right],
            "promise": scores[best],
            **edge_cols,
        }
    )
