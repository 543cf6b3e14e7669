"""Near-duplicate detection using document fingerprints whose Hamming distance tracks the texts' edit distance.

Fingerprint bits come from :mod:`ratingsnap.llm.walks`. An LSH band is a subset of them: some 16-bit quarters of one
full-text walk, or four anchored walks with their approximate anchor positions. Documents are compared only if an entire
band matches. They are linked if their full-text walks are similar, or if their anchored walks are similar and their
exact edit distance is small.
"""

from functools import partial, reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import slices, small_batches
from ratingsnap.llm.documents import to_keyed_texts
from ratingsnap.llm.edit_distance import bounded_edit_distance, is_within_edit_distance
from ratingsnap.llm.verified_linking import (
    LinkRule,
    compare_texts,
    with_verified_leaders,
)
from ratingsnap.llm.walks import (
    ANCHORS,
    SKETCH_BITS,
    POSITIONS,
    WALKS,
    anchored_walks,
    fingerprints,
)
from ratingsnap.operators.joins import skew_join
from ratingsnap.workspace import materialize_as_table, short_lived_shuffles

BAND_BITS = 32
# Unrelated texts score far below this threshold; copies with a few edits score above it.
MIN_SIMILARITY = 0.5
# Maximum edits per character of the longer text. Changing one word in fifty gives about 0.02.
MAX_EDIT_RATIO = 0.1

_WALK_BATCH_BYTES = 48 << 20
_ANCHOR_BATCH_BYTES = 4 << 20
_ALIGNMENT_BATCH_SIZE = 2048
_ANCHORED_BANDS = ANCHORS // 4
_ANCHORS_TYPE = "struct<bands: array<bigint>, places: array<bigint>, n_chars: bigint>"
# Number of position zones a band distinguishes. Boundaries are staggered per anchor, so a small shift crosses few.
_ZONES = 8
# At any length, a copy with one word in fifty changed matches on about seven in eight anchored walks.
_MIN_MATCHING_ANCHORS = ANCHORS // 2
# An anchor in a repeated passage moves to the next occurrence when the first is edited.
_MAX_DISPLACED_ANCHORS = ANCHORS // 8


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute the full-text fingerprint as one 64-bit integer per walk. Null or empty text yields all zeros."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            fingerprints((text.as_py() or "" for text in chunk), seed)
            for chunk in slices(texts, _WALK_BATCH_BYTES)
        ]
        return _to_list_array(np.concatenate(results))

    return F.arrow_udf(apply, "array<bigint>")(text)


def anchors(text: Column | str, seed: int = 0) -> Column:
    """Compute a text's anchored-walk ``bands``, anchor positions (``places``) and ``n_chars``. Null counts as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = (
            chunk.fill_null("").to_pylist()
            for chunk in slices(texts, _ANCHOR_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [_compute_anchor_bands(chunk, seed) for chunk in chunks]
        )

    return F.arrow_udf(apply, _ANCHORS_TYPE)(text)


def fingerprint_similarity(one: str, other: str) -> str:
    """Build SQL for the fraction of steps on which two fingerprints' walks match, from 0 for unrelated texts to 1."""
    hamming_distance = " + ".join(
        f"bit_count({one}[{walk}] ^ {other}[{walk}])" for walk in range(WALKS)
    )
    return f"greatest(0D, 1 - 2 * ({hamming_distance}) / {SKETCH_BITS})"


def as_hex(column: str) -> str:
    """Build SQL that formats a fingerprint as a lowercase hex string."""
    return (
        f"lower(array_join(transform({column}, bits -> lpad(hex(bits), 16, '0')), ''))"
    )


def build_link_rule(
    min_likeness: float = MIN_SIMILARITY,
    band_bits: int = BAND_BITS,
    max_edit_share: float = MAX_EDIT_RATIO,
) -> LinkRule:
    """Build a rule that links documents by fingerprint similarity or edit distance.

    ``min_likeness`` is the similarity threshold for full-text walks, and ``max_edit_share`` is the maximum number of
    edits per character of the longer text. A full-text band is any combination of a walk's four quarters totalling
    ``band_bits``. Edit distance is computed only when at least half the anchored walks match and few of those matches
    are further apart than the allowed edits could explain.
    """
    if band_bits not in (16, 32, 48):
        raise ValueError("a band holds 16, 32 or 48 bits")
    band_specs = enumerate(
        product(combinations(range(0, 64, 16), band_bits // 16), range(WALKS))
    )
    full_text_keys = [
        _band_key_sql(band_id, f"fingerprint.walks[{walk}]", shifts)
        for band_id, (shifts, walk) in band_specs
    ]
    anchor_keys = [
        f"xxhash64({band}, fingerprint.bands[{band}])"
        for band in range(_ANCHORED_BANDS)
    ]
    return LinkRule(
        cells=f"array({', '.join(anchor_keys + full_text_keys)})",
        hub_cells=f"array({', '.join(anchor_keys + full_text_keys[:WALKS])})",
        screen=partial(
            _score_candidate_pairs, min_likeness, band_bits // 16, max_edit_share
        ),
        confirm=lambda one, other: is_within_edit_distance(
            one, other, _edit_limit(max_edit_share, one, other)
        ),
    )


def link_fingerprints(
    fingerprints_df: DataFrame, texts_df: DataFrame, rule: LinkRule
) -> DataFrame:
    """Cluster materialized ``doc`` and ``fingerprint`` rows, replacing ``anchors`` with ``n_chars`` and ``leader``.

    ``leader`` is the smallest ``doc`` in the row's connected component.
    """
    features_df = fingerprints_df.withColumn(
        "fingerprint", F.expr("struct(doc.content, fingerprint AS walks, anchors.*)")
    )
    with small_batches(texts_df.sparkSession), short_lived_shuffles(
        texts_df.sparkSession
    ):
        linked_df = with_verified_leaders(features_df.drop("anchors"), texts_df, rule)
    return linked_df.withColumns(
        {
            "n_chars": F.col("fingerprint.n_chars"),
            "fingerprint": F.col("fingerprint.walks"),
        }
    )


def find_near_duplicates(
    docs: DataFrame,
    min_likeness: float = MIN_SIMILARITY,
    max_edit_share: float = MAX_EDIT_RATIO,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint``, ``class_id`` and ``edits`` for each input row.

    ``class_id`` is the smallest id in the cluster, and ``edits`` is the exact edit distance to that document. ``edits``
    is null if it exceeds the ``max_edit_share`` limit, which can happen for similarity-based or transitive links.
    Identical texts, including null and empty ones, have identical fingerprints, and long texts are not truncated.
    Duplicate rows get identical results, and null ids sort last. Other columns are ignored; empty input returns no rows.
    """
    texts_df = to_keyed_texts(docs)
    feature_cols = fingerprint("text", seed).alias("fingerprint"), anchors(
        "text", seed
    ).alias("anchors")
    with small_batches(docs.sparkSession):
        fingerprints_df = materialize_as_table(texts_df.select("doc", *feature_cols))
    rule = build_link_rule(min_likeness, max_edit_share=max_edit_share)
    linked_df = materialize_as_table(link_fingerprints(fingerprints_df, texts_df, rule))
    pairs_df = materialize_as_table(
        linked_df.filter("doc != leader")
        .selectExpr("doc", "leader AS other")
        .distinct()
    )

    def compute_distance(one: str, other: str) -> int | None:
        return bounded_edit_distance(
            one, other, _edit_limit(max_edit_share, one, other)
        )

    return skew_join(
        linked_df,
        compare_texts(pairs_df, texts_df, compute_distance, "int"),
        ["doc"],
        "left",
    ).selectExpr(
        "doc.doc_id",
        f"{as_hex('fingerprint')} AS fingerprint",
        "leader.doc_id AS class_id",
        "IF(doc = leader, 0, result) AS edits",
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, reinterpreting each row's bytes as 64-bit integers."""
    values = matrix.view("<i8")
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def _field_to_matrix(described: pa.StructArray, name: str, dtype: str) -> np.ndarray:
    return (
        described.field(name)
        .flatten()
        .to_numpy()
        .view(dtype)
        .reshape(len(described), -1)
    )


def _compute_anchor_bands(texts: list[str], seed: int) -> pa.StructArray:
    """Compute each text's bands, anchor positions and length. An anchor uses two band bytes: its walk bits and zone."""
    bits, positions = anchored_walks(texts, seed)
    zone_width = POSITIONS // _ZONES
    zones = (positions + np.arange(ANCHORS) * 13 % zone_width) // zone_width
    lengths = pa.array(map(len, texts), pa.int64())
    columns = (
        _to_list_array((zones << 8 | bits).astype("<u2")),
        _to_list_array(positions),
        lengths,
    )
    return pa.StructArray.from_arrays(columns, ["bands", "places", "n_chars"])


def _band_key_sql(band_id: int, walk_expr: str, shifts: tuple[int, ...]) -> str:
    """Build SQL that packs ``band_id`` and the selected 16-bit quarters of ``walk_expr`` into one key."""
    quarters = (f"shiftright({walk_expr}, {shift}) & 65535" for shift in shifts)
    return reduce(
        lambda acc, quarter: f"shiftleft({acc}, 16) | {quarter}",
        quarters,
        f"{band_id}L",
    )


def _edit_limit(max_edit_share: float, one: str, other: str) -> int:
    return int(max_edit_share * max(len(one), len(other)))


def _score_candidate_pairs(
    min_likeness: float,
    quarters: int,
    max_edit_share: float,
    described: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Score each pair: 0 if no band matches, 1 if the full-text walks are similar, otherwise its anchor match score."""
    walks = _field_to_matrix(described, "walks", "<u8")
    bands = _field_to_matrix(described, "bands", "<u8")
    diff_bits = walks[left] ^ walks[right]
    equal_quarters = np.bitwise_count((diff_bits.view("<u2") == 0).view("<u4"))
    shares_band = (equal_quarters >= quarters).any(axis=1) | (
        bands[left] == bands[right]
    ).any(axis=1)
    is_similar = (
        1 - 2 * np.bitwise_count(diff_bits).sum(axis=1) / SKETCH_BITS >= min_likeness
    )
    scores = (shares_band & is_similar).astype(float)
    unresolved = np.flatnonzero(shares_band & ~is_similar)
    for start in range(0, len(unresolved), _ALIGNMENT_BATCH_SIZE):
        indices = unresolved[start : start + _ALIGNMENT_BATCH_SIZE]
        scores[indices] = _score_anchor_matches(
            max_edit_share, described, left[indices], right[indices]
        )
    return scores


def _score_anchor_matches(
    max_edit_share: float, described: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the fraction of anchored walks that match at compatible positions, scaled to stay just below 1.

    A pair scores 0 if too few anchors match, too many are displaced, or the text lengths differ too much. Aligning two
    anchors takes at least as many edits as the difference in prefix lengths plus the difference in suffix lengths.
    """
    bits = _field_to_matrix(described, "bands", "u1")[:, ::2]
    lengths = described.field("n_chars").to_numpy()[:, None]
    left_pos, right_pos = (
        _field_to_matrix(described, "places", "u1")[side] * lengths[side] / POSITIONS
        for side in (left, right)
    )
    max_length = np.maximum(lengths[left], lengths[right])
    length_diff = lengths[left] - lengths[right]
    shifts = left_pos - right_pos
    is_match = bits[left] == bits[right]
    within_limit = (
        np.abs(shifts) + np.abs(length_diff - shifts)
        <= (max_edit_share + 2 / POSITIONS) * max_length
    )
    num_aligned = (is_match & within_limit).sum(axis=1)
    num_displaced = (is_match & ~within_limit).sum(axis=1)
    similar_length = (np.abs(length_diff) <= max_edit_share * max_length).ravel()
    return (
        (
            similar_length
            & (num_aligned >= _MIN_MATCHING_ANCHORS)
            & (num_displaced <= _MAX_DISPLACED_ANCHORS)
        )
        * num_aligned
        / (ANCHORS + 1)
    )
