"""Near-duplicate detection using SimHash and a table of Hamming distances to pivot fingerprints.

By the triangle inequality, fingerprints at most ``k`` bits apart differ by at most ``k`` in their distance to any
pivot. Candidate pairs that differ by more for any pivot are pruned, and the remaining pairs are verified exactly.

The distances also define the buckets used to generate candidates. The first pivot is zero, and the next 32 each set a
disjoint pair of bits. The distance to such a pivot, minus the distance to zero, depends only on those two bits. If
these pivots are split into ``k + 3`` groups, a near-duplicate pair matches on at least three whole groups, so each
combination of three forms a bucket key. Requiring more matching groups gives more buckets with longer keys, which
keeps random collisions rare in a very large corpus.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.literals import literal_list
from ratingsnap.llm.batches import map_values
from ratingsnap.llm.documents import DOC_KEY_TYPE, to_keyed_rows, to_keyed_texts, let
from ratingsnap.llm.linking import TILE_SIDE, PairTest, with_representatives
from ratingsnap.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# At distance 2, 3 groups give 10 bucket keys of about 27 bits, and 6 give 28 of about 36 bits. Results are the same.
MATCHING_GROUPS = 3

_BUCKET_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
_RANDOM_PIVOTS = [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(15)]
PIVOTS = [0, *_BUCKET_PIVOTS, *_RANDOM_PIVOTS]

_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text: each bit is set if over half of the shingle hashes set it.

    A-Z are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is treated as one
    shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(shingle_size)
            )
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
    agreeing_groups: int = MATCHING_GROUPS,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. Texts are never
    truncated; null and empty texts have a fingerprint of zero and are linked as usual. Duplicate rows get identical
    results. ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input gives empty output.
    """
    return link_fingerprints(
        _compute_fingerprints(docs, shingle_words),
        max_distance,
        tile_side,
        agreeing_groups,
    ).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    agreeing_groups: int = MATCHING_GROUPS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the other columns.
    """
    components = link_fingerprints(
        _compute_fingerprints(docs, shingle_words),
        max_distance,
        agreeing_groups=agreeing_groups,
    )
    representatives = components.filter("doc = leader").select("doc").distinct()
    # Cast to the exact type of the stored keys so the join can reuse the window's shuffle of the texts.
    keyed = to_keyed_rows(docs).withColumn("doc", F.col("doc").cast(DOC_KEY_TYPE))
    with_tiebreaker = keyed.withColumn(
        "rest", F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = with_tiebreaker.selectExpr(
        "*", "row_number() OVER (PARTITION BY doc ORDER BY rest) AS copy"
    ).filter("copy = 1")
    return deduplicated.join(representatives, "doc").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_values(
        F.col("text").cast("binary"),
        partial(simhash, shingle_words=shingle_words),
        "bigint",
    )
    return materialize_as_table(
        to_keyed_texts(docs).select("doc", fingerprint.alias("fingerprint"))
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    tile_side: int = TILE_SIDE,
    agreeing_groups: int = MATCHING_GROUPS,
) -> DataFrame:
    """Add ``leader``, the smallest ``doc`` in the connected component, to rows of ``doc`` and 64-bit ``fingerprint``."""
    if (
        agreeing_groups < 1
        or not 0 <= max_distance <= len(_BUCKET_PIVOTS) - agreeing_groups
    ):
        raise ValueError(
            f"cannot search at a distance of {max_distance} bits with {agreeing_groups} agreeing groups"
        )
    make_pair_test = partial(_within_distance, max_distance)
    return with_representatives(
        fingerprints,
        _with_pivot_distances,
        _bucket_keys_sql(max_distance, agreeing_groups),
        make_pair_test,
        tile_side,
    )


def _with_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    pivots_sql = literal_list(np.array(PIVOTS, np.uint64).view(np.int64).tolist())
    distances_sql = f"transform(array({pivots_sql}), pivot -> tinyint(bit_count(fingerprint ^ pivot)))"
    return fingerprints.selectExpr("*", f"{distances_sql} AS distances")


def _bucket_keys_sql(max_distance: int, agreeing_groups: int) -> str:
    num_groups = max_distance + agreeing_groups
    coordinates_sql = f"transform(sequence(first, {len(_BUCKET_PIVOTS)}, {num_groups}), pivot -> distances[pivot] - distances[0])"
    group_hashes_sql = f"transform(sequence(1, {num_groups}), first -> xxhash64(first, {coordinates_sql}))"
    group_combinations = combinations(
        (f"groups[{group}]" for group in range(num_groups)), agreeing_groups
    )
    keys_sql = ", ".join(
        f"xxhash64({', '.join(combination)})" for combination in group_combinations
    )
    return let("groups", group_hashes_sql, f"array({keys_sql})")


def _within_distance(max_distance: int, members: pa.StructArray) -> PairTest:
    pivot_distances = (
        members.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
    )
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        differing_bits = fingerprints[left[is_match]] ^ fingerprints[right[is_match]]
        is_match[is_match] = np.bitwise_count(differing_bits) <= max_distance
        return is_match

    return verify_pairs
