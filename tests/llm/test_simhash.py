import random
import re

import pytest
import xxhash

from ratingsnap.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    components,
    corpus,
    generate_text,
    sort_rows,
)
from tests.support.tables import get_final_plan, count_shuffled_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicates() -> list[tuple]:
    rng, texts = random.Random(1), []
    for _ in range(6):
        words = generate_text(rng, 400).split()
        texts += [
            " ".join(word for word in words if rng.random() > 0.003) for _ in range(8)
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "text", ["", " \t", "One", "one TWO", "a b c d", "É é\xa0x\x1cy\vz\fw", "long"]
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    text = generate_text(random.Random(0), 70_000) if text == "long" else text
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "tile_side", "groups"),
    [(2, 256, 3), (2, 4, 3), (4, 16, 3), (2, 256, 6)],
)
def test_pivot_search_matches_all_pairs_comparison(
    spread_spark, max_distance, tile_side, groups
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(
            range(rng.choice([12, 64])), rng.randint(0, max_distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [
        (doc, value - (value >> 63 << 64)) for doc, value in enumerate(fingerprints)
    ]
    df = spread_spark.createDataFrame(signed_rows, "doc long, fingerprint long")
    actual = (
        link_fingerprints(df, max_distance, tile_side, groups)
        .select("doc", "leader")
        .collect()
    )
    expected = components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert sort_rows(actual) == sort_rows(enumerate(expected))


def test_shuffle_size_is_subquadratic_for_large_near_duplicate_group(spread_spark):
    # These fingerprints differ only in the bits of the first pivot group, so they share several cells.
    fingerprint_expr = " + ".join(
        f"shiftleft(id >> {2 * pair} & 3, {10 * pair})" for pair in range(6)
    )
    df = spread_spark.range(4096).selectExpr(
        "id AS doc", f"{fingerprint_expr} AS fingerprint"
    )
    leaders = set()

    def collect_leaders() -> None:
        leaders.update(
            row.leader for row in link_fingerprints(df, 2, tile_side=32).collect()
        )

    assert count_shuffled_rows(spread_spark, collect_leaders) < 4096 * 4096 / 32
    assert leaders == {0}


def test_groups_match_brute_force_with_edge_case_rows(spark):
    long_row = 5000, generate_text(random.Random(2), 150_000)
    rows = sorted(
        [*generate_near_duplicates(), long_row, *EDGE_CASE_ROWS],
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    leaders = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 2)
    expected = [
        (row[0], f"{value:016x}", rows[leader][0])
        for row, value, leader in zip(rows, fingerprints, leaders)
    ]
    docs = corpus(spark, rows)
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        rows[leader] for leader in set(leaders)
    )
    assert len(set(leaders)) < len(set(fingerprints))


def test_drop_near_duplicates_shuffles_texts_once(spread_spark):
    docs = spread_spark.range(20).selectExpr("id AS doc_id", "string(id % 7) AS text")
    assert (
        get_final_plan(drop_near_duplicates(docs)).split("Range (")[0].count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
