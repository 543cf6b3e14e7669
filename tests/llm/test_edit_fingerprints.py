import math
import random
import tracemalloc
from dataclasses import replace
from itertools import takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa

from ratingsnap.llm import edit_fingerprints as edit
from ratingsnap.llm.documents import to_keyed_texts
from ratingsnap.llm.walks import (
    ANCHORS,
    SKETCH_BITS,
    WALKS,
    anchored_walks,
    fingerprints,
    sampling_schedule,
    encode_symbols,
    generate_coin_flips,
)
from ratingsnap.workspace import SHUFFLE_CLEANUP_SETTING, materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    components,
    corpus,
    generate_text,
    sort_rows,
)


def plain_fingerprint(text: str) -> str:
    """Compute a reference fingerprint by materializing each random walk and then sampling its bits."""
    symbols = encode_symbols(text)
    coin_flips = generate_coin_flips(0)
    walks = []
    for walk in range(WALKS):
        position, emitted = 0, []
        while position < len(text):
            should_advance = (
                coin_flips[len(emitted) % len(coin_flips), symbols[position]] >> walk
                & 1
            )
            emitted.append(symbols[position])
            position += int(should_advance)
        walks.append(emitted)
    bits = ["0"] * SKETCH_BITS
    for step, bit, values in takewhile(
        lambda sample: sample[0] < max(map(len, walks)), sampling_schedule(0)
    ):
        if step < len(walks[bit // 64]):
            bits[bit] = str(values[walks[bit // 64][step]])
    return f"{int(''.join(bits), 2):0{SKETCH_BITS // 4}x}"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", f"q{text[position]}"])
            + text[position + 1 :]
        )
    return text


def replace_random_words(rng: random.Random, text: str) -> str:
    """Replace a random 2% of the words in the text."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), len(words) // 50):
        words[position] = generate_text(rng, 1)[:-1].lower()
    return " ".join(words)


def fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        1
        - 2
        * np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        / SKETCH_BITS
    )


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x"),
        (2, "\0ÿ"),
        (3, generate_text(random.Random(0), 3000)),
    ]
    result_df = corpus(spark, rows).select(
        "text", edit.fingerprint("text").alias("bits")
    )
    expected = [(text, plain_fingerprint(text or "")) for _, text in rows]
    assert sort_rows(
        result_df.selectExpr("text", edit.as_hex("bits")).collect()
    ) == sort_rows(expected)


def test_batched_fingerprints_match_reference_beyond_coin_flip_period():
    rng = random.Random(4)
    texts = [
        "",
        "x",
        "x",
        "😀é" * 3000,
        "a" * 5000,
        *(generate_text(rng, 1000) for _ in range(6)),
    ]
    assert [row.astype(">i8").tobytes().hex() for row in fingerprints(texts)] == list(
        map(plain_fingerprint, texts)
    )


def test_anchor_pruning_limits_sort_size_and_matches_full_sort(monkeypatch):
    rng, sort_sizes = random.Random(6), []
    lengths = [1, 2, *range(1000, 4000, 25), 4095, 4096, 70_000]
    texts = [
        "",
        "\0",
        "a" * 500,
        "😀é" * 200,
        *(generate_text(rng, length)[:length] for length in lengths),
    ]

    def sort_spy(values, sort=np.sort):
        sort_sizes.append(len(values))
        return sort(values)

    monkeypatch.setattr(np, "sort", sort_spy)
    actual = anchored_walks(texts)
    assert max(sort_sizes) < 2000
    monkeypatch.setattr(
        "ratingsnap.llm.walks._contenders",
        lambda hashes, probes: np.arange(len(hashes)),
    )
    assert np.array_equal(actual, anchored_walks(texts))


def test_similarity_decreases_with_edit_distance_and_covers_full_text():
    rng = random.Random(9)
    texts = [generate_text(rng, 400) for _ in range(30)]

    def mean_similarity(edited_texts) -> float:
        return fingerprint_similarity(
            fingerprints(texts), fingerprints(edited_texts)
        ).mean()

    similarity_1, similarity_10, similarity_100 = (
        mean_similarity(apply_random_edits(rng, text, num_edits) for text in texts)
        for num_edits in (1, 10, 100)
    )
    assert similarity_1 > 0.95 and similarity_1 > similarity_10 > similarity_100
    assert mean_similarity(f"q{text}" for text in texts) > 0.9
    assert (
        0.7
        < mean_similarity(
            text[: len(text) * 3 // 4] + generate_text(rng, 100) for text in texts
        )
        < 0.85
    )
    assert mean_similarity(texts[::-1]) < 0.25


def test_screening_full_tile_of_ambiguous_pairs_uses_bounded_memory():
    walks = np.random.default_rng(0).integers(-(2**63), 2**63, (256, WALKS)).tolist()
    anchor_fields = {"bands": [1] * (ANCHORS // 4), "places": [0] * (ANCHORS // 8)}
    features = pa.array(
        [
            {"walks": doc_walks, "n_chars": 1000 << i % 2, **anchor_fields}
            for i, doc_walks in enumerate(walks)
        ]
    )
    left, right = np.divmod(np.arange(256 * 256), 256)
    tracemalloc.start()
    try:
        scores = edit.build_link_rule().screen(features, left, right)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        scores
        == np.where(left == right, 1, (left % 2 == right % 2) * ANCHORS / (ANCHORS + 1))
    ).all()
    assert peak_bytes < 32 << 20


def test_linking_cleans_up_shuffle_files(spread_spark):
    def get_shuffle_ids_on_disk() -> set[str]:
        local_dirs = (
            spread_spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path.name.split("_")[1]
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    texts_df = to_keyed_texts(corpus(spread_spark, EDGE_CASE_ROWS))
    fingerprint_cols = edit.fingerprint("text").alias("fingerprint"), edit.anchors(
        "text"
    ).alias("anchors")
    fingerprints_df = materialize_as_table(texts_df.select("doc", *fingerprint_cols))
    shuffle_ids_before = get_shuffle_ids_on_disk()
    linked_df = edit.link_fingerprints(
        fingerprints_df, texts_df, edit.build_link_rule()
    )
    # Cleanup is asynchronous, so shuffle files from the last step may still exist.
    assert len(get_shuffle_ids_on_disk() - shuffle_ids_before) <= 2
    assert (
        linked_df.count() == len(EDGE_CASE_ROWS)
        and spread_spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_lsh_banding_matches_all_pairs_clustering(spread_spark):
    rng = random.Random(10)
    originals = [generate_text(rng, rng.randint(200, 900)) for _ in range(40)]
    texts = originals + [
        apply_random_edits(rng, text, num_edits)
        for num_edits in (0, 1, 3)
        for text in originals
    ]
    results = edit.find_near_duplicates(
        corpus(spread_spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    generated_results = sorted(
        row for row in results if row.doc_id is not None and row.doc_id < len(texts)
    )

    expected = components(
        fingerprints(texts),
        lambda left, right: fingerprint_similarity(left, right) >= edit.MIN_SIMILARITY,
    )
    assert [row.class_id for row in generated_results] == expected
    assert (
        np.mean([row.class_id == row.doc_id % 40 for row in generated_results[80:]])
        >= 0.95
    )
    assert (
        all(row.edits <= (0, 0, 1, 3)[row.doc_id // 40] for row in generated_results)
        and generated_results[80].edits == 1
    )
    edge_case_results = [
        (row.doc_id, row.class_id) for row in results if row not in generated_results
    ]
    assert sort_rows(edge_case_results) == sort_rows(
        (doc_id, doc_id if text else 9001) for doc_id, text in EDGE_CASE_ROWS
    )


def test_detects_near_duplicates_with_two_percent_word_edits_across_lengths(spark):
    rng = random.Random(12)
    docs_per_length = {500: 30, 1500: 30, 5000: 30, 15_000: 30, 100_000: 10, 300_000: 4}
    lengths = np.repeat(list(docs_per_length), list(docs_per_length.values()))
    originals = [generate_text(rng, length // 5)[:length] for length in lengths]
    texts = originals + [replace_random_words(rng, text) for text in originals]
    results = sorted(
        edit.find_near_duplicates(corpus(spark, list(enumerate(texts)))).collect()
    )
    cluster_ids = np.array([row.class_id for row in results]).reshape(2, -1)
    assert all(row.edits < 0.04 * len(text) for row, text in zip(results, texts))

    recall = {
        length: float(np.mean((cluster_ids[0] == cluster_ids[1])[lengths == length]))
        for length in docs_per_length
    }
    assert min(recall.values()) >= 0.9, recall
    assert cluster_ids[0].tolist() == list(range(len(originals)))


def test_shared_segments_link_only_within_edit_distance_limit(spark):
    rng = random.Random(13)
    passages = [generate_text(rng, 300) for _ in range(8)]
    texts = [
        " ".join(passages),
        " ".join(passages[::-1]),
        " ".join([generate_text(rng, 150), *passages]),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (3, texts[1])]
    result_df = edit.find_near_duplicates(corpus(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert sort_rows(result_df.collect()) == [(0, 0), (1, 1), (2, 0), (2, 0), (3, 1)]


def measure_linking_cost(spark, texts: list[str]) -> tuple[int, int, int]:
    """Return the number of clusters, fingerprint comparisons and full-text comparisons."""
    texts_df = to_keyed_texts(corpus(spark, list(enumerate(texts))))
    rule = edit.build_link_rule()
    fingerprint_comparisons = spark.sparkContext.accumulator(0)
    text_comparisons = spark.sparkContext.accumulator(0)
    instrumented_rule = replace(
        rule,
        screen=lambda features, left, right: fingerprint_comparisons.add(len(left))
        or rule.screen(features, left, right),
        confirm=lambda left, right: text_comparisons.add(1)
        or rule.confirm(left, right),
    )
    fingerprints_df = texts_df.select(
        "doc",
        edit.fingerprint("text").alias("fingerprint"),
        edit.anchors("text").alias("anchors"),
    )
    num_clusters = (
        edit.link_fingerprints(
            materialize_as_table(fingerprints_df), texts_df, instrumented_rule
        )
        .select("leader")
        .distinct()
        .count()
    )
    return num_clusters, fingerprint_comparisons.value, text_comparisons.value


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(spark):
    rng = random.Random(14)
    original = generate_text(rng, 1000)
    num_clusters, fingerprint_comparisons, text_comparisons = measure_linking_cost(
        spark, [replace_random_words(rng, original) for _ in range(3000)]
    )
    assert (
        num_clusters == 1
        and fingerprint_comparisons < 10 * 3000
        and text_comparisons < 1.5 * 3000
    )


def test_documents_with_reordered_passages_are_rarely_compared(spark):
    rng = random.Random(15)
    passages = [generate_text(rng, 45) for _ in range(12)]
    texts = [" ".join(rng.sample(passages, len(passages))) for _ in range(1000)]
    num_clusters, fingerprint_comparisons, text_comparisons = measure_linking_cost(
        spark, texts
    )
    assert (
        num_clusters > 900
        and fingerprint_comparisons < 0.03 * math.comb(len(texts), 2)
        and text_comparisons < 10
    )


def test_similar_fingerprints_in_sample_data_share_a_cluster(spark, sample_source):
    results = edit.find_near_duplicates(
        spark.read.parquet(f"{sample_source}/documents.parquet")
    ).collect()
    cluster_by_fingerprint = {row.fingerprint: row.class_id for row in results}
    fingerprint_matrix = np.array(
        [
            np.frombuffer(bytes.fromhex(hex_fingerprint), np.int64)
            for hex_fingerprint in cluster_by_fingerprint
        ]
    )
    left, right = np.nonzero(
        np.triu(
            fingerprint_similarity(fingerprint_matrix[:, None], fingerprint_matrix)
            >= edit.MIN_SIMILARITY,
            1,
        )
    )
    labels = np.array(list(cluster_by_fingerprint.values()))
    assert len(left) > 20 and np.mean(labels[left] == labels[right]) >= 0.9


def test_empty_input_returns_no_rows(spark):
    assert edit.find_near_duplicates(corpus(spark, [])).collect() == []
