import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratingsnap.llm import divergence, queries
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows
from tests.support.compare import assert_same_table, run_sql


def reference_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    """Compute source divergence from ``(lang, source, text)`` rows by brute force over source pairs and vocabulary terms."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def compute_term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q, p_by_source = compute_shares(
            sum(source_counts.values(), Counter()), vocabulary
        ), {s: compute_shares(c, vocabulary) for s, c in source_counts.items()}
        for source, p in p_by_source.items():
            pairs = {
                other: sum(
                    compute_term_divergence(p[t], p_by_source[other][t])
                    for t in vocabulary
                )
                for other in p_by_source
                if other != source
            }
            terms = {
                t: compute_term_divergence(p[t], q[t])
                for t in vocabulary
                if source_counts[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sort_rows(results)


def make_corpus(spark, rows: list[tuple]):
    labels = {"lang": [row[0] for row in rows], "source": [row[1] for row in rows]}
    return corpus(spark, [(None, row[2]) for row in rows], **labels)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows covering source skew, duplicates, a very long text, ties, sources without terms and an empty vocabulary."""
    rng = random.Random(7)
    sources = ["hot"] * 6 + [None, "", "é", "z", "😀", "￿"]
    records = [
        (rng.choice(["en", "de", None]), rng.choice(sources), generate_text(rng, 60))
        for _ in range(300)
    ]
    records += [("en", "ties", "Zed ｚ 😀 éa Éa a1b_c\0d")] * 12 + [
        ("en", "long", generate_text(rng, 200_000))
    ]
    records += [
        ("en", "mute", None),
        ("rare", "a", "one"),
        ("rare", "b", "1 2"),
        ("alone", "a", "word"),
    ]
    return records + [("de", "odd", text) for _, text in EDGE_CASE_ROWS]


def test_divergence_matches_brute_force_reference(spark, rows):
    assert sort_rows(
        divergence.compute_source_divergence(make_corpus(spark, rows)).collect()
    ) == reference_audit(rows, 10, 10)


def test_spilling_sharding_and_batch_boundaries_do_not_affect_results(
    spread_spark, rows
):
    spread_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    short_rows = [row for row in rows if row[1] != "long"]
    result_df = divergence.compute_source_divergence(
        make_corpus(spread_spark, short_rows), 2, 4, spill_counts=500, shard_counts=150
    )
    assert sort_rows(result_df.collect()) == reference_audit(short_rows, 2, 4)


def test_term_stripes_contain_document_frequency_and_per_source_counts(spark):
    rows = [("en", "a", "x x y")] * 500 + [("en", "b", "X z"), ("de", "a", "x")]
    results = divergence.build_term_stripes(
        make_corpus(spark, rows), min_documents=2
    ).collect()
    stripes = {
        (row.lang, bytes(row.term)): (row.documents, dict(zip(row.sources, row.counts)))
        for row in results
    }
    assert stripes == {
        ("en", b"x"): (501, {"a": 1000, "b": 1}),
        ("en", b"y"): (500, {"a": 500}),
    }


def test_smoothed_shares_are_exact_when_product_exceeds_int64():
    counts = [0, 9_999_999_999, 7 * 10**14 + 1]
    total = 3 * 10**15 + 7
    vocab_size = 10**9
    expected = [1 + 10**9 * (count + 2) // (total + 2 * vocab_size) for count in counts]
    assert (
        divergence.compute_smoothed_shares(
            np.array(counts), np.array(total), vocab_size
        ).tolist()
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert divergence.compute_source_divergence(make_corpus(spark, [])).collect() == []


def test_source_divergence_matches_reference_sql(spark, sample_source):
    expected = run_sql(sample_source, divergence.SOURCE_DIVERGENCE_SQL)
    assert_same_table(
        queries.source_divergence(spark, sample_source).toArrow(), expected
    )
