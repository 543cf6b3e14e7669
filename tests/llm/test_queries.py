"""Test the built-in corpus queries on the sample tables against reference implementations and held-out labels."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratingsnap.llm import queries
from tests.llm import test_line_dedup, test_pii, test_secret_scan
from tests.llm.corpus import sort_rows
from tests.support.compare import assert_same_table, run_sql, sorted_rows
from tests.support.tables import get_final_plan


@pytest.fixture(scope="module")
def texts(sample_source) -> list[tuple]:
    return sorted_rows(
        run_sql(sample_source, "SELECT doc_id, coalesce(text, '') FROM documents")
    )


def test_exact_dedup_matches_sql(spark, sample_source):
    expected = run_sql(sample_source, queries.EXACT_DEDUP_SQL)
    assert_same_table(queries.exact_dedup(spark, sample_source).toArrow(), expected)


def test_line_dedup_matches_sql_and_sliding_window_reference(
    spark, sample_source, texts
):
    actual = queries.line_dedup(spark, sample_source).toArrow()
    assert sorted_rows(
        actual.drop(["removed_runs"])
    ) == test_line_dedup.reference_dedup(texts, min_lines=1)
    assert_same_table(actual, run_sql(sample_source, queries.LINE_DEDUP_SQL))


@pytest.mark.parametrize(
    ("query", "plain"),
    [(queries.secret_scan, test_secret_scan), (queries.pii_scan, test_pii)],
)
def test_scan_matches_regex_reference(spark, sample_source, texts, query, plain):
    expected = sort_rows(plain.plain_report(*row) for row in texts)
    assert (
        sort_rows(
            row[: len(expected[0])] for row in query(spark, sample_source).collect()
        )
        == expected
    )


def test_token_digests_match_reference_tokenizer(spark, sample_source, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(
        queries.bpe_round_trip(spark, sample_source).collect()
    ) == sort_rows(expected)


def test_mixture_meets_targets_including_fitted_topics(spark, sample_source):
    plan = queries.source_mixing(spark, sample_source).collect()
    for dim in ("source", "lang", "topic"):
        corpus_tokens, sampled_tokens = Counter(), Counter()
        for row in plan:
            corpus_tokens[row[dim]] += row.n_tokens
            sampled_tokens[row[dim]] += row.n_tokens * row.rate
        scale = (
            corpus_tokens.total()
            / 2
            / sum(tokens**0.5 for tokens in corpus_tokens.values())
        )
        assert dict(sampled_tokens) == pytest.approx(
            {level: scale * tokens**0.5 for level, tokens in corpus_tokens.items()}
        )


def test_quality_model_accuracy_on_held_out_labels(spark, sample_source):
    labels = dict(
        sorted_rows(run_sql(sample_source, "SELECT doc_id, quality FROM labels"))
    )
    held_out_rows = [
        row
        for row in queries.quality_scores(spark, sample_source).collect()
        if row.held_out
    ]
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in held_out_rows
                if row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_license_scan_avoids_shuffles_and_python_udfs(spark, sample_source):
    result_df = queries.license_scan(spark, sample_source)
    assert not any(
        node in get_final_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert {"none", "permissive", "copyleft"} <= {
        row.category for row in result_df.collect()
    }
