import random
import zlib

import numpy as np
import pytest

from ratingsnap.llm import quality
from ratingsnap.llm.quality import POOLING, SHRINKAGE, score_documents, text_statistics
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(300)]
    return [
        (n, text, 1) if n % 4 else (n, TEXT_CORRUPTIONS[n % 3](text.split()), 0)
        for n, text in enumerate(texts)
    ]


def make_labels_df(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int")


def test_scores_match_reference_formula_and_ignore_unusable_labels(spark, examples):
    rows = (
        [row[:2] for row in examples]
        + EDGE_CASE_ROWS
        + [(9100, generate_text(random.Random(0), 200_000))]
    )
    # Flip the held-out labels and add conflicting and invalid ones. None of these should affect training.
    label_rows = [
        (n, 1 - label if is_held_out(n) else label) for n, _, label in examples
    ]
    label_rows += [
        *label_rows[:9],
        (9004, 0),
        (9004, 1),
        (9005, None),
        (9003, 7),
        (None, 1),
        (77777, 0),
    ]
    actual = score_documents(
        corpus(spark, rows), make_labels_df(spark, label_rows)
    ).collect()

    train_set = [
        (text_statistics(text), label)
        for n, text, label in examples
        if not is_held_out(n)
    ]
    classes = [
        np.array([features for features, label in train_set if label == class_label])
        for class_label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(train_set)
    diagonal_cov = np.diag(np.vstack(classes).var(axis=0) + 1e-4)

    def log_joint(features: np.ndarray, samples: np.ndarray) -> float:
        blended_cov = (1 - POOLING) * np.cov(
            samples.T, bias=True
        ) + POOLING * pooled_cov
        covariance = (1 - SHRINKAGE) * blended_cov + SHRINKAGE * diagonal_cov
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = centered @ np.linalg.solve(covariance, centered)
        return (
            np.log(len(samples) + 1)
            - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_joints = [
        [log_joint(text_statistics(text or ""), samples) for samples in classes]
        for _, text in rows
    ]
    expected = sorted(
        (str(row[0]), np.exp(pos - np.logaddexp(neg, pos)))
        for row, (neg, pos) in zip(rows, log_joints)
    )
    scores = sorted((str(row.doc_id), row.score) for row in actual)
    assert [score for _, score in scores] == pytest.approx(
        [score for _, score in expected], abs=1e-6
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in actual
    )


def test_filter_preserves_clean_rows_and_drops_corrupted_rows(spark, examples):
    docs = corpus(spark, [row[:2] for row in examples])
    model = quality.fit(
        quality.extract_features(docs),
        make_labels_df(spark, [(n, label) for n, _, label in examples[:150]]),
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.filter("doc_id % 4 != 0").collect()
    )


@pytest.mark.parametrize(("marks", "prior"), [([], 1 / 2), ([(9002, 1)], 2 / 3)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    actual = score_documents(
        corpus(spark, EDGE_CASE_ROWS), make_labels_df(spark, marks)
    ).collect()
    assert [row.score for row in actual] == pytest.approx([prior] * len(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(corpus(spark, []), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )
