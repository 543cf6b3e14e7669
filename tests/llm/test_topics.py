import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ratingsnap.llm import topics
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows

SUBJECTS = ("law", "sport", "food", "music")


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic corpus where two thirds of the words are language-specific and the rest subject-specific."""
    rng = random.Random(16)
    rows = []
    langs = []
    subjects = []
    for doc_id in range(1200):
        lang = rng.choice(["en", "en", "de"])
        subject = rng.choice(SUBJECTS)
        stems = rng.choices([lang, lang, subject], k=rng.choice([60, 200, 2000]))
        rows.append(
            (
                doc_id,
                " ".join(
                    stem + "x" * int(rng.paretovariate(0.7) % 40) for stem in stems
                ),
            )
        )
        langs.append(lang)
        subjects.append(subject)
    return corpus(spark, rows, lang=langs, subject=subjects)


def test_fit_on_small_sample_separates_subjects_across_languages(planted):
    model = topics.fit(planted, topics=len(SUBJECTS), sample_documents=200)
    counts_by_topic = defaultdict(Counter)
    for topic, subject in planted.select(model.topic(), "subject").collect():
        counts_by_topic[topic][subject] += 1
    assert (
        sum(max(subject_counts.values()) for subject_counts in counts_by_topic.values())
        >= 0.97 * 1200
    )


def test_fit_is_invariant_to_row_order_ids_and_duplicates(planted):
    shuffled_df = (
        planted.union(planted.limit(400))
        .selectExpr("-doc_id AS doc_id", "lang", "text")
        .repartition(7)
    )
    model, shuffled_model = (
        topics.fit(docs_df, sample_documents=100) for docs_df in (planted, shuffled_df)
    )
    assert (model.centres == shuffled_model.centres).all() and len(
        model.centres
    ) == topics.TOPICS


def test_model_parameters_match_full_corpus_reference_in_any_row_order(spark):
    # Synthetic documents on four subjects, one of them rare. The first 40 documents each have a unique language.
    rng, num_docs = random.Random(17), 5000
    langs = np.array(
        [f"rare{i}" if i < 40 else rng.choice(["en", "de"]) for i in range(num_docs)]
    )
    subjects = np.array(rng.choices(SUBJECTS, [30, 30, 30, 1], k=num_docs))
    doc_tokens = [
        [stem + "x" * rng.randrange(12) for stem in ["the", subject] * 40]
        for subject in subjects
    ]
    docs_df = corpus(
        spark, list(enumerate(map(" ".join, doc_tokens))), lang=langs.tolist()
    )
    model = topics.fit(docs_df, topics=len(SUBJECTS))
    assert set(model.shares) == set(model.closeness) == set(langs)

    doc_buckets = [
        [xxhash.xxh3_64_intdigest(token.encode()) % 1024 for token in tokens]
        for tokens in doc_tokens
    ]
    term_freqs = np.array(
        [np.bincount(buckets, minlength=1024) / len(buckets) for buckets in doc_buckets]
    )
    diversity = 1 / (term_freqs**2).sum(axis=1)
    sizes = np.array([len(" ".join(tokens)) + 1 for tokens in doc_tokens])
    mean_tf = {
        lang: np.average(term_freqs[langs == lang], 0, diversity[langs == lang] ** 2)
        for lang in set(langs)
    }
    assert all(
        model.shares[lang] == pytest.approx(tf, abs=1e-9)
        for lang, tf in mean_tf.items()
    )

    residuals = np.array(
        [
            (tf - mean_tf[lang]) / np.sqrt(mean_tf[lang] + 1 / 1024)
            for tf, lang in zip(term_freqs, langs)
        ]
    )
    residuals /= np.maximum(np.linalg.norm(residuals, axis=1, keepdims=True), 1e-6)
    for subject in SUBJECTS:
        centroid = residuals[subjects == subject].sum(axis=0)
        assert (
            np.abs(model.centres - centroid / np.linalg.norm(centroid))
            .max(axis=1)
            .min()
            < 1e-5
        )
    for lang in ("en", "de"):
        similarities = residuals[langs == lang] @ model.centres.T
        weights = sizes[langs == lang]
        means = np.average(similarities, 0, weights)
        stddevs = np.sqrt(np.average((similarities - means) ** 2, 0, weights))
        assert model.closeness[lang] == pytest.approx(
            np.array([means, stddevs]), abs=1e-5
        )

    shuffled_model = topics.fit(
        docs_df.union(docs_df.limit(400)).repartition(7), topics=len(SUBJECTS)
    )
    assert (shuffled_model.centres == model.centres).all()


@pytest.mark.parametrize("teaching", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS])
def test_assigns_topic_to_every_edge_case_row(spark, teaching):
    docs_df = corpus(spark, EDGE_CASE_ROWS, lang=[None, "unseen", "lang"] * 3)
    result_df = docs_df.select(
        "doc_id", topics.fit(corpus(spark, teaching)).topic().startswith("topic")
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, True) for doc_id, _ in EDGE_CASE_ROWS
    )
