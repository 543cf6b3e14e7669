import random
from collections import Counter
from math import prod

import pytest

from ratingsnap.llm import mixing
from ratingsnap.llm.mixing import (
    DIMENSIONS,
    OTHER,
    RakingConvergenceError,
    MixtureConfig,
    calibrate,
    plan_mixture,
    rake,
    sample_mixture,
)
from ratingsnap.llm.topics import fit
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows

TARGETS = {
    "source": {"web": 2, "books": 1, OTHER: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"law": 1, "sport": 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, count = random.Random(4), 6000
    sources = rng.choices(["web", "books", "wiki", None], [6, 2, 1, 1], k=count)
    langs = [
        rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        for source in sources
    ]
    topics = [
        rng.choices(["law", "sport"], [2, 1] if lang == "de" else [1, 2])[0]
        for lang in langs
    ]
    rows = [(doc_id, generate_text(rng, rng.randint(5, 30))) for doc_id in range(count)]
    return corpus(spark, rows, source=sources, lang=langs, subject=topics)


def test_rates_and_sample_match_target_marginals_within_tolerance(docs):
    plan = plan_mixture(
        docs, MixtureConfig(TARGETS, token_share=0.4, topic="subject")
    ).collect()
    budget = 0.4 * sum(row.n_tokens for row in plan)
    for dimension, weights in TARGETS.items():
        for level, weight in weights.items():
            level_rows = [
                row
                for row in plan
                if (row[dimension] if row[dimension] in weights else OTHER) == level
            ]
            target_tokens = budget * weight / sum(weights.values())
            assert sum(row.n_tokens * row.rate for row in level_rows) == pytest.approx(
                target_tokens, rel=1e-6
            )
            assert sum(
                row.n_tokens * row.copies for row in level_rows
            ) == pytest.approx(target_tokens, rel=0.08)
    assert {row.copies for row in plan} == {0, 1}


def test_rates_match_per_document_raking(docs):
    plan = plan_mixture(docs, MixtureConfig(token_share=0.1)).collect()
    rates, budget = [1.0] * len(plan), 0.1 * sum(row.n_tokens for row in plan)
    for dim in DIMENSIONS * 40:
        corpus_tokens, sampled_tokens = Counter(), Counter()
        for row, rate in zip(plan, rates):
            corpus_tokens[row[dim]] += row.n_tokens
            sampled_tokens[row[dim]] += row.n_tokens * rate
        scale = budget / sum(tokens**0.5 for tokens in corpus_tokens.values())
        rates = [
            rate * scale * corpus_tokens[row[dim]] ** 0.5 / sampled_tokens[row[dim]]
            for row, rate in zip(plan, rates)
        ]
    assert [row.rate for row in plan] == pytest.approx(rates)


@pytest.mark.parametrize("driver_cells", [0, 1000])
def test_raking_raises_when_not_converged(docs, monkeypatch, driver_cells):
    monkeypatch.setattr(mixing, "_DRIVER_CELLS", driver_cells)
    with pytest.raises(RakingConvergenceError):
        plan_mixture(docs, MixtureConfig(TARGETS, topic="subject", max_sweeps=2))


def test_raking_preserves_corpus_odds_ratio():
    cells = {
        ("a", "en", "t"): 400,
        ("a", "de", "t"): 100,
        ("b", "en", "t"): 100,
        ("b", "de", "t"): 100,
    }
    targets = {
        "source": {"a": 1, "b": 1, "absent": 5},
        "lang": {"en": 1, "de": 1},
        "topic": {"t": 1},
    }
    factors = rake(cells, targets, MixtureConfig(token_share=6 / 700)).factors
    raked = [
        n * prod(factors[dim][level] for dim, level in zip(targets, cell))
        for cell, n in cells.items()
    ]
    assert raked == pytest.approx([2, 1, 1, 2], rel=1e-5)


def test_infeasible_target_is_reported_and_met_with_more_epochs(docs):
    targets = {**TARGETS, "source": {"books": 1}}
    calibration = calibrate(docs, MixtureConfig(targets, topic="subject"))
    assert (
        calibration.expected["source"]["books"]
        < 0.5 * calibration.wanted["source"]["books"]
    )

    config = MixtureConfig(targets, max_epochs=8, topic="subject")
    sample_df = sample_mixture(docs.repartition(5), config)
    plan = plan_mixture(docs, config).collect()
    assert sample_df.columns == docs.columns
    assert Counter(row.doc_id for row in sample_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan}
    )
    assert {row.source for row in plan if row.copies} == {"books"}
    assert sum(row.n_tokens * row.copies for row in plan) == pytest.approx(
        calibration.wanted["source"]["books"], rel=0.03
    )


def test_default_targets_apply_square_root_smoothing(docs):
    plan = plan_mixture(docs).collect()
    corpus_tokens = Counter()
    sampled_tokens = Counter()
    for row in plan:
        corpus_tokens[row.source] += row.n_tokens
        sampled_tokens[row.source] += row.n_tokens * row.rate
    assert sampled_tokens["web"] / sampled_tokens["books"] == pytest.approx(
        (corpus_tokens["web"] / corpus_tokens["books"]) ** 0.5
    )
    assert sampled_tokens["web"] / sampled_tokens[None] == pytest.approx(
        (corpus_tokens["web"] / corpus_tokens[None]) ** 0.5
    )
    assert len({row.topic for row in plan}) == 8


def test_plan_scans_input_once_and_assigns_fitted_topics(spark):
    rng = random.Random(6)
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng, 40)) for doc_id in range(200)),
    ]
    docs = corpus(spark, rows, lang=rng.choices(["en", "de", None], k=len(rows)))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    plan = (
        plan_mixture(docs.mapInArrow(count_rows, docs.schema), MixtureConfig(seed=3))
        .select("doc_id", "topic")
        .collect()
    )
    assert sort_rows(plan) == sort_rows(
        docs.select("doc_id", fit(docs, seed=3).topic()).collect()
    )
    assert rows_read.value == len(rows)


def make_long_tail_corpus(spark, head_word_count: int, tail_word_counts: list[int]):
    rows = list(
        enumerate(
            "word " * word_count for word_count in [head_word_count, *tail_word_counts]
        )
    )
    return corpus(spark, rows, source=[f"source{doc_id}" for doc_id, _ in rows])


def test_each_long_tail_source_gets_its_own_smoothed_share(spark):
    plan = plan_mixture(make_long_tail_corpus(spark, 1500, [16, 24] * 75)).collect()
    scale = 0.5 * 4500 / sum(row.n_tokens**0.5 for row in plan)
    assert [row.rate for row in plan] == pytest.approx(
        [scale / row.n_tokens**0.5 for row in plan]
    )


@pytest.mark.parametrize("sources", [200, 60_000])
def test_dominant_source_fills_budget_when_tail_is_exhausted(spark, sources):
    head_row, *tail_rows = sorted(
        plan_mixture(make_long_tail_corpus(spark, 9 * sources, [1] * sources)).collect()
    )
    assert [row.rate for row in tail_rows] == [1] * sources
    assert head_row.rate == pytest.approx(4 / 9)


def test_distributed_raking_matches_driver_raking(docs, monkeypatch):
    config = MixtureConfig(
        {"source": {"web": 3, "wiki": 0, "absent": 1, OTHER: 2}},
        token_share=0.3,
        topic="subject",
    )
    driver_result = calibrate(docs, config)
    monkeypatch.setattr(mixing, "_DRIVER_CELLS", 0)
    for field, by_dimension in vars(calibrate(docs, config)).items():
        assert by_dimension == {
            dim: pytest.approx(levels)
            for dim, levels in getattr(driver_result, field).items()
        }


def test_skewed_cell_is_distributed_across_tasks_without_aqe(spread_spark, monkeypatch):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(4000)]
    docs = corpus(
        spread_spark,
        rows,
        source=["web" if doc_id % 10 else f"site{doc_id}" for doc_id, _ in rows],
    )
    config = MixtureConfig(topic="topic")
    driver_result = sample_mixture(docs, config).collect()
    monkeypatch.setattr(mixing, "_DRIVER_CELLS", 0)
    sampled_rows = (
        sample_mixture(docs, config)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sort_rows(row[:-1] for row in sampled_rows) == sort_rows(driver_result)
    assert (
        max(Counter(row.task for row in sampled_rows).values()) < len(sampled_rows) / 3
    )


def test_plan_includes_edge_case_rows_and_samples_duplicates_identically(spark):
    rows = [*EDGE_CASE_ROWS, (1, "word " * 500_000)]
    plan = plan_mixture(
        corpus(spark, rows, source=[None] * len(rows), lang=[None] * len(rows))
    ).collect()
    assert sort_rows((row.doc_id, row.n_tokens) for row in plan) == sort_rows(
        (doc_id, len((text or "").split())) for doc_id, text in rows
    )
    assert all(0 < row.rate <= 1 for row in plan)
    assert len({row for row in plan if row.doc_id == 9004}) == 1


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"token_share": 0}, {"targets": {"colour": {"a": 1}}}, {"targets": {"lang": {}}}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
