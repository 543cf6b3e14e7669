import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratingsnap.llm import topics
from ratingsnap.llm.mixing import plan_mixture
from ratingsnap.llm.queries import default_tokenizer
from ratingsnap.workspace import materialize_as_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    sort_rows,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus with clean, corrupted and duplicate documents and a shared passage."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: "\n".join(generate_text(rng, rng.randint(55, 90)) for _ in range(3))
        for n in range(240)
    }
    texts |= {n: texts[n].replace(" ", "### ") for n in range(200, 240)}
    texts[300] = texts[0]
    texts[301] = "\n".join([generate_text(rng, 120), texts[1].split("\n")[1]])
    texts[302] = texts[2].replace("\n", " ")
    sources = ["web" if n % 10 else "books" for n in texts]
    docs = corpus(spark, list(texts.items()), source=sources).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = spark.createDataFrame(
        [(n, int(n < 200)) for n in range(100, 230)], "doc_id long, quality int"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir), texts


def test_each_stage_takes_effect_without_modifying_clean_documents(spark, planted):
    data_dir, texts = planted
    docs, results = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_table(stage(spark, docs, data_dir))
        results.append({row.doc_id: row for row in docs.collect()})
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert set(filtered) == {*range(200), 300, 301, 302}
    unchanged = {n: texts[n] for n in [*range(200), 302]}
    assert {n: row.text for n, row in line_deduped.items()} == {
        **unchanged,
        301: texts[301].split("\n")[0],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert doc_deduped == {n: row for n, row in line_deduped.items() if n != 302}
    assert (
        mixed.items() <= doc_deduped.items()
        and 80 < len(mixed) < 120
        and set(range(0, 200, 10)) <= set(mixed)
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert {
        n: np.frombuffer(row.token_ids, "<u4").tolist() for n, row in encoded.items()
    } == {
        n: tokenizer.encode(row.text, add_special_tokens=False).ids
        for n, row in mixed.items()
    }
    assert {
        row.doc_id: row for row in corpus_pipeline.run(spark, data_dir).collect()
    } == encoded


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_empty_input_returns_no_rows(spark, planted, name):
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](
            spark, corpus(spark, [], n_chars=[]), planted[0]
        ).collect()
        == []
    )


LONG_TEXT = "\n".join(generate_text(random.Random(seed), 70) for seed in range(2500))
ROWS = [*EDGE_CASE_ROWS, (1, LONG_TEXT), (2, f"{LONG_TEXT}\nOne more line.")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return corpus(
        spark, ROWS, **dict.fromkeys(["source", "lang", "n_chars"], [None] * len(ROWS))
    )


def run_stage_and_collect(stage, docs, data_dir: str) -> list[tuple]:
    """Run a stage, assert that pass-through columns are unchanged, and return sorted (doc_id, text) pairs."""
    result_df = stage(docs.sparkSession, docs, data_dir)
    passthrough_columns = ["source", "lang", *CONFLICTING_COLUMNS]
    rows = result_df.select("doc_id", "text", *passthrough_columns).collect()
    assert result_df.columns == docs.columns and all(
        row[2:] == (None, None, *CONFLICTING_COLUMNS) for row in rows
    )
    return sort_rows(row[:2] for row in rows)


def test_quality_stage_keeps_only_edge_cases_similar_to_positive_examples(
    spark, odd_docs, tmp_path
):
    rng = random.Random(12)
    positives = [
        "\n".join(generate_text(rng, 70) for _ in range(n_lines))
        for n_lines in [3, 10, 30, 100, 300, 3000] * 4
    ]
    negatives = [text for _, text in EDGE_CASE_ROWS] * 3
    corpus(spark, list(enumerate(positives + negatives))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.range(len(positives + negatives)).selectExpr(
        "id AS doc_id", f"int(id < {len(positives)}) AS quality"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        run_stage_and_collect(corpus_pipeline.filter_quality, odd_docs, str(tmp_path))
        == ROWS[-2:]
    )


def test_line_dedup_stage_changes_only_the_long_duplicate(odd_docs):
    expected = [*ROWS[:-1], (2, "One more line.")]
    assert run_stage_and_collect(
        corpus_pipeline.deduplicate_lines, odd_docs, ""
    ) == sort_rows(expected)


def test_near_duplicate_stage_deduplicates_blank_repeated_and_long_texts(odd_docs):
    expected = {*ROWS[:-1]} - {(9002, ""), (9003, " \n\t\n"), (None, None)}
    assert run_stage_and_collect(
        corpus_pipeline.deduplicate_documents, odd_docs, ""
    ) == sort_rows(expected)


def test_mixing_stage_samples_edge_case_rows_according_to_plan(odd_docs):
    expected = [
        (row.doc_id, row.n_tokens)
        for row in plan_mixture(odd_docs).collect()
        if row.copies
    ]
    actual = run_stage_and_collect(corpus_pipeline.mix_sources, odd_docs, "")
    assert expected and sort_rows(
        (doc_id, len((text or "").split())) for doc_id, text in actual
    ) == sort_rows(expected)
    assert set(actual) <= set(ROWS)


def test_mixing_stage_fits_topics_on_all_documents(spark, monkeypatch):
    original_fit, models = topics.fit, []

    def fit_spy(*args):
        models.append(original_fit(*args))
        return models[-1]

    monkeypatch.setattr(topics, "fit", fit_spy)
    # Each synthetic document has one term, so a term's baseline share equals its relative document frequency.
    rows = [
        (doc_id, f"{'law' if doc_id < 1013 else 'sport'} {doc_id}")
        for doc_id in range(5003)
    ]
    assert corpus_pipeline.mix_sources(
        spark, corpus(spark, rows), ""
    ).count() == pytest.approx(2500, rel=0.05)
    (shares,) = (model.shares["lang"] for model in models)
    assert sorted(shares[shares > 0]) == pytest.approx(
        [1013 / 5003, 3990 / 5003], abs=1e-9
    )


def test_encoding_stage_encodes_all_edge_case_rows(spark, odd_docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    result_df = corpus_pipeline.encode_texts(spark, odd_docs, "")
    encoded = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    assert sort_rows(encoded) == sort_rows(expected)
