import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingsnap.llm import lexical_search, queries
from ratingsnap.llm.lexical_search import (
    QueryBatch,
    Ranker,
    candidates,
    search,
    select_initial_candidates,
)
from ratingsnap.llm.signatures import build_signatures, encode_texts
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows
from tests.support.compare import assert_same_table, run_sql
from tests.support.tables import count_input_rows


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(
    docs: list[tuple], items: list[tuple], top: int = 10
) -> list[tuple]:
    """Return the ``top`` matches for each query item by brute-force BM25 scoring of every document."""
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    results = []
    for item_id, text in set(items):
        query_terms, scored_docs = set(tokenize(text)), []
        for doc_id, counts in doc_term_counts:
            length_norm, score = 10 + 90 * counts.total() * num_docs // total_tokens, 0
            for term in query_terms & counts.keys():
                idf = math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += idf * (
                    10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm)
                )
            scored_docs.append((-score, doc_id is None, doc_id))
        top_docs = sorted(entry for entry in scored_docs if entry[0])[:top]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(top_docs, 1)
        ]
    return sort_rows(results)


def make_items_df(spark, rows: list[tuple]):
    return corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def library() -> tuple[list[tuple], list[tuple]]:
    """Build documents of varying length, a third of them identical, and query items excerpted from some of them."""
    rng = random.Random(5)
    texts = [generate_text(rng, rng.choice([1, 8, 60, 400])) for _ in range(400)] + [
        generate_text(rng, 150_000),
        "an " * 90,
    ]
    docs = [
        *enumerate(texts),
        *((1000 - n, "The same page, 7 times over") for n in range(200)),
        *EDGE_CASE_ROWS,
    ]
    items = [(n, " ".join(texts[7 * n].split()[-25:])) for n in range(20)]
    edge_case_items = [
        (50, None),
        (51, "?!"),
        (52, "unheard"),
        (53, "SAME page 7"),
        (None, "TWICE id"),
        (54, "ÉTÉ"),
        (54, "😀 an"),
    ]
    return docs, [*items, items[0], *edge_case_items, (55, generate_text(rng, 30_000))]


@pytest.mark.parametrize("bits_per_entry", [1, 10])
def test_search_matches_brute_force_regardless_of_signature_density(
    spread_spark, library, tmp_path, bits_per_entry
):
    docs_df = corpus(spread_spark, library[0])
    items_df = make_items_df(spread_spark, library[1])
    build_signatures(docs_df, bits_per_entry).write.parquet(str(tmp_path / "index"))
    result_df = search(
        docs_df, items_df, index=spread_spark.read.parquet(str(tmp_path / "index"))
    )
    assert sort_rows(result_df.collect()) == reference_search(*library)


def test_query_batching_does_not_affect_results(spark, library):
    docs, items = library[0][:100], library[1][:12]
    result_df = search(
        corpus(spark, docs), make_items_df(spark, items), top=3, lot_bytes=800
    )
    assert sort_rows(result_df.collect()) == reference_search(docs, items, top=3)


def test_query_batches_share_document_scans(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "id AS doc_id", "'page' || id AS text"
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    items = [(n, f"page{n}") for n in range(12)]
    results = []
    rows_read = count_input_rows(
        spark,
        lambda: results.extend(
            search(docs_df, make_items_df(spark, items), lot_bytes=300).collect()
        ),
    )
    assert sorted(row[:3] for row in results) == [(n, 1, n) for n in range(12)]
    assert rows_read < 5 * 20_000


def test_score_upper_bounds_hold_and_prune_most_documents(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(20, 600)) for _ in range(2000)]
    docs_df = corpus(spark, list(enumerate(texts)))
    query_batch = QueryBatch.of((n, generate_text(rng, 30).encode()) for n in range(3))
    doc_freqs = Counter(term for text in texts for term in set(tokenize(text)))
    idf_weights = np.array(
        [
            int(1000 * math.log(2001 / (doc_freqs[term.as_py()] + 0.5)))
            for term in query_batch.asking.vocabulary
        ]
    )
    ranker = Ranker(
        query_batch, idf_weights, len(texts), sum(len(tokenize(text)) for text in texts)
    )

    def concat_by_doc_id(blocks) -> np.ndarray:
        doc_ids, values = zip(*blocks)
        return np.hstack(values)[:, np.argsort(np.concatenate(doc_ids))]

    index_df = build_signatures(docs_df)
    encoded_df = encode_texts(docs_df)
    upper_bounds = concat_by_doc_id(
        ranker.bounded_blocks(index_df.toArrow().to_batches())
    )
    assert (
        upper_bounds
        >= concat_by_doc_id(ranker.scored_texts(encoded_df.toArrow().to_batches()))
    ).all()
    initial_candidates_df = encoded_df.join(
        select_initial_candidates(index_df, ranker, top=10), "doc_id", "semi"
    )
    assert (
        10
        <= candidates(initial_candidates_df, index_df, ranker, top=10).count()
        < len(texts) / 10
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, None)]),
    ],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, docs, items):
    result_df = search(corpus(spark, docs), make_items_df(spark, items))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.collect() == []
    )


def test_benchmark_search_matches_reference_sql(spark, sample_source):
    expected = run_sql(sample_source, lexical_search.LEXICAL_SEARCH_SQL)
    assert_same_table(
        queries.benchmark_search(spark, sample_source).toArrow(), expected
    )
