"""Exact top-k BM25 search using bit-sliced signatures.

The weighted sum of the bit slices for a query's terms gives an upper bound on each document's score. The documents with
the highest bounds are scored first, and their k-th best score becomes the pruning threshold. Every document whose bound
meets the threshold is then scored from its text; the rest provably cannot be in the top k. Only candidate texts are
shuffled, and each task emits only its local top k rows per query.

Queries are evaluated against the signatures in size-bounded batches, identified by the ``lot`` column. The texts are
scanned three times in total across all batches: once to count the query terms, and once for each of the two candidate
sets.

All arithmetic after the term weights uses integers, so bounds, scores and ties are identical on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratingsnap.llm.batches import slices
from ratingsnap.llm.documents import TEXT
from ratingsnap.llm.signatures import Block, build_signatures, encode_texts
from ratingsnap.llm.terms import (
    BATCH_SIZE_BYTES,
    LETTERS_AND_DIGITS,
    TermCounts,
    count_terms,
    term_hashes,
)
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.key_filter import possibly_matching
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import (
    create_empty_dataframe,
    materialize_as_table,
    make_temp_path,
)

TOP_K = 10
# Approximate size of each query batch sent to the tasks; each batch takes two passes over the signatures.
QUERY_BATCH_BYTES = 1 << 18

# BM25's k1 in tenths and its b in hundredths.
_SATURATION = 8
_LENGTH_WEIGHT = 90
# Score this multiple of k documents to set the pruning threshold.
_CANDIDATE_MULTIPLIER = 2
_DOCUMENTS_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"

# DuckDB SQL equivalent of :func:`search` with default arguments, for ``documents`` and a ``benchmark`` with unique ids.
LEXICAL_SEARCH_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, *
    FROM (SELECT true AS is_doc, doc_id AS id, text FROM documents
          UNION ALL SELECT false, item_id, text FROM benchmark)),
uses AS MATERIALIZED (
    SELECT row, is_doc, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
corpus AS (SELECT count(DISTINCT row) AS docs, count(*) AS terms FROM uses WHERE is_doc),
counted AS (
    SELECT row, id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM uses WHERE is_doc GROUP BY row, id, term),
scored AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * docs // terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM uses WHERE NOT is_doc) JOIN counted USING (term), corpus
    GROUP BY item_id, row, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP_K,
    index: DataFrame | None = None,
    lot_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return ``rank, doc_id, score`` of the ``top`` documents scoring above 0 for each ``item_id`` and its ``text``.

    A term is a run of letters, digits and non-ASCII characters, with A-Z lowercased. In a corpus of N documents and L
    total terms, a term with document frequency df has weight floor(1000 ln((2 N + 2) / (2 df + 1))). For a document of
    n terms, each distinct query term with frequency tf adds its weight times
    10^9 tf div (1000 tf + 8 (10 + 90 n N div L)) to the score.

    Ties are broken by ``doc_id``, nulls last. Texts are never truncated; null and empty texts have no terms and never
    match. Every row of ``docs`` is a document, including duplicates, and every distinct pair of id and text in
    ``items`` is a query. Other columns are ignored; if either input is empty, so is the result.

    ``index`` optionally supplies the materialized :func:`build_signatures` output for ``docs``. ``lot_bytes`` sets the
    query batch size and never changes the result.
    """
    if top < 1:
        raise ValueError("a search returns at least one document per item")
    spark = docs.sparkSession
    texts_df = encode_texts(docs)
    index = materialize_as_table(build_signatures(docs)) if index is None else index
    num_docs, total_terms = (
        index.selectExpr("explode(lengths) AS length")
        .selectExpr("count(*)", "sum(length)")
        .first()
    )
    queries_df, num_batches = _batch_queries(items, lot_bytes)
    if not (num_docs and num_batches):
        return create_empty_dataframe(spark, StructType.fromDDL(_RESULT_SCHEMA))
    frequencies_df = _compute_document_frequencies(texts_df, queries_df)

    @lru_cache(maxsize=1)
    def get_ranker(predicate: str) -> Ranker | None:
        if not (rows := queries_df.filter(predicate).drop("lot").collect()):
            return None
        query_batch = QueryBatch.of(rows)
        return Ranker(
            query_batch,
            _compute_idf_weights(
                query_batch, frequencies_df.filter(predicate), num_docs
            ),
            num_docs,
            total_terms,
        )

    def run_per_batch(job: Callable[[Ranker, str], DataFrame]) -> DataFrame:
        """Run ``job`` with each query batch's ranker and filter predicate, and write the output partitioned by ``lot``."""
        output_dir = make_temp_path(spark, "search")
        for predicate in (f"lot={batch_id}" for batch_id in range(num_batches)):
            if ranker := get_ranker(predicate):
                job(ranker, predicate).write.parquet(f"{output_dir}/{predicate}")
        return spark.read.parquet(output_dir)

    initial_df = _fetch_candidate_texts(
        texts_df,
        run_per_batch(lambda ranker, _: select_initial_candidates(index, ranker, top)),
    )
    candidates_df = _fetch_candidate_texts(
        texts_df,
        run_per_batch(
            lambda ranker, predicate: candidates(
                initial_df.filter(predicate), index, ranker, top
            )
        ),
    )
    top_k_df = run_per_batch(
        lambda ranker, predicate: _select_top_k(
            candidates_df.filter(predicate), ranker.scored_texts, ranker.lot, top
        )
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def select_initial_candidates(index: DataFrame, ranker: Ranker, top: int) -> DataFrame:
    """Return the ``doc_id`` of the documents with the highest score upper bounds for each query."""
    return _select_top_k(
        index, ranker.bounded_blocks, ranker.lot, _CANDIDATE_MULTIPLIER * top
    ).select("doc_id")


def candidates(
    initial_df: DataFrame, index: DataFrame, ranker: Ranker, top: int
) -> DataFrame:
    """Return each ``doc_id`` whose upper bound for any query meets that query's k-th best score in ``initial_df``."""
    thresholds = np.ones(len(ranker.lot.item_ids), np.int64)
    for row in (
        _select_top_k(initial_df, ranker.scored_texts, ranker.lot, top)
        .filter(f"rank = {top}")
        .collect()
    ):
        thresholds[row.query] = row.score

    def filter_by_threshold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, bounds in ranker.bounded_blocks(batches):
            yield pa.record_batch(
                {"doc_id": doc_ids.filter((bounds >= thresholds[:, None]).any(axis=0))}
            )

    return index.mapInArrow(filter_by_threshold, "doc_id bigint")


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries evaluated together: their ``item_ids`` and per-query term counts (``asking``)."""

    item_ids: pa.Array
    asking: TermCounts

    @staticmethod
    def of(queries: Iterable[tuple[int | None, bytes]]) -> QueryBatch:
        """Build a batch from pairs of item id and UTF-8 text."""
        item_ids, texts = zip(*queries)
        return QueryBatch(
            pa.array(item_ids, pa.int64()),
            count_terms(pa.array(texts, pa.binary()), LETTERS_AND_DIGITS),
        )

    def counts_in(self, texts: pa.Array) -> TermCounts:
        """Count occurrences of this batch's query terms in ``texts``. Text lengths still include all terms."""
        term_counts = count_terms(texts, LETTERS_AND_DIGITS)
        query_vocab = self.asking.vocabulary
        terms = (
            pc.index_in(term_counts.vocabulary, query_vocab)
            .fill_null(-1)
            .to_numpy()[term_counts.terms]
        )
        mask = terms >= 0
        return replace(
            term_counts,
            vocabulary=query_vocab,
            rows=term_counts.rows[mask],
            terms=terms[mask],
            counts=term_counts.counts[mask],
        )


@dataclass(frozen=True)
class Ranker:
    """BM25 scorer for a query batch, given its IDF ``weights`` and the corpus totals of ``documents`` and ``terms``."""

    lot: QueryBatch
    weights: np.ndarray
    documents: int
    terms: int

    def scored_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the ids and exact query-by-document score matrix for each chunk of ``doc_id`` and ``text`` rows."""
        sub_batches = (
            chunk
            for batch in batches
            for chunk in slices(batch, _DOCUMENTS_PER_BATCH, len)
        )
        for chunk in (
            chunk
            for batch in sub_batches
            for chunk in slices(batch, BATCH_SIZE_BYTES)
            if len(chunk)
        ):
            term_counts = self.lot.counts_in(chunk["text"])
            gains = _saturate_term_frequencies(
                term_counts.counts, self._damping(term_counts.lengths)[term_counts.rows]
            )
            yield chunk["doc_id"], self._summed(
                partial(_build_gain_table, term_counts, gains), len(chunk)
            )

    def bounded_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the ids and query-by-document matrix of score upper bounds for each signature block."""
        hashes = term_hashes(self.lot.asking.vocabulary)
        for block in Block.all_of(batches):
            limits = _saturate_term_frequencies(
                block.count_limits(), self._damping(block.lengths)
            )
            yield block.doc_ids, self._summed(
                partial(_build_upper_bound_table, block, hashes, limits),
                len(block.doc_ids),
            )

    def _damping(self, lengths: np.ndarray) -> np.ndarray:
        # Use Python integers: the product can overflow 64 bits for a long text in a very large corpus.
        relative_lengths = [
            _LENGTH_WEIGHT * length * self.documents // self.terms
            for length in lengths.tolist()
        ]
        return _SATURATION * (
            100 - _LENGTH_WEIGHT + np.array(relative_lengths, np.int64)
        )

    def _summed(
        self, get_gains: Callable[[np.ndarray], np.ndarray], num_docs: int
    ) -> np.ndarray:
        """Sum IDF-weighted gains per query. ``get_gains`` returns one row of ``num_docs`` values per requested term."""
        sums = np.zeros((len(self.lot.item_ids), num_docs), np.int64)
        query_terms = self.lot.asking
        step = _CELLS_PER_BATCH // num_docs
        for start in range(0, len(query_terms.terms), step):
            terms, inverse = np.unique(
                query_terms.terms[start : start + step], return_inverse=True
            )
            queries, offsets = np.unique(
                query_terms.rows[start : start + step], return_index=True
            )
            weighted_gains = get_gains(terms) * self.weights[terms, None]
            for query, term_indices in zip(queries, np.split(inverse, offsets[1:])):
                sums[query] += weighted_gains[term_indices].sum(axis=0)
        return sums


def _saturate_term_frequencies(
    counts: np.ndarray, length_norm: np.ndarray
) -> np.ndarray:
    return 10**9 * counts // (1000 * counts + length_norm)


def _build_gain_table(
    found: TermCounts, gains: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    table = np.zeros((len(terms), len(found.lengths)), np.int64)
    mask = np.isin(found.terms, terms)
    table[terms.searchsorted(found.terms[mask]), found.rows[mask]] = gains[mask]
    return table


def _build_upper_bound_table(
    block: Block, hashes: np.ndarray, limits: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    return np.take_along_axis(limits, block.tiers_reached(hashes[terms]), axis=0)


def _batch_queries(items: DataFrame, lot_bytes: int) -> tuple[DataFrame, int]:
    """Return the distinct queries partitioned by ``lot``, and the number of batches.

    Each query's size includes a fixed overhead, so batches of empty queries are bounded too.
    """
    encoded_df = items.selectExpr(
        "bigint(item_id) AS item_id", f"binary({TEXT}) AS text"
    )
    queries_df = materialize_as_table(encoded_df.distinct())
    num_batches = (
        queries_df.selectExpr(f"ceil(sum(length(text) + 64) / {lot_bytes:d})").first()[
            0
        ]
        or 0
    )
    return (
        _materialize_by_batch(
            queries_df.selectExpr(
                "*", f"int(pmod(xxhash64(item_id, text), {num_batches or 1})) AS lot"
            )
        ),
        num_batches,
    )


def _compute_document_frequencies(
    texts_df: DataFrame, queries_df: DataFrame
) -> DataFrame:
    """Return the document frequency (``holders``) of each query ``term``, partitioned by ``lot``.

    Frequencies are computed from the texts because the signatures would overestimate them.
    """

    def extract_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, term_counts in _iter_term_counts(batches):
            yield pa.record_batch(
                {
                    "lot": chunk["lot"].take(term_counts.rows),
                    "term": term_counts.vocabulary.take(term_counts.terms),
                }
            )

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, term_counts in _iter_term_counts(batches):
            yield pa.record_batch(
                {
                    "term": term_counts.vocabulary,
                    "holders": np.bincount(term_counts.terms),
                }
            )

    query_terms_df = materialize_as_table(
        queries_df.mapInArrow(extract_query_terms, "lot int, term binary").distinct()
    )
    counts_df = possibly_matching(
        texts_df.select("text").mapInArrow(
            count_docs_per_term, "term binary, holders bigint"
        ),
        query_terms_df,
        ["term"],
    )
    return _materialize_by_batch(
        skew_join(
            query_terms_df,
            aggregate(counts_df, ["term"], "sum(holders) AS holders"),
            ["term"],
        )
    )


def _iter_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    for chunk in (
        chunk for batch in batches for chunk in slices(batch, BATCH_SIZE_BYTES)
    ):
        yield chunk, count_terms(chunk["text"], LETTERS_AND_DIGITS)


def _compute_idf_weights(
    query_batch: QueryBatch, frequencies_df: DataFrame, num_docs: int
) -> np.ndarray:
    doc_freqs = dict(frequencies_df.select("term", "holders").collect())
    ratios = (
        (2 * num_docs + 2) / (2 * doc_freqs.get(term, 0) + 1)
        for term in query_batch.asking.vocabulary.to_pylist()
    )
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def _fetch_candidate_texts(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return all text rows matching each batch's candidate ids, partitioned by ``lot``."""
    ids_df = materialize_as_table(candidates_df.distinct())
    return _materialize_by_batch(
        skew_join(
            possibly_matching(texts_df, ids_df, ["doc_id"]),
            ids_df,
            ["doc_id"],
            nulls_match=True,
        )
    )


def _materialize_by_batch(df: DataFrame) -> DataFrame:
    path = make_temp_path(df.sparkSession, "search")
    df.write.partitionBy("lot").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _select_top_k(
    df: DataFrame,
    score_fn: Callable[[Iterator], Iterator],
    query_batch: QueryBatch,
    top: int,
) -> DataFrame:
    """Score ``df`` with ``score_fn`` and return the ``top`` positive scores per ``query``, with their ``rank``."""

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_batches, thresholds = [], np.ones(len(query_batch.item_ids), np.int64)
        for doc_ids, scores in score_fn(batches):
            queries, doc_indices = np.nonzero(scores >= thresholds[:, None])
            hits = pa.record_batch(
                {
                    "query": queries,
                    "doc_id": doc_ids.take(doc_indices),
                    "score": scores[queries, doc_indices],
                }
            )
            sort_keys = [
                ("query", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ]
            ranked = pa.concat_batches([*top_batches, hits]).sort_by(sort_keys)
            queries = ranked["query"].to_numpy()
            ranks = np.arange(1, len(ranked) + 1) - queries.searchsorted(queries)
            thresholds[queries[ranks == top]] = ranked["score"].to_numpy()[ranks == top]
            top_batches = [ranked.filter(ranks <= top)]
        yield from (
            batch.append_column("item_id", query_batch.item_ids.take(batch["query"]))
            for batch in top_batches
        )

    local_top_k_df = df.mapInArrow(
        select_local_top_k, "query bigint, doc_id bigint, score bigint, item_id bigint"
    )
    rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST) AS rank"
    return local_top_k_df.selectExpr("*", rank_expr).filter(f"rank <= {top:d}")
