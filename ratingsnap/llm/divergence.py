"""Measure vocabulary divergence between the sources of each language.

Counting uses the stripes pattern with in-mapper combining from Lin and Dyer (2010). Each partition aggregates its
documents into a hash table that maps (language, term) to a stripe: the term's document frequency and per-source
counts. A full table is spilled to the shuffle, where stripes are merged by key. Each term therefore produces one row
per spill, regardless of term or source skew. A merged stripe has everything needed to compare any two sources on its
term, so divergences are computed directly from the stripes, without a self-join on terms.

The metric is the triangular discrimination (p - q)^2 / (p + q) of smoothed shares, as an integer scaled by 10^9.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import slices
from ratingsnap.llm.documents import TEXT
from ratingsnap.llm.terms import BATCH_SIZE_BYTES, LETTERS, count_terms
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Number of (term, source) counts at which a task spills its table.
SPILL_COUNTS = 1_000_000
# Approximate number of merged (term, source) counts compared per shard.
SHARD_COUNTS = 200_000

_PSEUDO_COUNT = 2
_KEY = ["lang", "term"]
_STRIPE_SCHEMA = "lang string, term binary, documents bigint, sources array<string>, counts array<bigint>"
_FINDING_SCHEMA = "lang string, source string, part string, item binary, value bigint"

# DuckDB SQL equivalent of :func:`compute_source_divergence` with default arguments on the ``documents`` table.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS uses FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counted AS (
    SELECT lang, source, term, kept.uses::HUGEINT AS lang_uses, coalesce(own.uses, 0)::HUGEINT AS uses
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM uses GROUP BY ALL) own USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, uses,
           1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER own AS p,
           1 + 1000000000 * (lang_uses + 2) // sum(lang_uses + 2) OVER own AS q
    FROM counted WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10"""


def compute_source_divergence(
    docs_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    spill_counts: int = SPILL_COUNTS,
    shard_counts: int = SHARD_COUNTS,
) -> DataFrame:
    """Return ranked divergences (``part``, ``item``, ``value``, ``rank``) for each observed ``lang`` and ``source``.

    A term is a run of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V terms
    found in at least ``min_documents`` of its documents. A term with c of the N in-vocabulary occurrences in a source
    or language has the smoothed share 1 + 10^9 (c + 2) div (N + 2 V). ``pair`` rows give the divergence from each other
    source in the language, summed over the vocabulary (0 if it is empty). ``term`` rows give the source's ``top_terms``
    most overrepresented terms by divergence from the language. Rows are ranked by descending value, then item bytes.

    A null text, language or source is treated as empty, and sources with no terms are still compared. Texts are never
    truncated and rows are not deduplicated. Other columns are ignored; empty input gives empty output.
    ``spill_counts`` and ``shard_counts`` bound task memory and do not affect the result.
    """
    stripes_df = materialize_as_table(
        build_term_stripes(docs_df, min_documents, spill_counts)
    )
    totals_df = materialize_as_table(
        _compute_language_totals(
            _select_labelled_texts(docs_df), stripes_df, shard_counts
        )
    )
    joined_df = skew_join(stripes_df, totals_df.select("lang", "shards"), ["lang"])
    sharded_df = union_by_name(
        joined_df.selectExpr(
            "lang", "pmod(xxhash64(term), shards) AS shard", "term", "sources", "counts"
        ),
        totals_df.selectExpr(
            "lang",
            "explode(sequence(0, shards - 1)) AS shard",
            "terms",
            "sources",
            "counts",
        ),
    )

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(pa.concat_batches(list(batches)))
        yield shard.telling_terms(top_terms)
        yield from shard.pair_sums()

    partial_results_df = sharded_df.groupBy("lang", "shard").applyInArrow(
        compare_sources, _FINDING_SCHEMA
    )
    summed_df = aggregate(
        partial_results_df,
        ["lang", "source", "part", "string(item) AS item"],
        "sum(value) AS value",
    )
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    findings_df = materialize_as_table(summed_df)
    pairs_df, terms_df = (
        findings_df.filter(f"part = '{part}'").selectExpr("*", rank_expr)
        for part in ("pair", "term")
    )
    return union_by_name(pairs_df, terms_df.filter(f"rank <= {top_terms:d}"))


def build_term_stripes(
    docs_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    spill_counts: int = SPILL_COUNTS,
) -> DataFrame:
    """Build one stripe (``documents``, ``sources``, ``counts``) per ``lang`` and ``term`` meeting ``min_documents``."""
    partial_stripes_df = _select_labelled_texts(docs_df).mapInArrow(
        partial(_build_partial_stripes, spill_counts), _STRIPE_SCHEMA
    )
    sorted_df = (
        partial_stripes_df.repartition(*_KEY)
        .withColumn("key", F.xxhash64(*_KEY))
        .sortWithinPartitions("key")
    )
    return sorted_df.mapInArrow(
        partial(_merge_sorted_stripes, min_documents), _STRIPE_SCHEMA
    )


def compute_smoothed_shares(
    counts: np.ndarray, totals: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return smoothed shares scaled by 10^9. Base-1000 long division keeps them exact for totals up to 9 * 10^15."""
    divisor = np.maximum(totals + _PSEUDO_COUNT * vocab_size, 1)
    shares, remainder = 0, counts + _PSEUDO_COUNT
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, divisor)
        shares = 1000 * shares + digits
    return shares + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _select_labelled_texts(docs_df: DataFrame) -> DataFrame:
    labels = (f"coalesce(string({name}), '') AS {name}" for name in ("lang", "source"))
    return docs_df.selectExpr(*labels, f"binary({TEXT}) AS text")


def _build_partial_stripes(
    spill_counts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial stripes for a partition. No document spans spills, so document frequencies are additive."""
    buffer = []
    for chunk in (
        chunk for batch in batches for chunk in slices(batch, BATCH_SIZE_BYTES)
    ):
        term_counts = count_terms(chunk["text"], LETTERS)
        labels = {
            name: chunk[name].take(term_counts.rows) for name in ("lang", "source")
        }
        measures = {
            "documents": np.ones_like(term_counts.counts),
            "count": term_counts.counts,
        }
        buffer.append(
            pa.table(
                {
                    **labels,
                    "term": term_counts.vocabulary.take(term_counts.terms),
                    **measures,
                }
            )
        )
        if sum(map(len, buffer)) >= spill_counts:
            buffer = [_sum_counts(buffer)]
            if len(buffer[0]) >= spill_counts:
                yield from _counts_to_stripes(buffer.pop())
    if buffer:
        yield from _counts_to_stripes(_sum_counts(buffer))


def _merge_sorted_stripes(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial stripes sorted by ``key``. Only the last key's partial sum is buffered between batches."""
    buffer = []
    for batch in filter(len, batches):
        stripe_indices = pc.list_parent_indices(batch["counts"]).to_numpy()
        doc_counts = batch["documents"].to_numpy()[stripe_indices] * (
            np.diff(stripe_indices, prepend=-1) != 0
        )
        keys = {name: batch[name].take(stripe_indices) for name in ("key", *_KEY)}
        values = {
            "source": batch["sources"].flatten(),
            "documents": doc_counts,
            "count": batch["counts"].flatten(),
        }
        counts = _sum_counts([*buffer, pa.table({**keys, **values})])
        is_last_key = pc.field("key") == batch["key"][-1]
        buffer = [counts.filter(is_last_key)]
        yield from _counts_to_stripes(counts.filter(~is_last_key), min_documents)
    if buffer:
        yield from _counts_to_stripes(buffer[0], min_documents)


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Concatenate tables and sum the last two columns, ``documents`` and ``count``, grouping by all the others."""
    names = tables[0].column_names
    grouped = pa.concat_tables(tables).group_by(names[:-2], use_threads=False)
    return grouped.aggregate([(name, "sum") for name in names[-2:]]).rename_columns(
        names
    )


def _counts_to_stripes(
    counts: pa.Table, min_documents: int = 0
) -> list[pa.RecordBatch]:
    aggregations = [("documents", "sum"), ("source", "list"), ("count", "list")]
    grouped = counts.group_by(_KEY, use_threads=False).aggregate(aggregations)
    stripes = grouped.rename_columns([*_KEY, "documents", "sources", "counts"])
    return stripes.filter(pc.field("documents") >= min_documents).to_batches(1 << 16)


def _compute_language_totals(
    labelled_df: DataFrame, stripes_df: DataFrame, shard_counts: int
) -> DataFrame:
    """Compute each language's total counts per source, vocabulary size (``terms``) and number of ``shards``."""
    entries_df = stripes_df.selectExpr(
        "lang", "posexplode(arrays_zip(sources, counts)) AS (place, entry)"
    )
    counts_df = entries_df.selectExpr(
        "lang", "entry.sources AS source", "entry.counts AS count", "place"
    )
    source_totals_df = aggregate(
        union_by_name(labelled_df.select("lang", "source"), counts_df),
        ["lang", "source"],
        "coalesce(sum(count), 0) AS total",
        "count_if(place = 0) AS terms",
        "count(place) AS entries",
    )
    return aggregate(
        source_totals_df,
        ["lang"],
        "sort_array(collect_list(struct(source, total))) AS stripe",
        "sum(terms) AS terms",
        f"greatest(ceil(sum(entries) / {shard_counts:d}), 1) AS shards",
    ).selectExpr(
        "lang", "terms", "shards", "stripe.source AS sources", "stripe.total AS counts"
    )


class _Shard:
    """Sparse term-by-source matrix of shares, built from one shard of a language's stripes and its totals row."""

    def __init__(self, rows: pa.RecordBatch):
        totals = rows.filter(rows["term"].is_null())
        stripes = rows.filter(rows["term"].is_valid()).sort_by("term")
        self.lang = totals["lang"][0]
        self.sources = totals["sources"].flatten()
        self.terms = stripes["term"]
        self.term_of = pc.list_parent_indices(stripes["counts"]).to_numpy()
        self.source_of = pc.index_in(
            stripes["sources"].flatten(), self.sources
        ).to_numpy()

        counts = stripes["counts"].flatten().to_numpy()
        source_totals = totals["counts"].flatten().to_numpy()
        vocab_size = totals["terms"][0].as_py()
        lang_counts = np.zeros(len(stripes), np.int64)
        np.add.at(lang_counts, self.term_of, counts)
        self.shares = compute_smoothed_shares(
            counts, source_totals[self.source_of], vocab_size
        )
        self.lang_shares = compute_smoothed_shares(
            lang_counts, source_totals.sum(), vocab_size
        )[self.term_of]
        self.unused_shares = compute_smoothed_shares(
            np.zeros_like(source_totals), source_totals, vocab_size
        )

    def telling_terms(self, top_terms: int) -> pa.RecordBatch:
        """Return each source's ``top_terms`` most overrepresented terms within the shard."""
        scores = _divergence(self.shares, self.lang_shares)
        overrepresented = np.flatnonzero(self.shares > self.lang_shares)
        ranked = overrepresented[
            np.lexsort(
                (
                    self.term_of[overrepresented],
                    -scores[overrepresented],
                    self.source_of[overrepresented],
                )
            )
        ]
        source_indices = self.source_of[ranked]
        top_entries = ranked[
            np.arange(len(ranked)) - source_indices.searchsorted(source_indices)
            < top_terms
        ]
        return self._findings(
            "term",
            self.source_of[top_entries],
            self.terms.take(self.term_of[top_entries]),
            scores[top_entries],
        )

    def pair_sums(self) -> Iterator[pa.RecordBatch]:
        """Yield partial sums of the divergence between each pair of sources over the shard's terms.

        The lower-indexed source of a pair adds a baseline that assumes every term is absent from both. Each source then
        adds corrections for the terms it contains, with the higher-indexed one skipping terms they share. Absent terms
        therefore need no extra computation.
        """
        source_indices = np.arange(len(self.sources))
        for other in source_indices:
            other_shares = np.full(len(self.terms), self.unused_shares[other])
            in_other = np.zeros(len(self.terms), bool)
            other_mask = self.source_of == other
            (
                other_shares[self.term_of[other_mask]],
                in_other[self.term_of[other_mask]],
            ) = (self.shares[other_mask], True)
            baseline = _divergence(self.unused_shares, self.unused_shares[other])
            sums = len(self.terms) * baseline * (source_indices < other)
            corrections = (
                _divergence(self.shares, other_shares[self.term_of])
                - baseline[self.source_of]
            )
            np.add.at(
                sums,
                self.source_of,
                corrections * ((self.source_of < other) | ~in_other[self.term_of]),
            )
            remaining = np.delete(source_indices, other)
            pairs = np.array([remaining, np.full_like(remaining, other)])
            yield self._findings(
                "pair",
                pairs.ravel(),
                self.sources.take(pairs[::-1].ravel()),
                np.tile(sums[remaining], 2),
            )

    def _findings(
        self, part: str, source_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        columns = (
            pa.repeat(self.lang, len(values)),
            self.sources.take(source_indices),
            pa.repeat(part, len(values)),
        )
        return pa.record_batch(
            [*columns, items.cast(pa.binary()), values],
            ["lang", "source", "part", "item", "value"],
        )
