"""Topic clustering for an unlabelled corpus, using k-means over the hashed terms of all documents.

Clustering raw term frequencies would mostly separate languages, so topic targets would conflict with language
targets. Each document is instead represented by the deviation of its term frequencies from its language's mean,
scaled by the expected random variation, as in correspondence analysis. It is assigned to the centroid whose cosine
similarity has the highest z-score among documents in that language.

The texts are scanned once into a table of sparse counts, and each fitting step is a grouped sum over that table.
MLlib's k-means would cache the deviation vectors instead, which are dense and several times the size of a typical text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratingsnap.llm.batches import slices
from ratingsnap.llm.documents import TEXT
from ratingsnap.llm.sampling import sample_distinct_rows
from ratingsnap.llm.terms import LETTERS, split_terms, term_hashes
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

TOPICS = 8

_DIMENSIONS = 1024
_UNIFORM_FREQUENCIES = np.full(_DIMENSIONS, 1 / _DIMENSIONS)
_TEXT_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 256
_ROWS_PER_TASK = 50_000
_MIN_STDDEV = 1e-3
_LANG = "string(lang)"
_BYTES = f"binary({TEXT})"
_ENTRY = np.dtype([("dimension", "<u2"), ("count", "<u4")])

# The k-means stopping criteria match MLlib's defaults.
_MAX_STEPS = 20
_TOLERANCE = 1e-4

# Sums use fixed-point integers so results do not depend on row order. These are the scale factors,
# and the total weight at which a task flushes a partial sum to avoid 64-bit overflow.
_FIXED_POINT_SCALE = 2.0**20
_FREQUENCY_SCALE = 2.0**30
_MAX_WEIGHTED_SUM = 2**61

ByLanguage = Mapping[str | None, np.ndarray]
# Group keys, weights and weighted vectors for a batch of documents. Weights and vectors are integer-valued.
WeightedVectors = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model.

    ``shares`` holds each language's mean hashed term frequencies and ``centres`` the unit-length topic centroids.
    ``closeness`` holds two rows per language: the means and standard deviations of similarity to the centroids.
    """

    shares: ByLanguage
    centres: np.ndarray
    closeness: ByLanguage

    def topic(self, terms: str | None = None) -> Column:
        """Predict each row's topic from its ``lang`` and full ``text``.

        Ties resolve to the first topic, and null text is treated as empty. If ``terms`` names a column produced by
        :func:`term_counts_column`, it is used instead of the text.
        """

        def predict(langs: pa.Array, counts: pa.Array) -> pa.Array:
            (unique_langs, lang_indices), default_stats = _dictionary_encode(
                langs
            ), np.zeros((2, len(self.centres)))
            means, stddevs = np.array(
                [self.closeness.get(lang, default_stats) for lang in unique_langs]
            )[lang_indices].swapaxes(0, 1)
            similarities = _cosine_similarities(
                langs, counts, self.shares, self.centres
            )
            z_scores = (similarities - means) / (stddevs + _MIN_STDDEV)
            return pa.array(
                [f"topic{topic_id}" for topic_id in z_scores.round(9).argmax(axis=1)]
            )

        if terms:
            return _apply_batched_udf(predict, "string", _LANG, f"{terms}.counts")
        return _apply_batched_udf(
            lambda langs, texts: predict(langs, _hashed_term_counts(texts)),
            "string",
            _LANG,
            _BYTES,
        )


def term_counts_column(seed: int = 0) -> Column:
    """Return a struct column of the ``text`` features needed to fit with this ``seed`` and to predict topics.

    Storing this column avoids a second scan of the text.
    """
    size = F.expr(f"length({_BYTES}) AS size")
    seeded_hash = F.expr(f"xxhash64({_LANG}, {_BYTES}, {seed:d}L) AS draw")
    return F.struct(
        size,
        seeded_hash,
        _apply_batched_udf(_hashed_term_counts, "binary", _BYTES).alias("counts"),
    )


def fit(
    docs: DataFrame,
    topics: int = TOPICS,
    sample_documents: int | None = None,
    seed: int = 0,
    terms: str | None = None,
) -> TopicModel:
    """Fit a model with at most ``topics`` clusters on the ``lang`` and full ``text`` of every document.

    Duplicates count once, and the result does not depend on ids or row order. Empty input gives a single topic. For a
    quick trial, ``sample_documents`` limits the fit to at most that many documents. When not sampling, ``terms`` may
    name a column produced by :func:`term_counts_column`, which is used instead of the text.
    """
    if sample_documents is not None:
        if terms:
            raise ValueError(
                "a sample is drawn from texts, not from their counted terms"
            )
        docs = sample_distinct_rows(
            docs.selectExpr(f"{_LANG} AS lang", f"{_BYTES} AS text"),
            sample_documents,
            seed=seed,
        )
    with_terms = docs.select(
        F.expr(f"{_LANG} AS lang"),
        (F.col(terms) if terms else term_counts_column(seed)).alias("terms"),
    )
    features = materialize_as_table(with_terms.select("lang", "terms.*").distinct())
    # Each iteration is cheap, so the overhead of one task per small file would outweigh the aggregation itself.
    features = features.coalesce(
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            features.count() // _ROWS_PER_TASK,
        )
    )
    lang_freqs = _mean_term_frequencies(features)
    if not lang_freqs or topics < 2:
        return TopicModel(lang_freqs, np.zeros((1, _DIMENSIONS)), {})
    centroids = _normalize(_k_means(features, lang_freqs, topics), 1.0)
    return TopicModel(
        lang_freqs, centroids, _similarity_stats(features, lang_freqs, centroids)
    )


def _mean_term_frequencies(features: DataFrame) -> ByLanguage:
    """Compute the mean term frequencies of each language.

    Texts are weighted by term diversity, so a text that repeats a single word cannot skew its language's mean.
    """

    def vectorize(batch: pa.RecordBatch) -> WeightedVectors:
        (row_indices, dimensions, freqs), doc_vectors = _term_frequencies(
            batch["counts"]
        ), np.zeros((len(batch), _DIMENSIONS))
        doc_vectors[row_indices, dimensions] = freqs
        squared_norms = np.einsum("dk,dk->d", doc_vectors, doc_vectors)
        weights = np.rint(
            _FREQUENCY_SCALE / np.where(squared_norms > 0, squared_norms, 1) ** 2
        )
        return (
            batch["lang"],
            weights,
            np.rint(doc_vectors * weights[:, None]).astype(np.int64),
        )

    langs, _, means = _weighted_means(features, vectorize, pa.string(), _DIMENSIONS)
    return dict(zip(langs, means))


def _similarity_stats(
    features: DataFrame, lang_freqs: ByLanguage, centroids: np.ndarray
) -> ByLanguage:
    """Compute the per-language mean and standard deviation of similarity to each centroid, weighted by text size."""

    def vectorize(batch: pa.RecordBatch) -> WeightedVectors:
        similarities = _cosine_similarities(
            batch["lang"], batch["counts"], lang_freqs, centroids
        )
        weights = (batch["size"].to_numpy() + 1.0) * _FIXED_POINT_SCALE
        return (
            batch["lang"],
            weights,
            np.rint(
                np.hstack([similarities, similarities**2]) * weights[:, None]
            ).astype(np.int64),
        )

    langs, _, moments = _weighted_means(
        features, vectorize, pa.string(), 2 * len(centroids)
    )
    means, mean_squares = np.hsplit(moments, 2)
    return dict(
        zip(
            langs,
            np.stack([means, np.sqrt(np.maximum(mean_squares - means**2, 0))], axis=1),
        )
    )


def _k_means(features: DataFrame, lang_freqs: ByLanguage, topics: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized by over-clustering the corpus and merging the closest clusters."""

    def update_centroids(
        centroids: np.ndarray, num_splits: int = 1, split_round: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign documents to the nearest centroid, hash-split clusters ``num_splits`` ways, return sizes and means."""
        half_squared_norms = (centroids**2).sum(axis=1) / 2

        def assign_clusters(batch: pa.RecordBatch) -> WeightedVectors:
            points = _deviation_vectors(batch["lang"], batch["counts"], lang_freqs)
            nearest = (points @ centroids.T - half_squared_norms).argmax(axis=1)
            split_ids = (batch["draw"].to_numpy() >> 8 * split_round) % num_splits
            return (
                pa.array(nearest * num_splits + split_ids),
                np.ones(len(batch)),
                points,
            )

        _, sizes, means = _weighted_means(
            features, assign_clusters, pa.int64(), _DIMENSIONS
        )
        return sizes, np.rint(means)

    centroids = np.zeros((1, _DIMENSIONS))
    for split_round, num_splits in enumerate([2 * topics, 2, 2]):
        _, centroids = update_centroids(centroids, num_splits, split_round)
    centroids = _merge_clusters(*update_centroids(centroids), topics)
    for _ in range(_MAX_STEPS):
        prev_centroids, (_, centroids) = centroids, update_centroids(centroids)
        if (
            len(centroids) == len(prev_centroids)
            and np.linalg.norm(centroids - prev_centroids, axis=1).max()
            <= _TOLERANCE * _FIXED_POINT_SCALE
        ):
            break
    return centroids


def _merge_clusters(sizes: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Reduce to at most ``count`` centroids by repeatedly merging the pair that adds least variance (Ward's method)."""
    while len(centroids) > count:
        dot_products = centroids @ centroids.T
        squared_distances = (
            dot_products.diagonal()
            + dot_products.diagonal()[:, None]
            - 2 * dot_products
        )
        costs = squared_distances / (1 / sizes + 1 / sizes[:, None])
        np.fill_diagonal(costs, np.inf)
        pair = list(divmod(costs.argmin(), len(centroids)))
        merged_centroid = np.rint(
            np.average(centroids[pair], axis=0, weights=sizes[pair])
        )
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged_centroid])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids


def _weighted_means(
    features: DataFrame,
    vectorize: Callable[[pa.RecordBatch], WeightedVectors],
    key_type: pa.DataType,
    vector_size: int,
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the group keys in ascending order, with each group's total weight and weighted mean vector."""
    partial_schema = pa.schema({"name": key_type, "sums": pa.list_(pa.int64())})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(1 + vector_size, np.int64))
        for chunk in (
            chunk for batch in batches for chunk in slices(batch, _ROW_BATCH_SIZE, len)
        ):
            groups, weights, vectors = vectorize(chunk)
            keys, key_indices = _dictionary_encode(groups)
            for key_index, key in enumerate(keys):
                row_indices = np.flatnonzero(key_indices == key_index)
                sums[key][0] += weights[row_indices].sum(dtype=np.int64)
                sums[key][1:] += vectors[row_indices].sum(axis=0).astype(np.int64)
                if sums[key][0] > _MAX_WEIGHTED_SUM:
                    yield pa.record_batch(
                        [[key], [sums.pop(key)]], schema=partial_schema
                    )
        yield pa.record_batch([list(sums), list(sums.values())], schema=partial_schema)

    partial_sums = features.mapInArrow(sum_partition, from_arrow_schema(partial_schema))
    exploded = partial_sums.selectExpr(
        "name", "posexplode(sums) AS (place, part)"
    ).filter("part != 0")
    total_sql = f"CAST(sum(shiftright(part, 32)) AS DECIMAL(20)) * {2**32} + sum(part & {2**32 - 1})"
    summed = aggregate(exploded, ["name", "place"], f"double({total_sql}) AS total")
    collected = summed.toArrow().sort_by("name")
    keys, key_indices = _dictionary_encode(collected["name"].combine_chunks())
    totals = np.zeros((len(keys), 1 + vector_size))
    totals[key_indices, collected["place"].to_numpy()] = collected["total"].to_numpy()
    return keys, totals[:, 0], totals[:, 1:] / totals[:, :1]


def _dictionary_encode(values: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct values, including null, and each row's index into that list."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _apply_batched_udf(
    func: Callable[..., pa.Array], result_type: str, *input_exprs: str
) -> Column:
    """Apply ``func`` to the SQL expressions ``input_exprs`` as an Arrow UDF, in batches of bounded size."""

    def apply(*columns: pa.Array) -> pa.Array:
        batches = slices(
            pa.record_batch(dict(zip(input_exprs, columns))), _TEXT_BATCH_SIZE, len
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for batch in batches for chunk in slices(batch)]
        )

    return F.arrow_udf(apply, result_type)(*map(F.expr, input_exprs))


def _hashed_term_counts(texts: pa.Array) -> pa.Array:
    """Count the hashed terms in each text, packed as one ``_ENTRY`` per non-zero dimension."""
    vocabulary, term_ids, lengths = split_terms(texts, LETTERS)
    dimensions = term_hashes(vocabulary).view(np.int64) % _DIMENSIONS
    counts = np.bincount(
        np.repeat(np.arange(len(texts)) * _DIMENSIONS, lengths)
        + dimensions.take(term_ids)
    )
    nonzero_indices = np.flatnonzero(counts > 0)
    entries = np.empty(len(nonzero_indices), _ENTRY)
    entries["dimension"], entries["count"] = (
        nonzero_indices % _DIMENSIONS,
        counts[nonzero_indices],
    )
    offsets = (
        nonzero_indices.searchsorted(np.arange(len(texts) + 1) * _DIMENSIONS)
        * _ENTRY.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, *map(pa.py_buffer, (offsets, entries.tobytes()))],
    )


def _term_frequencies(counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``counts`` into row indices, dimensions and relative term frequencies within each row."""
    packed = counts.to_numpy(zero_copy_only=False)
    entries = np.frombuffer(b"".join(packed), _ENTRY)
    row_indices = np.repeat(
        np.arange(len(packed)), [len(value) // _ENTRY.itemsize for value in packed]
    )
    term_counts = entries["count"].astype(float)
    return (
        row_indices,
        entries["dimension"].astype(int),
        term_counts / np.bincount(row_indices, term_counts)[row_indices],
    )


def _deviation_vectors(
    langs: pa.Array, counts: pa.Array, lang_freqs: ByLanguage
) -> np.ndarray:
    """Compute each text's standardized deviation from its language's mean term frequencies.

    Vectors are scaled to length ``_FIXED_POINT_SCALE`` and rounded. Texts with no terms get a zero vector.
    """
    (unique_langs, lang_indices), (row_indices, dimensions, observed) = (
        _dictionary_encode(langs),
        _term_frequencies(counts),
    )
    expected = np.array(
        [lang_freqs.get(lang, _UNIFORM_FREQUENCIES) for lang in unique_langs]
    )
    scales = 1 / np.sqrt(expected + 1 / _DIMENSIONS)
    deviations = (-expected * scales)[lang_indices]
    flat_indices = (lang_indices * _DIMENSIONS).take(row_indices) + dimensions
    deviations.ravel()[row_indices * _DIMENSIONS + dimensions] = (
        observed - expected.take(flat_indices)
    ) * scales.take(flat_indices)
    deviations[pc.binary_length(counts).to_numpy() == 0] = 0
    return np.rint(_normalize(deviations, _FIXED_POINT_SCALE), out=deviations)


def _cosine_similarities(
    langs: pa.Array, counts: pa.Array, lang_freqs: ByLanguage, centroids: np.ndarray
) -> np.ndarray:
    return (
        _deviation_vectors(langs, counts, lang_freqs)
        @ np.rint(centroids * _FIXED_POINT_SCALE).T
        / _FIXED_POINT_SCALE**2
    )


def _normalize(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    """Scale vectors in place to an L2 norm of ``target_norm``. Vectors within rounding error of zero become zero."""
    norms = np.sqrt(np.einsum("dk,dk->d", vectors, vectors))
    vectors *= target_norm / np.where(norms > 1e-6, norms, np.inf)[:, None]
    return vectors
