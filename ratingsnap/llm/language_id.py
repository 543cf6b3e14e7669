"""Compression-based language identification, following Benedetto, Caglioti and Loreto (2002).

Each language is modelled as a zstandard raw-content dictionary of passages sampled from its labelled documents. A text
is compressed once with every dictionary. The one containing most of its words gives the smallest output and determines
the language, unless the runner-up is too close.

On long texts, the compressor's own history quickly outweighs any dictionary. Texts are therefore compressed in short,
independent blocks, so that the end of a text carries as much weight as its start.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import slices
from ratingsnap.llm.sampling import sample_distinct_rows
from ratingsnap.operators.reduce import aggregate

UNDETERMINED = "und"
# Training sample limits: maximum passages per dictionary and maximum characters per passage.
PASSAGES = 1024
PASSAGE_CHARS = 256
# Minimum fraction of the runner-up's compressed size that the best language must save.
MIN_MARGIN = 0.02
# Every task loads all dictionaries, so label sets that could exceed this total size are rejected.
MAX_MODEL_BYTES = 512 << 20

_BLOCK_BYTES = 2048
# Allow short matches so that single words are found, and omit optional frame metadata.
_COMPRESSION = {"min_match": 5, "write_content_size": False, "write_dict_id": False}
_LEVEL = 6
# Softmax temperature: the size difference at which one language is considered e times as likely as another.
_BYTES_PER_LOGIT = 1.0
_HAS_LETTER = r"text RLIKE r'\p{L}'"


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, in descending order of training document count. Earlier ones win ties."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def fit(
    labelled_df: DataFrame, max_passages: int = PASSAGES, seed: int = 0
) -> LanguageModel:
    """Fit a model by sampling up to ``max_passages`` distinct passages per ``lang``, from anywhere in its texts.

    Rows with a null ``lang`` or no letters are skipped, and duplicate texts are sampled only once. Only ``lang`` and
    ``text`` are read. Empty input produces a model with no languages.
    """
    training_df = labelled_df.selectExpr("string(lang) AS lang", "text").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    max_languages = MAX_MODEL_BYTES // (4 * PASSAGE_CHARS * max(max_passages, 1))
    counts_df = aggregate(training_df, ["lang"], "count(*) AS documents").orderBy(
        F.desc("documents"), "lang"
    )
    languages = tuple(row.lang for row in counts_df.limit(max_languages + 1).collect())
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit in one model; ask for fewer passages"
        )

    passages_df = training_df.selectExpr(
        "lang",
        f"explode(regexp_extract_all(text, '(?s).{{1,{PASSAGE_CHARS}}}', 0)) AS passage",
    )
    samples = {language: [] for language in languages}
    for row in sorted(
        sample_distinct_rows(passages_df, max_passages, ["lang"], seed)
        .select("draw", "lang", "passage")
        .collect()
    ):
        samples[row.lang].append(row.passage)
    return LanguageModel(
        languages,
        tuple(normalize_text(" ".join(samples[language])) for language in languages),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's ``doc_id``, ``closest`` language, ``score``, ``margin`` and predicted ``language``.

    ``margin`` is the fraction of the runner-up's compressed size that the closest language saves, or 1 for a
    single-language model. ``language`` is the closest one, or ``und`` if the margin is below ``min_margin``. ``score``
    ranges from 1/n, when all n languages tie, to 1; ties go to the language listed first in the model.

    Texts are never truncated. Null, empty and letterless texts are labelled ``und`` with score and margin 0, as is
    every text if the model has no languages. Rows with null or duplicate ids are classified like any other. Other
    columns are ignored; empty input returns no rows. No shuffle is required.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    dictionaries = docs.sparkSession.sparkContext.broadcast(model.dictionaries)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [
            build_compressor(dictionary) for dictionary in dictionaries.value
        ]
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            closest = np.full(len(chunk), len(compressors))
            score = np.zeros(len(chunk))
            margin = np.zeros(len(chunk))
            valid_rows = np.flatnonzero(chunk["text"].is_valid())
            if compressors and len(valid_rows):
                sizes = [
                    compute_compressed_sizes(text, compressors)
                    for text in chunk["text"].drop_null().to_pylist()
                ]
                closest[valid_rows], score[valid_rows], margin[valid_rows] = (
                    _select_closest_language(np.array(sizes))
                )
            predictions = {
                "closest": labels.take(closest),
                "score": score,
                "margin": margin,
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"IF({_HAS_LETTER}, text, NULL) AS text"
    )
    predictions_df = texts_df.mapInArrow(
        classify_batches, "doc_id bigint, closest string, score double, margin double"
    )
    return predictions_df.selectExpr(
        "*",
        f"IF(margin >= {float(min_margin)}D, closest, '{UNDETERMINED}') AS language",
    )


def normalize_text(text: str) -> bytes:
    """Encode text for compression: lowercase it, replace newlines with spaces and pad both ends with a space."""
    return b" %b " % text.lower().encode().replace(b"\n", b" ")


def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that can reference any part of the dictionary, which is indexed only once."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=_BLOCK_BYTES, dict_size=len(dictionary), **_COMPRESSION
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def compute_compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    """Return the total compressed size of the text's blocks, in bytes, for each compressor."""
    data = normalize_text(text)
    blocks = [
        data[start : start + _BLOCK_BYTES]
        for start in range(0, len(data), _BLOCK_BYTES)
    ]
    # Incompressible frames are stored raw, at the same size for every dictionary. Zero padding forces compression.
    blocks[-1] += bytes(32)
    return [
        sum(map(len, map(compressor.compress, blocks))) for compressor in compressors
    ]


def _select_closest_language(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given one row of compressed sizes per text, return the index of the smallest with its score and margin."""
    sorted_sizes = np.sort(sizes, axis=1)
    score = 1 / np.exp((sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_LOGIT).sum(
        axis=1
    )
    margin = (
        1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
        if sizes.shape[1] > 1
        else np.ones(len(sizes))
    )
    return sizes.argmin(axis=1), score, margin
