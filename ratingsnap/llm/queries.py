"""Run the corpus operators on a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

import os
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.functions.literals import literal_list
from ratingsnap.llm import bpe, language_id, mixing, pii, quality, simhash
from ratingsnap.llm.divergence import compute_source_divergence
from ratingsnap.llm.documents import read_table
from ratingsnap.llm.exact_dedup import DigestIndex, materialize_text_digests
from ratingsnap.llm.lexical_search import search
from ratingsnap.llm.license_scan import find_licenses
from ratingsnap.llm.likeness_probe import probe_similarity
from ratingsnap.llm.line_dedup import deduplicate_lines
from ratingsnap.llm.secret_scan import GENERIC_RULES, find_secrets
from ratingsnap.workspace import make_temp_path

TOKENIZER_NAME = "word_bpe_49k.json"

# DuckDB SQL equivalent of :func:`exact_dedup`.
EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)"""

# DuckDB SQL equivalent of :func:`line_dedup`. A blank line is removed if both its nearest non-blank neighbors are.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, number, trim(line, e' \t\r') AS bare
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
          FROM (SELECT doc_id, string_split(text, e'\n') AS parts FROM documents))),
copies AS (
    SELECT *, IF(bare = '', NULL, row_number() OVER (PARTITION BY bare ORDER BY doc_id, number) > 1) AS later
    FROM lines),
judged AS (
    SELECT *, (last_value(later IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
               AND last_value(later IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC)) IS TRUE AS goes
    FROM copies),
runs AS (
    SELECT doc_id, min(number) AS start, count(*) AS size
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM judged WHERE goes)
    GROUP BY doc_id, run)
SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(size, 0)::BIGINT AS n_removed_lines,
       coalesce(listed, '') AS removed_runs
FROM documents
LEFT JOIN (SELECT doc_id, string_agg(line, e'\n' ORDER BY number) AS rest FROM judged WHERE NOT goes GROUP BY doc_id)
    USING (doc_id)
LEFT JOIN (SELECT doc_id, sum(size) AS size, string_agg(start || ':' || start + size, ',' ORDER BY start) AS listed
           FROM runs GROUP BY doc_id) USING (doc_id)"""


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Plan sampling rates and copy counts that keep half the tokens and smooth source, language and topic shares."""
    return mixing.plan_mixture(read_table(spark, source))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report the removed ranges as ``start:end``."""
    removed_runs_sql = "array_join(transform(removed_runs, run -> run.start || ':' || run.end), ',') AS removed_runs"
    return deduplicate_lines(read_table(spark, source)).selectExpr(
        "* EXCEPT (removed_runs)", removed_runs_sql
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licenses, restrictiveness category and matching sentences; lists are comma-separated."""
    return find_licenses(read_table(spark, source)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "category",
        "array_join(sentences, ',') AS sentences",
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the generic kinds, and spans for all kinds."""
    return build_span_report(
        find_secrets(read_table(spark, source)), [rule.kind for rule in GENERIC_RULES]
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, source),
        tokenizer_file or default_tokenizer(),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and prediction, training on the labels that are not held out."""
    return quality.score_documents(
        read_table(spark, source), read_table(spark, source, "labels")
    )


def pii_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the seed kinds, and all spans, including learned ones."""
    return build_span_report(
        pii.find_pii(read_table(spark, source)), list(pii.SEED_RECOGNIZERS)
    )


def exact_dedup(
    spark: SparkSession, source: str, index_path: str | None = None
) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case.

    The corpus is indexed in two batches, higher ids first, so the second batch is deduplicated against the first.
    """
    index = DigestIndex(spark, index_path or make_temp_path(spark, "digest-index"))
    digests = materialize_text_digests(read_table(spark, source))
    median_id = digests.selectExpr(
        "coalesce(approx_percentile(doc_id, 0.5, 100), 0)"
    ).first()[0]
    index.add(digests.filter(f"doc_id > {median_id}"))
    index.add(digests.filter(f"doc_id <= {median_id} OR doc_id IS NULL"))
    return index.verdicts(digests)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fingerprint, its similarity to an edited copy and to the next document, and its class."""
    return probe_similarity(read_table(spark, source))


def simhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return simhash.near_duplicate_groups(read_table(spark, source))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the two thirds of the corpus that are not held out.

    ``language`` equals ``lang_pred``, or ``und`` if the ``margin`` over the runner-up is too small to be reliable.
    """
    docs = read_table(spark, source)
    held_out = "crc32(string(doc_id)) % 3 <=> 1"
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(f"NOT ({held_out})"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "closest AS lang_pred",
        "score",
        "margin",
        "language",
    )


def benchmark_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by BM25 score."""
    return search(read_table(spark, source), read_table(spark, source, "benchmark"))


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise vocabulary divergence between sources, and each source's distinctive terms, per language."""
    return compute_source_divergence(read_table(spark, source))


def build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each row's ``spans``: counts and a digest for the base kinds, and all spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in base_kinds
    )
    base_spans = format_spans(
        f"filter(spans, span -> span.kind IN ({literal_list(base_kinds)}))"
    )
    return findings.selectExpr(
        "doc_id",
        *counts,
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
