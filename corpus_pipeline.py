"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the input columns. Every stage processes texts without truncation, accepts nulls in any column and extra
columns of any name, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsnap.llm import bpe, quality
from ratingsnap.llm.documents import read_table
from ratingsnap.llm.line_dedup import drop_repeated_lines
from ratingsnap.llm.mixing import sample_mixture
from ratingsnap.llm.queries import default_tokenizer
from ratingsnap.llm.simhash import drop_near_duplicates
from ratingsnap.workspace import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``sf_dir`` and use it to filter ``docs``.

    Null text is scored as an empty string, and scores equal to the threshold pass. Scores depend only on the full
    text, so duplicate rows are kept or dropped together. Other columns pass through; empty input gives empty output.
    """
    model = quality.fit(
        quality.extract_features(read_table(spark, sf_dir)),
        read_table(spark, sf_dir, "labels"),
    )
    return quality.filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents that become empty, and recompute ``n_chars``.

    Null and blank texts are unchanged, and long texts are not truncated. The occurrence with the smallest id is kept
    (nulls last, ties broken by text hash); identical rows are not deduplicated against each other. Other columns pass
    through; empty input gives empty output.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.expr("bigint(coalesce(length(text), 0))")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over three-word shingles, Hamming distance <= 2).

    Null and blank texts form one cluster, and long texts are not truncated. The smallest id is kept (nulls last, ties
    broken by text hash), and identical rows are reduced to one. Other columns pass through; empty input gives empty
    output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the distribution over source, language and topic.

    Topics are fitted on all of ``docs``. A null source or language is its own category, null text has no tokens, and
    long texts are not truncated. Sampling hashes id and text, so rows that share both are kept or dropped together.
    Other columns pass through, including one named ``topic``; empty input gives empty output.
    """
    return sample_mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents, returning ``doc_id``, ``n_tokens``, ``token_ids`` and hashes of the ids and decoded text.

    Null and empty texts have no tokens, and long texts are not truncated. Each input row produces one output row, even
    if its id is null or duplicated. Other columns are ignored; empty input gives empty output.
    """
    return bpe.encode(docs, default_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
