"""Small synthetic test corpora and the edge case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Input column names that collide with the columns the operators create.
CONFLICTING_COLUMNS = "doc row line rank digest fingerprint leader copies score statistics topic n_tokens kind spans".split()

# Null IDs and texts, empty and blank texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "one row that comes twice"),
    (9004, "one row that comes twice"),
    (9005, "two texts 😀 share this id"),
    (9005, "and they differ, ÉTÉ"),
]


def corpus(
    spark: SparkSession, rows: Sequence[tuple], **columns: Sequence
) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows, extra string ``columns`` and ``CONFLICTING_COLUMNS``."""
    provided_columns = {"text": [text for _, text in rows], **columns}
    string_columns = {
        **{
            name: [name] * len(rows)
            for name in ["source", "lang", *CONFLICTING_COLUMNS]
        },
        **provided_columns,
    }
    arrays = {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())}
    arrays.update(
        (name, pa.array(values, pa.string())) for name, values in string_columns.items()
    )
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = [
        "an",
        "er",
        "th",
        "ing",
        "ou",
        "es",
        "é",
        "ble",
        "st",
        "or",
        "li",
        "ka",
        "mu",
        "zo",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def components(nodes: Sequence, is_linked) -> list[int]:
    """Label each node with the smallest index in its connected component, using all-pairs comparison."""
    labels = list(range(len(nodes)))
    for i in range(len(nodes)):
        for j in range(i):
            if labels[j] != labels[i] and is_linked(nodes[j], nodes[i]):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels
