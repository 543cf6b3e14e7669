"""Measure fingerprint similarity on a corpus to calibrate the near-duplicate threshold.

Each document is compared with two baselines: a copy with its last quarter replaced, and the next document, which is
assumed to be unrelated. A useful threshold lies between the two scores.
"""

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import (
    flat_map_rows,
    map_pairs,
    map_values,
    pack,
    small_batches,
    unpack,
)
from ratingsnap.llm.documents import DOC_KEY_TYPE, to_keyed_texts
from ratingsnap.llm.edit_fingerprints import (
    anchors,
    as_hex,
    fingerprint,
    fingerprint_similarity,
    link_fingerprints,
    build_link_rule,
)
from ratingsnap.workspace import materialize

_NULL_ID_SENTINEL = 2**63 - 1
_BLOCKS_PER_PARTITION = 8


def probe_similarity(docs: DataFrame) -> DataFrame:
    """Return one row per input row with fingerprint similarities ``near_edited`` and ``near_next``, and ``class_id``.

    The other columns are ``doc_id``, ``n_chars``, the ``fingerprint`` in hex, and the edited text's ``edited_sha256``
    and ``edited_fingerprint``. ``class_id`` is the smallest id in the document's near-duplicate cluster.

    Texts are processed in full regardless of length, and null texts are treated as empty. Documents are ordered as in
    :func:`with_edited_texts`, so a single document is its own successor and duplicate rows are adjacent. Other input
    columns are ignored, and empty input gives empty output.
    """
    # Spark fuses these Python UDFs with the editing step, so each task needs one worker and no text is sent back.
    features = with_edited_texts(docs).select(
        "doc",
        "next_doc",
        map_values(
            "edited_text", lambda text: sha256(text.encode()).digest(), "binary"
        ).alias("edited_digest"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited_text").alias("edited_fingerprint"),
        anchors("text").alias("anchors"),
    )
    with small_batches(docs.sparkSession):
        fingerprinted = materialize(features)
    # The shuffled texts dominate disk usage and are no longer needed after the checkpoint.
    features.rdd.cleanShuffleDependencies(blocking=True)
    next_fingerprints = fingerprinted.selectExpr(
        "doc AS next_doc", "fingerprint AS next_fingerprint"
    ).distinct()
    clustered = link_fingerprints(
        fingerprinted, to_keyed_texts(docs), build_link_rule()
    )
    return clustered.join(next_fingerprints, "next_doc").selectExpr(
        "doc.doc_id",
        "n_chars",
        "lower(hex(edited_digest)) AS edited_sha256",
        f"{as_hex('fingerprint')} AS fingerprint",
        f"{as_hex('edited_fingerprint')} AS edited_fingerprint",
        f"{fingerprint_similarity('fingerprint', 'edited_fingerprint')} AS near_edited",
        f"{fingerprint_similarity('fingerprint', 'next_fingerprint')} AS near_next",
        "leader.doc_id AS class_id",
    )


def with_edited_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``next_doc``, ``text`` and ``edited_text`` for each row.

    ``edited_text`` is the text with its last quarter replaced by the start of the next document.

    Rows are ordered by id, with nulls last and ties broken by hash, and the last row wraps around to the first. Ids are
    range-partitioned into blocks, and each block's first document is replicated to the previous block, so the texts
    are shuffled only once.
    """
    boundaries = _sample_block_boundaries(docs)

    def assign_blocks(doc: dict, text: str) -> Iterator[tuple]:
        sort_key = _NULL_ID_SENTINEL if doc["unnamed"] else doc["doc_id"]
        packed = pack(text)
        block = bisect_right(boundaries, sort_key) - 1
        yield block, False, doc, packed
        if sort_key == boundaries[block]:
            yield (block - 1) % len(boundaries), True, doc, packed

    assigned = flat_map_rows(
        to_keyed_texts(docs),
        assign_blocks,
        f"block int, visits boolean, doc {DOC_KEY_TYPE}, packed binary",
    )
    paired = assigned.selectExpr(
        "*",
        "lead(struct(doc, packed)) OVER (PARTITION BY block ORDER BY visits, doc) AS next",
    )
    return paired.filter("NOT visits").select(
        "doc",
        F.col("next.doc").alias("next_doc"),
        map_values("packed", unpack, "string").alias("text"),
        map_pairs("packed", "next.packed", _replace_last_quarter, "string").alias(
            "edited_text"
        ),
    )


def _sample_block_boundaries(docs: DataFrame) -> list[int]:
    """Return sorted block boundaries: the minimum id plus a few ids per shuffle partition, sampled by hash."""
    n_blocks = _BLOCKS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ids = docs.selectExpr(f"coalesce(bigint(doc_id), {_NULL_ID_SENTINEL}) AS id")
    sampled_ids = (
        ids.orderBy(F.xxhash64("id")).limit(n_blocks).union(ids.orderBy("id").limit(1))
    )
    return sorted({row.id for row in sampled_ids.collect()})


def _replace_last_quarter(packed: bytes, next_packed: bytes) -> str:
    text = unpack(packed)
    next_text = unpack(next_packed)
    quarter = len(text) // 4
    return text[: len(text) - quarter] + next_text[:quarter]
