"""A bit-sliced index of Bloom filter signatures, based on Goodwin et al., "BitFunnel" (2017).

Each document has a Bloom filter of its terms. The filters in a block of documents are stored transposed: a slice holds
one bit position from every filter, so ANDing a term's slices gives a bitmap of candidate documents. There are no false
negatives. Documents are grouped by filter size, which grows with their term count to limit false positives.

A term is inserted once for each threshold in ``TERM_FREQUENCY_TIERS`` that its count reaches. A signature therefore
also gives an upper bound on term frequency, which bounds a ranking score far more tightly than presence alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingsnap.llm.batches import slices
from ratingsnap.llm.documents import TEXT
from ratingsnap.llm.terms import (
    BATCH_SIZE_BYTES,
    LETTERS_AND_DIGITS,
    TermCounts,
    count_terms,
    term_hashes,
)

TERM_FREQUENCY_TIERS = np.array([1, 2, 3, 4, 6, 10, 18, 34])
# Filter sizes are rounded up to a power of two, so the actual bits per entry can be up to twice this value.
BITS_PER_ENTRY = 10

_PROBES = 4
_BLOCK_DOCUMENTS = 512
_BLOCK_BITS = 1 << 23
_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, top_counts array<bigint>, slices binary"


@dataclass(frozen=True)
class Block:
    """A block of documents: their ids, lengths in terms, maximum term frequencies and packed bit ``slices``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    top_counts: np.ndarray
    slices: np.ndarray

    @staticmethod
    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Deserialize one block from each row produced by :func:`build_signatures`."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids, lengths, top_counts = (
                row[name].values for name in ("doc_ids", "lengths", "top_counts")
            )
            bit_slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(
                -1, (len(doc_ids) + 7) // 8
            )
            yield Block(doc_ids, lengths.to_numpy(), top_counts.to_numpy(), bit_slices)

    def tiers_reached(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of frequency tiers reached, indexed by term and document."""
        tier_counts = np.zeros((len(hashes), len(self.doc_ids)), np.uint8)
        candidates = np.full((len(hashes), self.slices.shape[1]), 255, np.uint8)
        for tier in range(
            TERM_FREQUENCY_TIERS.searchsorted(self.top_counts.max(), "right")
        ):
            for positions in _probe_positions(hashes, tier):
                candidates &= self.slices[positions & len(self.slices) - 1]
            tier_counts += np.unpackbits(candidates, axis=1, count=len(self.doc_ids))
        return tier_counts

    def count_limits(self) -> np.ndarray:
        """Return the maximum possible term frequency, indexed by number of tiers reached and document."""
        return np.vstack(
            [
                np.minimum(TERM_FREQUENCY_TIERS[:, None] - 1, self.top_counts),
                self.top_counts,
            ]
        )


def build_signatures(
    docs: DataFrame, bits_per_entry: int = BITS_PER_ENTRY
) -> DataFrame:
    """Build the signature index with one row per block, skipping documents that have no terms.

    No shuffle is required, and the result can be stored or appended to.
    """
    if bits_per_entry < 1:
        raise ValueError("a signature needs at least one bit per entry")
    return encode_texts(docs).mapInArrow(
        partial(_build_blocks, bits_per_entry), _SCHEMA
    )


def encode_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text encoded as non-null UTF-8 bytes."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"binary({TEXT}) AS text")


def _probe_positions(hashes: np.ndarray, tier: int) -> Iterator[np.ndarray]:
    """For each probe, yield one hash per term whose low bits give its bit position in a filter of any size."""
    for probe in range(tier * _PROBES, (tier + 1) * _PROBES):
        yield (
            hashes * np.uint64(pow(0x9E3779B97F4A7C15, probe + 1, 1 << 64)) >> 28
        ).view(np.int64)


def _build_blocks(
    bits_per_entry: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_by_width = defaultdict(list)
    for chunk in (
        chunk for batch in batches for chunk in slices(batch, BATCH_SIZE_BYTES)
    ):
        term_counts = count_terms(chunk["text"], LETTERS_AND_DIGITS)
        top_counts = np.zeros_like(term_counts.lengths)
        np.maximum.at(top_counts, term_counts.rows, term_counts.counts)
        for document in zip(
            chunk["doc_id"].to_pylist(),
            term_counts.lengths,
            top_counts,
            _build_bloom_filters(term_counts, bits_per_entry),
        ):
            if width := len(document[-1]):
                pending_by_width[width].append(document)
                if len(pending_by_width[width]) >= min(
                    _BLOCK_DOCUMENTS, _BLOCK_BITS / width
                ):
                    yield _pack_bit_slices(pending_by_width.pop(width))
    yield from map(_pack_bit_slices, pending_by_width.values())


def _build_bloom_filters(
    term_counts: TermCounts, bits_per_entry: int
) -> list[np.ndarray]:
    """Build one Bloom filter per text as a boolean array. Texts with no terms get an empty array."""
    entry_counts = np.bincount(
        term_counts.rows,
        TERM_FREQUENCY_TIERS.searchsorted(term_counts.counts, "right"),
        len(term_counts.lengths),
    )
    widths = (entry_counts > 0) << np.ceil(
        np.log2(np.maximum(bits_per_entry * entry_counts, 64))
    ).astype(np.int64)
    offsets = np.cumsum(widths) - widths
    bits = np.zeros(widths.sum(), bool)
    hashes = term_hashes(term_counts.vocabulary)
    for tier, min_count in enumerate(TERM_FREQUENCY_TIERS):
        in_tier = term_counts.counts >= min_count
        offset = offsets[term_counts.rows[in_tier]]
        mask = widths[term_counts.rows[in_tier]] - 1
        for positions in _probe_positions(hashes[term_counts.terms[in_tier]], tier):
            bits[offset + (positions & mask)] = True
    return np.split(bits, offsets[1:])


def _pack_bit_slices(documents: list[tuple]) -> pa.RecordBatch:
    *metadata, filters = zip(*documents)
    bit_slices = np.packbits(np.stack(filters), axis=0).T.tobytes()
    columns = [pa.array([values], pa.list_(pa.int64())) for values in metadata]
    return pa.record_batch(
        [*columns, pa.array([bit_slices])],
        ["doc_ids", "lengths", "top_counts", "slices"],
    )
