"""Vectorized term counting for batches of texts, without creating a Python object per term."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text to tokenize per batch. Tokenizing uses about twenty times this much memory.
BATCH_SIZE_BYTES = 4 << 20


def build_alphabet(characters: str) -> bytes:
    """Build a translation table that lowercases these ASCII characters, keeps non-ASCII bytes and zeroes the rest."""
    return bytes(
        byte if byte > 127 or chr(byte) in characters else 0 for byte in range(256)
    ).lower()


LETTERS = build_alphabet(ascii_letters)
LETTERS_AND_DIGITS = build_alphabet(ascii_letters + digits)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix, sorted by row.

    Text ``rows[i]`` contains ``vocabulary[terms[i]]`` exactly ``counts[i]`` times. ``lengths`` holds the total number
    of terms in each text, including repeats.
    """

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array, alphabet: bytes) -> TermCounts:
    """Count the terms in ``texts``, which must be non-null UTF-8 binary values.

    A term is a maximal run of bytes kept by ``alphabet`` (see :func:`build_alphabet`).
    """
    vocabulary, term_ids, lengths = split_terms(texts, alphabet)
    row_term_keys, counts = np.unique(
        np.repeat(np.arange(len(texts)), lengths) << 32 | term_ids, return_counts=True
    )
    return TermCounts(
        vocabulary, row_term_keys >> 32, row_term_keys & 0xFFFFFFFF, counts, lengths
    )


def split_terms(
    texts: pa.Array, alphabet: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts``, returning the vocabulary, each occurrence's vocabulary index and each text's term count."""
    values = texts.to_pylist()
    normalized = b"\0".join([b"", *values, b""]).translate(alphabet)
    is_term_byte = np.frombuffer(normalized, np.uint8) != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = np.concatenate([[0], np.cumsum(ends - starts)]), normalized.translate(
        None, b"\0"
    )
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    encoded = encoded.dictionary_encode()

    text_ends = np.cumsum([len(value) + 1 for value in values], dtype=np.int64)
    lengths = np.diff(starts.searchsorted(text_ends), prepend=0)
    return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), lengths


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each term."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )
