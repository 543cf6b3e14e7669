"""BPE encoding and decoding, with chunk-level deduplication so that shared text is encoded only once.

Content-defined chunking with a rolling hash splits a passage into the same chunks regardless of its offset. Spark
counts chunk digests, encodes each duplicate chunk once and joins its tokens to every document that contains it. A
chunk boundary may fall inside a word, so the text around it is re-encoded until it matches the tokens on both sides.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.batches import (
    to_code_points,
    flat_map_rows,
    flat_map_slices,
    map_values,
    pack,
    unpack,
)
from ratingsnap.llm.documents import DOC_KEY_TYPE, to_keyed_texts
from ratingsnap.llm.tokenizer import (
    BroadcastTokenizer,
    WordTokenizer,
    next_word_end,
    previous_word_end,
    read_tokenizer,
)
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

MEAN_CHUNK_CHARS = 1024

_TEXT_BATCH_BYTES = 5 << 20


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    round_trip: bool = False,
    mean_chunk_chars: int = MEAN_CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids`` (packed as little-endian uint32).

    Token IDs exactly match the ``tokenizers`` library's output for the full text, at any length, with no added special
    tokens, truncation or padding. ``round_trip`` adds a ``decoded`` column. Null and empty texts produce no tokens.
    Rows with null or duplicate IDs are encoded normally. Other columns are ignored; empty input gives empty output.
    """
    tokenizer = read_tokenizer(docs_df.sparkSession, tokenizer_file)
    texts_df = to_keyed_texts(docs_df)
    occurrences_df = materialize_as_table(
        find_chunk_occurrences(texts_df, mean_chunk_chars)
    )
    duplicate_digests_df = aggregate(
        occurrences_df, ["digest"], "count(*) AS copies"
    ).filter("copies > 1")
    shared_chunks_df = materialize_as_table(
        skew_join(occurrences_df, duplicate_digests_df, ["digest"], "semi").distinct()
    )
    # Both joins below reuse the same shuffle of the texts.
    compressed_df = texts_df.select(
        "doc",
        map_values("text", pack, "binary").alias("packed"),
        F.octet_length("text").alias("bytes"),
    )

    first_occurrences_df = aggregate(
        shared_chunks_df, ["digest"], "min(struct(doc, start, end)) AS first"
    ).select("digest", "first.*")
    chunks_by_doc_df = aggregate(
        first_occurrences_df,
        ["doc"],
        "collect_list(struct(start, end, digest)) AS chunks",
    )
    chunk_inputs_df = compressed_df.join(chunks_by_doc_df.hint("merge"), "doc").select(
        "bytes", "packed", "chunks"
    )
    encoded_chunks_df = _map_in_batches(
        chunk_inputs_df,
        partial(_encode_chunks, tokenizer),
        "digest binary, tokens binary",
    )

    occurrence_tokens_df = skew_join(
        shared_chunks_df, encoded_chunks_df.hint("merge"), ["digest"]
    )
    tokens_by_doc_df = aggregate(
        occurrence_tokens_df,
        ["doc"],
        "sort_array(collect_list(struct(start, end, tokens))) AS chunks",
    )
    doc_inputs_df = compressed_df.join(
        tokens_by_doc_df.hint("merge"), "doc", "left"
    ).select("bytes", "doc.doc_id", "packed", "chunks")
    schema = "doc_id bigint, n_tokens bigint, token_ids binary, decoded string"
    encoded_docs_df = _map_in_batches(
        doc_inputs_df, partial(_encode_documents, tokenizer, round_trip), schema
    )
    return encoded_docs_df if round_trip else encoded_docs_df.drop("decoded")


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, keeping special tokens, and return ``doc_id`` and ``decoded``. Null gives empty text."""
    tokenizer = read_tokenizer(encoded_df.sparkSession, tokenizer_file)
    decoded = map_values(
        "token_ids",
        lambda ids: tokenizer.local.decode(np.frombuffer(ids or b"", "<u4")),
        "string",
    )
    return encoded_df.select("doc_id", decoded.alias("decoded"))


def find_chunk_occurrences(
    texts_df: DataFrame, mean_chunk_chars: int = MEAN_CHUNK_CHARS
) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``digest`` per chunk, skipping non-reusable chunks inside a single word."""

    def hash_chunks(doc: dict, text: str) -> Iterator[tuple]:
        for start, end in find_chunk_bounds(text, mean_chunk_chars):
            if next_word_end(text, start, end) < end:
                yield doc, start, end, blake2b(
                    text[start:end].encode(), digest_size=16
                ).digest()

    return flat_map_rows(
        texts_df, hash_chunks, f"doc {DOC_KEY_TYPE}, start int, end int, digest binary"
    )


def find_chunk_bounds(text: str, mean_chars: int) -> Iterator[tuple[int, int]]:
    """Yield chunk offsets, splitting where the Gear hash of the last 32 characters is at or below a threshold.

    Every chunk except the last must be longer than a quarter of ``mean_chars``.
    """
    hashes = to_code_points(text) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    start, min_chars = 0, mean_chars // 4 + 1
    for boundary in np.flatnonzero(
        hashes <= 0xFFFFFFFF // max(mean_chars - min_chars, 1)
    ).tolist():
        if boundary - start >= min_chars:
            yield start, boundary
            start = boundary
    yield start, len(text)


def assemble_tokens(
    tokenizer: WordTokenizer, texts: list[str], chunks: list[list[dict]]
) -> Iterator[bytearray]:
    """Yield each text's tokens, reusing its sorted chunks (``start``, ``end``, ``tokens``) and encoding the gaps."""
    gaps = [
        text[start:end]
        for text, doc_chunks in zip(texts, chunks)
        for start, end in zip(
            [0, *(chunk["end"] for chunk in doc_chunks)],
            [*(chunk["start"] for chunk in doc_chunks), None],
        )
    ]
    encoded_gaps = iter(tokenizer.encode_all(gaps))
    for text, doc_chunks in zip(texts, chunks):
        tokens, offset = bytearray(), 0
        for chunk in doc_chunks:
            _join(tokenizer, text, tokens, offset, chunk["start"], next(encoded_gaps))
            _join(
                tokenizer, text, tokens, chunk["start"], chunk["end"], chunk["tokens"]
            )
            offset = chunk["end"]
        _join(tokenizer, text, tokens, offset, len(text), next(encoded_gaps))
        yield tokens


def _join(
    tokenizer: WordTokenizer,
    text: str,
    tokens: bytearray,
    boundary: int,
    end: int,
    new_tokens: bytes,
) -> None:
    """Append ``new_tokens`` for ``text[boundary:end]`` to ``tokens`` in place, re-encoding around the boundary.

    A window around the boundary grows by one word on each side until its encoding starts and ends with the same tokens
    as the span it replaces. No token extends past a word, so the result is identical to encoding ``text[:end]``.
    """
    if boundary in (0, end):
        tokens += new_tokens
        return
    left = boundary
    right = boundary
    id_size = tokenizer.id_type.itemsize
    converged = False
    while not converged:
        left = previous_word_end(text, left)
        right = next_word_end(text, right, end)
        before, after, reencoded = map(
            tokenizer.encode,
            (text[left:boundary], text[boundary:right], text[left:right]),
        )
        converged = (left == 0 or reencoded.startswith(before[:id_size])) and (
            right == end or reencoded.endswith(after[-id_size:])
        )
    tokens[len(tokens) - len(before) :] = reencoded + new_tokens[len(after) :]


def _map_in_batches(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns after ``bytes``, batching by uncompressed text size to bound memory use."""
    return flat_map_slices(
        df,
        lambda _, *columns: func(*columns),
        schema,
        _TEXT_BATCH_BYTES,
        weigh=lambda batch: batch["bytes"].to_numpy().sum(dtype=np.int64),
    )


def _encode_chunks(
    tokenizer: BroadcastTokenizer, packed: list[bytes], chunks: list[list[dict]]
) -> Iterator[tuple]:
    texts_by_digest = {
        chunk["digest"]: text[chunk["start"] : chunk["end"]]
        for text, doc_chunks in zip(map(unpack, packed), chunks)
        for chunk in doc_chunks
    }
    return zip(
        texts_by_digest, tokenizer.local.encode_all(list(texts_by_digest.values()))
    )


def _encode_documents(
    tokenizer: BroadcastTokenizer,
    round_trip: bool,
    doc_ids: list,
    packed: list[bytes],
    chunks: list[list[dict] | None],
) -> Iterator[tuple]:
    encoded_docs = assemble_tokens(
        tokenizer.local,
        list(map(unpack, packed)),
        [doc_chunks or [] for doc_chunks in chunks],
    )
    for doc_id, tokens in zip(doc_ids, encoded_docs):
        ids = np.frombuffer(tokens, tokenizer.local.id_type)
        yield doc_id, len(ids), ids.astype("<u4").tobytes(), (
            tokenizer.local.decode(ids) if round_trip else None
        )
