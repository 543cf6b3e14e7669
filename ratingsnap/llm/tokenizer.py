"""A caching wrapper around a ``tokenizers`` BPE tokenizer that encodes each distinct word only once."""

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratingsnap.llm.batches import slices
from ratingsnap.sources.files import Folder

# Unicode whitespace. A word is a run of non-whitespace characters plus its leading whitespace.
_ASCII_SPACE = "\t\n\v\f\r "
_UNICODE_SPACE = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
_SPACE = _ASCII_SPACE + _UNICODE_SPACE

_IS_ASCII_SPACE = bytes(chr(byte) in _ASCII_SPACE for byte in range(256))
_UNICODE_SPACE_BYTES = re.compile("|".join(_UNICODE_SPACE).encode())
_WORD_END = re.compile(f"[^{_SPACE}][{_SPACE}]")
_LAST_WORD_END = regex.compile(_WORD_END.pattern, regex.REVERSE)

# These limits bound worker memory usage and do not affect results.
_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 4 << 10

_PROBE_TEXT = "It's 2024:  a\ttest of the words,\r\n\n don't é 中文 ."


def next_word_end(text: str, start: int, end: int) -> int:
    """Return the offset of the first word end after ``start``, or ``end`` if there is none."""
    match = _WORD_END.search(text, start, end)
    return match.start() + 1 if match else end


def previous_word_end(text: str, end: int) -> int:
    """Return the offset of the last word end before ``end``, or 0 if there is none."""
    match = _LAST_WORD_END.search(text, 0, end)
    return match.start() + 1 if match else 0


class WordTokenizer:
    """Encodes text as ``tokens``: token ids packed as ``id_type``. Tokens must not span word boundaries."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._spellings = np.array(
            list(map(self._library.id_to_token, range(self._library.get_vocab_size()))),
            object,
        )
        self._known = pa.schema(
            {"word": pa.string(), "tokens": pa.binary()}
        ).empty_table()
        self.id_type = np.dtype("<u2" if len(self._spellings) <= 1 << 16 else "<u4")
        if b"".join(
            map(self.encode, _split_into_words([_PROBE_TEXT]).values.to_pylist())
        ) != self.encode(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer's tokens reach across white space, so its chunks cannot be reused"
            )

    def encode(self, text: str) -> bytes:
        """Encode a text with the underlying tokenizer, bypassing the cache."""
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, self.id_type
        ).tobytes()

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text by concatenating the tokens of its words, using the cache where possible."""
        words = _split_into_words(texts)
        dict_encoded = words.values.dictionary_encode()
        tokens = self._tokens_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, tokens), b""
        ).to_pylist()

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text, including special tokens. Without a decoder, join the token strings with spaces."""
        if self._library.decoder is None and ids.max(initial=0) < len(self._spellings):
            return " ".join(self._spellings[ids].tolist())
        return self._library.decode(ids.tolist(), skip_special_tokens=False)

    def _tokens_of(self, words: pa.Array) -> pa.Array:
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, cached["word"])))
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cached, new_entries])
        return (
            lookup["tokens"].take(pc.index_in(words, lookup["word"])).combine_chunks()
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode uncached words into a table of ``word`` and ``tokens``.

        Words with leading whitespace keep their boundaries when concatenated, so they are batched to save calls.
        """
        is_batchable = pc.match_substring_regex(words, f"^[{_SPACE}]+[^{_SPACE}]")
        batchable = words.filter(is_batchable)
        standalone = words.filter(pc.invert(is_batchable))
        tokens = [
            self._encode_together(batch) for batch in slices(batchable, _BYTES_PER_CALL)
        ]
        tokens.append(pa.array(map(self.encode, standalone.to_pylist()), pa.binary()))
        return pa.table(
            {
                "word": pa.concat_arrays([batchable, standalone]),
                "tokens": pa.concat_arrays(tokens),
            }
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        encoding = self._library.encode(
            "".join(words.to_pylist()), add_special_tokens=False
        )
        lengths = pc.utf8_length(words).to_numpy()
        first_token_indices = np.searchsorted(
            [start for start, _ in encoding.offsets], np.cumsum(lengths) - lengths
        )
        offsets = np.append(first_token_indices, len(encoding)) * self.id_type.itemsize
        return _array_from_offsets(
            np.array(encoding.ids, self.id_type).tobytes(), offsets, pa.binary()
        )


class BroadcastTokenizer:
    """A tokenizer handle for tasks. Only the definition is broadcast, so workers need no custom code to unpickle it."""

    def __init__(self, spark: SparkSession, definition: str):
        self._broadcast = spark.sparkContext.broadcast({"definition": definition})

    @property
    def local(self) -> WordTokenizer:
        """This worker's tokenizer, stored in the broadcast value so its word cache persists across tasks."""
        worker_state = self._broadcast.value
        if "instance" not in worker_state:
            worker_state["instance"] = WordTokenizer(worker_state["definition"])
        return worker_state["instance"]


def read_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Read and broadcast a tokenizer JSON file from a local path or URI. Its size depends only on the vocabulary."""
    folder, _, filename = path.rpartition("/")
    definition = (
        Folder(spark, folder).read_text(filename)
        if ":/" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return BroadcastTokenizer(spark, definition)


def _split_into_words(texts: Sequence[str]) -> pa.ListArray:
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_space = np.frombuffer(data.translate(_IS_ASCII_SPACE), bool).copy()
    for match in _UNICODE_SPACE_BYTES.finditer(data):
        is_space[match.start() : match.end()] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets),
        _array_from_offsets(data, word_offsets, pa.string()),
    )


def _array_from_offsets(
    data: bytes, offsets: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(value_type, len(offsets) - 1, buffers)
