import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from ratingsnap.llm import bpe
from ratingsnap.llm.queries import default_tokenizer
from ratingsnap.llm.tokenizer import WordTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows

# Characters that Unicode normalisation composes, reorders, expands or replaces.
NORMALIZATION_SENSITIVE_CHARS = map(
    chr, [0x301, 0x323, 0x344, 0x958, 0x1100, 0x1161, 0x2001]
)
TEXT_FRAGMENTS = [
    *"aeé'sΣİ1.中😀 \n\t\r\x1c\xa0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    *NORMALIZATION_SENSITIVE_CHARS,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> WordTokenizer:
    return WordTokenizer(Path(tokenizer_file).read_text())


@settings(max_examples=400, deadline=None, database=None)
@given(
    pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30),
    cuts=st.sets(st.integers(0, 60)),
    step=st.integers(1, 2),
)
def test_assembled_tokens_match_full_encoding_for_any_chunk_boundaries(
    tokenizer, pieces, cuts, step
):
    text = "".join(pieces)
    bounds = sorted({0, len(text), *(cut for cut in cuts if cut < len(text))})
    chunks = [
        {"start": a, "end": b, "tokens": tokenizer.encode(text[a:b])}
        for a, b in zip(bounds, bounds[1:])
    ]
    assembled = bpe.assemble_tokens(
        tokenizer, [text, "", text], [chunks[::step], [], []]
    )
    assert list(assembled) == [tokenizer.encode(text), b"", tokenizer.encode(text)]


def test_chunking_is_stable_when_text_is_shifted():
    passage = generate_text(random.Random(0), 3000)
    original_chunks, shifted_chunks = (
        {text[a:b] for a, b in bpe.find_chunk_bounds(text, 256)}
        for text in (passage, f"Before it. {passage}")
    )
    assert len(original_chunks) > 40 and len(original_chunks - shifted_chunks) <= 2


def test_encode_and_decode_match_tokenizers_library(spread_spark, tokenizer_file):
    rng = random.Random(5)
    passage = generate_text(rng, 200)
    noise = "".join(rng.choices(TEXT_FRAGMENTS, k=600))
    texts = [
        generate_text(rng, n) + rng.choice([passage, noise]) + generate_text(rng, n % 3)
        for n in range(20)
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 60_000), "x" * 5000, "x" * 5000]),
        (3, texts[3]),
        *EDGE_CASE_ROWS,
    ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes(),
                reference_tokenizer.decode(ids, False),
            )
        )

    encoded_df = bpe.encode(
        corpus(spread_spark, rows), tokenizer_file, round_trip=True, mean_chunk_chars=48
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    assert (
        "ReusedExchange [doc"
        in encoded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sort_rows(bpe.decode(encoded_df, tokenizer_file).collect()) == sort_rows(
        (row[0], row[3]) for row in expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, b""), (1, b"")]])
def test_null_and_empty_token_ids_decode_to_empty_strings(spark, rows):
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids binary"
    ).selectExpr("*", "'clash' AS decoded")
    assert sort_rows(
        bpe.decode(encoded_df, default_tokenizer()).collect()
    ) == sort_rows((row[0], "") for row in rows)


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(spark, tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(PythonException, match="ValueError: .* across white space"):
        bpe.encode(
            corpus(spark, [(1, "a text")]), str(tmp_path / "prefixed.json")
        ).collect()


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert bpe.encode(corpus(spark, []), tokenizer_file).collect() == []
