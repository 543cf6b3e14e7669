import hashlib
import random

import numpy as np
import pytest

from ratingsnap.llm import edit_fingerprints
from ratingsnap.llm.batches import BATCH_BYTES_SETTING, map_values, small_batches
from ratingsnap.llm.edit_fingerprints import fingerprint
from ratingsnap.llm.likeness_probe import probe_similarity, with_edited_texts
from ratingsnap.llm.queries import document_fingerprints
from ratingsnap.llm.walks import WALKS, fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows
from tests.llm.test_edit_fingerprints import fingerprint_similarity
from tests.support.tables import get_final_plan


@pytest.mark.parametrize("count", [0, 1, 200])
def test_all_columns_match_row_by_row_reference(spark, tmp_path, count):
    rng = random.Random(count)
    texts = [
        rng.choice(
            [None, "", "😀é😀é😀", *(generate_text(rng, n) for n in (3, 40, 90))]
        )
        for _ in range(count)
    ]
    ids = sorted(rng.sample(range(-(2**61), 2**61), count))
    corpus(spark, list(zip(ids, texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    texts = [text or "" for text in texts]
    expected = []
    for doc_id, text, next_text in zip(ids, texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        original_fp, *other_fps = fingerprints([text, edited, next_text])
        hex_fps = [
            bits.astype(">i8").tobytes().hex() for bits in (original_fp, other_fps[0])
        ]
        similarities = [
            max(0.0, float(fingerprint_similarity(original_fp, other_fp)))
            for other_fp in other_fps
        ]
        expected.append(
            (
                doc_id,
                len(text),
                hashlib.sha256(edited.encode()).hexdigest(),
                *hex_fps,
                *similarities,
            )
        )
    actual = document_fingerprints(spark, str(tmp_path)).collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    assert all(
        row.class_id == ids[texts.index(texts[ids.index(row.doc_id)])] for row in actual
    )


def test_editing_and_fingerprinting_share_one_python_worker(spark):
    edited_df = with_edited_texts(corpus(spark, EDGE_CASE_ROWS))
    udf_columns = [
        fingerprint("text"),
        fingerprint("edited_text"),
        map_values("text", len, "bigint"),
    ]
    assert get_final_plan(edited_df.select(*udf_columns)).count("ArrowEvalPython") == 1


def test_batch_size_is_bounded_for_large_partition(spread_spark, monkeypatch):
    def count_batch_chars(texts, seed):
        sizes = [len(text) for text in texts]
        return np.full((len(sizes), WALKS), sum(sizes))

    monkeypatch.setattr(edit_fingerprints, "fingerprints", count_batch_chars)
    spread_spark.conf.set("spark.sql.shuffle.partitions", "1")
    rng = random.Random(5)
    rows = [(doc_id, rng.randbytes(32_000).hex()) for doc_id in range(600)]
    batch_sizes = [
        int(row.fingerprint[:16], 16)
        for row in probe_similarity(corpus(spread_spark, rows)).collect()
    ]
    assert len(batch_sizes) == len(rows) and max(batch_sizes) < 18_000_000
    assert spread_spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_session_batch_size_is_not_overridden(spread_spark):
    spread_spark.conf.set(BATCH_BYTES_SETTING, "2m")
    with small_batches(spread_spark):
        assert spread_spark.conf.get(BATCH_BYTES_SETTING) == "2m"
    assert spread_spark.conf.get(BATCH_BYTES_SETTING) == "2m"


def test_next_doc_covers_all_rows_with_null_and_duplicate_ids(spark):
    rows = with_edited_texts(corpus(spark, EDGE_CASE_ROWS)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sort_rows(row.doc for row in rows) == sort_rows(row.next_doc for row in rows)


def test_probe_handles_edge_cases_and_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(3), 40_000))]
    actual = (
        probe_similarity(corpus(spark, rows))
        .select("doc_id", "n_chars", "class_id")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(text or ""), doc_id if text else 9001) for doc_id, text in rows
    )
