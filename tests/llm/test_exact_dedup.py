import hashlib

from ratingsnap.llm import exact_dedup
from ratingsnap.llm.exact_dedup import DigestIndex, materialize_text_digests
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows
from tests.support.tables import get_final_plan


def verdicts(df) -> list[tuple]:
    return sort_rows(df.select("doc_id", "keep_id", "group_size", "kept").collect())


def test_dedup_ignores_only_ascii_case_and_keeps_largest_id(spark, tmp_path):
    long_text = "Word " * 400_000
    rows = [
        (1, "Été"),
        (2, "ÉTé"),
        (3, "été"),
        (4, "été "),
        (5, long_text),
        (6, long_text.upper()),
        (7, long_text + "."),
    ]
    result_df = DigestIndex(spark, str(tmp_path)).deduplicate(corpus(spark, rows))
    assert verdicts(result_df) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
    ]
    assert (
        result_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256("Été".encode()).hexdigest()
    )


def test_dedup_keeps_exactly_one_row_per_text_for_edge_cases(spark, tmp_path):
    assert verdicts(
        DigestIndex(spark, str(tmp_path)).deduplicate(corpus(spark, EDGE_CASE_ROWS))
    ) == [
        (9001, 9002, 3, False),
        (9002, 9002, 3, True),
        (9003, 9003, 1, True),
        (9004, 9004, 2, False),
        (9004, 9004, 2, True),
        (9005, 9005, 1, True),
        (9005, 9005, 1, True),
        (None, 9002, 3, False),
        (None, None, 1, True),
    ]


def test_index_survives_table_drop_and_batch_replay_is_idempotent(spark, tmp_path):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    DigestIndex(spark, str(tmp_path), buckets=3).deduplicate(
        corpus(spark, [(1, "old"), (2, "older")])
    )
    (index_table,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {index_table}")

    reopened_index = DigestIndex(spark, str(tmp_path), buckets=7)
    batch_df = corpus(spark, [(3, "OLD"), (4, "new")])
    for _ in range(2):
        assert verdicts(reopened_index.deduplicate(batch_df)) == [
            (3, 1, 1, False),
            (4, 4, 1, True),
        ]
        assert sorted(row.keep_id for row in reopened_index.entries().collect()) == [
            1,
            2,
            4,
        ]


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests = materialize_text_digests(
        corpus(spark, [(number, f"text {number}") for number in range(30)])
    )
    index.add(digests)
    plan = index.unseen(digests)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange" in line and not line.lstrip().startswith(":")
    ]


def test_anti_join_reuses_stored_sort_order_across_batches(
    spark, tmp_path, monkeypatch
):
    def make_digest_batch(numbers: range):
        return materialize_text_digests(
            corpus(
                spark, [(numbers.stop + number, f"text {number}") for number in numbers]
            )
        )

    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    for start in (0, 50, 100):
        index.add(make_digest_batch(range(start, start + 80)))
    digests = make_digest_batch(range(200))
    expected = list(range(380, 400))
    plan = get_final_plan(index.unseen(digests))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Sort ["),
        plan.count("Exchange"),
    ) == (3, 1, 1)
    assert sorted(row.keep_id for row in index.unseen(digests).collect()) == expected

    monkeypatch.setattr(exact_dedup, "MERGED_LOTS", 1)
    for index_variant, expected_joins in (
        (index, 2),
        (index.copy_to(str(tmp_path / "copy"), buckets=5), 1),
    ):
        assert (
            get_final_plan(index_variant.unseen(digests)).count("SortMergeJoin")
            == expected_joins
        )
        index_variant.add(digests)
        assert (
            sorted(
                row.doc_id
                for row in index_variant.verdicts(digests).collect()
                if row.kept
            )
            == expected
        )


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).deduplicate(corpus(spark, [])).collect() == []
    )
