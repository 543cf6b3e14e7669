import pytest

from ratingsnap.operators.joins import matching
from ratingsnap.operators.key_filter import (
    FILTER_WORDS_CONFIG_KEY,
    possibly_matching,
    surely_unmatched,
)
from tests.support.tables import frame, collect_sorted_rows, count_shuffled_rows


@pytest.mark.parametrize(
    ("words", "most"), [(1, 20_001), (200, 1_400), (1 << 21, 1_002)]
)
def test_filter_has_no_false_negatives_at_any_size(spread_spark, words, most):
    spread_spark.conf.set(FILTER_WORDS_CONFIG_KEY, words)
    keys = [(None, None), *((i, f"code {i % 7}") for i in range(20_000))]
    df, keys_df = (
        frame(spread_spark, "id BIGINT, code STRING", rows)
        for rows in (keys, keys[::20] * 2)
    )
    passed, rejected = (
        collect_sorted_rows(filter_fn(df, keys_df, ["id", "code"]))
        for filter_fn in (possibly_matching, surely_unmatched)
    )
    assert set(keys[::20]) <= set(passed) and len(passed) <= most
    assert sorted(passed + rejected, key=repr) == sorted(keys, key=repr)


def test_unmatched_rows_are_filtered_before_shuffle(spread_spark):
    df = spread_spark.range(100_000)
    keys_df = spread_spark.range(0, 100_000, 1000)
    joined_df = matching(possibly_matching(df, keys_df, ["id"]), keys_df, "id")
    assert count_shuffled_rows(spread_spark, joined_df.collect) < 500
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(keys_df)


def test_equal_keys_of_different_types_match(spark):
    int_df = frame(spark, "id INT", [(1,), (-2,), (3,)])
    bigint_df = frame(spark, "id BIGINT", [(-2,), (2**40,)])
    assert collect_sorted_rows(possibly_matching(int_df, bigint_df, ["id"])) == [(-2,)]
    assert collect_sorted_rows(possibly_matching(bigint_df, int_df, ["id"])) == [(-2,)]
