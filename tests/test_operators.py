"""Tests for the generic operators against native window functions and brute-force reference implementations."""

import random
import statistics
from datetime import datetime, timedelta

import pytest

from ratingsnap.operators import ordered
from ratingsnap.operators.asof import asof_join
from ratingsnap.operators.compare import compare_snapshots, unseen
from ratingsnap.operators.hot_keys import HOT_ROWS_CONFIG_KEY, HotKeys
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.quantiles import day_percentiles, exact_median
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from tests.support.tables import get_final_plan, frame, collect_sorted_rows

START = datetime(2024, 3, 31)

WINDOW_OPERATORS = {
    "earlier": ordered.previous("value"),
    "later": ordered.following("value"),
    "sum_before": ordered.total_before("value"),
    "sum_after": ordered.total_after("value"),
    "sum_all": ordered.total("value"),
}
PRECEDING_WINDOW = "OVER (PARTITION BY key ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
FOLLOWING_WINDOW = "OVER (PARTITION BY key ORDER BY time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
REFERENCE_WINDOW_EXPRS = (
    f"last(value, true) {PRECEDING_WINDOW}",
    f"first(value, true) {FOLLOWING_WINDOW}",
    f"coalesce(sum(value) {PRECEDING_WINDOW}, 0)",
    f"coalesce(sum(value) {FOLLOWING_WINDOW}, 0)",
    "sum(value) OVER (PARTITION BY key)",
)


def test_greatest_per_key_orders_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        (1, None, "z"),
        (1, 0, None),
        (1, 0, "￿"),
        (1, 0, "😀"),
        (2, None, None),
        (None, 5, "a"),
    ]
    result_df = greatest_per_key(
        frame(spark, "key INT, number INT, code STRING", rows),
        ["key"],
        ["number", "code"],
    )
    assert collect_sorted_rows(result_df) == [
        (None, 5, "a"),
        (1, 0, "😀"),
        (2, None, None),
    ]


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    left_df = frame(spark, "key INT, mine INT", [(None, 1), (1, 2), (1, 9)])
    right_df = frame(spark, "key INT, theirs INT", [(None, 3), (1, 4)])
    joined_df = skew_join(left_df, right_df, ["key"], "left", where="mine < 5")
    assert collect_sorted_rows(joined_df) == [(None, 1, None), (1, 2, 4), (1, 9, None)]
    assert collect_sorted_rows(
        skew_join(left_df, right_df, ["key"], nulls_match=True)
    ) == [(None, 1, 3), (1, 2, 4), (1, 9, 4)]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spread_spark):
    spread_spark.conf.set("spark.sql.shuffle.partitions", "32")
    spread_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    spread_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spread_spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = aggregate(skewed_df, ["key"], "count(*) AS size")

    def get_aggregation_plan(joined_df) -> str:
        return get_final_plan(
            aggregate(joined_df, ["key"], "max(payload + 0D * size) AS top").filter(
                "top = 0"
            )
        )

    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, key_counts_df, ["key"], "left")
    )
    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(key_counts_df, "key", "left")
    )


def test_isolates_all_hot_keys_without_losing_rows(spread_spark):
    spread_spark.conf.set(HOT_ROWS_CONFIG_KEY, "2")
    df = frame(
        spread_spark,
        "key STRING",
        [(key,) for key in [*"aaaaabbbcc", None, None, None, None]],
    )
    hot_keys = HotKeys.of(["key"], df)
    assert [key for (key,) in collect_sorted_rows(hot_keys.hot_rows(df))] == [
        None
    ] * 4 + list("aaaaabbb")
    assert [key for (key,) in collect_sorted_rows(hot_keys.ordinary_rows(df))] == list(
        "cc"
    )
    many_hot_keys_df = spread_spark.range(60_000).selectExpr("id DIV 3 AS key")
    assert (
        HotKeys.of(["key"], many_hot_keys_df).ordinary_rows(many_hot_keys_df).isEmpty()
    )


def along_either_way(rows, keys, time, **looks):
    hot_keys = HotKeys.of(keys, rows.filter("key != 2"))
    return ordered.apply_per_key(
        rows,
        hot_keys,
        lambda subset_df, apply_windows: apply_windows(subset_df, keys, time, **looks),
    )


@pytest.mark.parametrize(
    "along, order",
    [
        (ordered.along_time, "time"),
        (along_either_way, "time"),
        (ordered.along_order, ["time"]),
    ],
)
def test_blockwise_windows_match_native_windows(spread_spark, along, order):
    rng = random.Random(1)
    values_by_key = {1: [None, 1, 2, 3], 2: [None] * 30 + [5], 3: [None]}
    rows = [
        (key, START + timedelta(minutes=minute), rng.choice(choices))
        for key, choices in values_by_key.items()
        for minute in rng.sample(range(900), 150)
    ]
    df = frame(
        spread_spark,
        "key INT, time TIMESTAMP_NTZ, value INT",
        [*rows, (4, datetime(1969, 12, 31), 7)],
    )
    assert collect_sorted_rows(
        along(df, ["key"], order, **WINDOW_OPERATORS)
    ) == collect_sorted_rows(df.selectExpr("*", *REFERENCE_WINDOW_EXPRS))


@pytest.mark.parametrize(
    "hot_rows", [0, 100, 1000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_asof_join_matches_brute_force(spread_spark, hot_rows):
    spread_spark.conf.set(HOT_ROWS_CONFIG_KEY, hot_rows)
    rng = random.Random(2)
    keys = [None, 1, 1, 1, 2, 3]
    timestamps = [None, *(START + timedelta(minutes=17 * step) for step in range(40))]
    lookups = [
        (row_id, rng.choice(keys), rng.choice(timestamps)) for row_id in range(300)
    ]
    versions = [
        (rng.choice(keys[:-1]), rng.choice(timestamps), rng.randrange(100))
        for _ in range(60)
    ]

    def get_value_as_of(key, time):
        if None in (key, time):
            return None
        candidates = [
            (version_time, value)
            for version_key, version_time, value in versions
            if version_key == key and version_time is not None and version_time <= time
        ]
        return max(candidates, default=(None, None))[1]

    left_df = frame(spread_spark, "number INT, key INT, time TIMESTAMP_NTZ", lookups)
    right_df = frame(spread_spark, "key INT, time TIMESTAMP_NTZ, value INT", versions)
    joined_df = asof_join(
        left_df,
        right_df,
        ["key"],
        "time",
        "value",
        HotKeys.of(["key"], left_df, right_df),
    )
    assert collect_sorted_rows(joined_df) == [
        (*lookup, get_value_as_of(*lookup[1:])) for lookup in lookups
    ]


def test_exact_median_across_ranges_and_heavy_ties(spread_spark):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([0.5, rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 301)
    }
    groups[0] = [1.0, 1.0, 3.0, 3.0]
    df = frame(
        spread_spark,
        "key INT, value DOUBLE",
        [(key, value) for key in groups for value in groups[key]],
    )
    medians = dict(exact_median(df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_day_percentiles_use_nearest_rank_and_ignore_nulls(spark):
    df = frame(
        spark,
        "key INT, days INT",
        [*((1, days) for days in range(-9, 11)), (1, None), (2, None)],
    )
    result_df = day_percentiles(
        df,
        ["key"],
        "days",
        {"median": 50, "high": 95, "top": 100},
        {"row_count": "true"},
    )
    assert collect_sorted_rows(result_df) == [
        (1, 21, 0, 9, 10),
        (2, 1, None, None, None),
    ]


def test_compare_snapshots_uses_null_safe_set_comparison(spark):
    old_rows = [(1, None), (2, 5), (2, 6), (3, 1)]
    new_rows = [(1, None), (2, 5), (4, 2)]
    rows = [(*row, False) for row in old_rows] + [(*row, True) for row in new_rows]
    diff_df = compare_snapshots(
        frame(spark, "key INT, value INT, is_new BOOLEAN", rows),
        ["key"],
        total="sum(value)",
    )
    assert collect_sorted_rows(diff_df) == [
        (1, True, True, None, None, False),
        (2, True, True, 11, 5, True),
        (3, True, False, 1, None, True),
        (4, False, True, None, 2, True),
    ]


def test_unseen_returns_deduplicated_new_rows(spark):
    incoming_df = frame(
        spark, "key INT, value INT", [(1, None), (2, None), (2, None), (3, 3)]
    )
    existing_df = frame(spark, "key INT, value INT", [(1, None), (3, 4)])
    assert collect_sorted_rows(unseen(incoming_df, existing_df)) == [(2, None), (3, 3)]
