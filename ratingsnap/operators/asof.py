"""Backward as-of joins that avoid a per-key cross product of rows and versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import all_not_null, skew_join
from ratingsnap.operators.ordered import along_time, along_whole_key, previous
from ratingsnap.operators.reduce import aggregate, union_by_name


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``value_col`` to each row from the latest version of its key at or before the row's ``time_col``.

    Timestamp ties resolve to the greatest value. Null keys, timestamps and values never match, and
    unmatched rows get null. ``hot_keys`` must be computed on some or all of the join keys.

    Both sides are unioned into one timeline, so the work is linear and non-hot keys need one shuffle.
    Hot keys are first reduced to their distinct timestamps, which are then processed in blocks.
    """
    join_cols = [*keys, time_col]
    fill = {value_col: previous("_offered")}
    updates = versions.filter(all_not_null(*join_cols)).selectExpr(
        *join_cols, "false AS _asks", f"{value_col} AS _offered"
    )
    events = union_by_name(df.selectExpr("*", "true AS _asks"), updates)

    partitioned = hot_keys.ordinary_rows(events).repartition(*hot_keys.keys)
    non_hot = along_whole_key(
        partitioned, keys, time_col, "_asks", "_offered", **fill
    ).filter("_asks")
    results = [non_hot.drop("_asks", "_offered")]
    if hot_keys.any:
        hot_events = hot_keys.hot_rows(events).filter(all_not_null(*join_cols))
        timeline = aggregate(
            hot_events, [*join_cols, "_asks"], "max(_offered) AS _offered"
        )
        lookup = (
            along_time(timeline, keys, time_col, "_asks", **fill)
            .filter("_asks")
            .selectExpr(*join_cols, value_col)
        )
        results.append(skew_join(hot_keys.hot_rows(df), lookup, join_cols, "left"))
    return union_by_name(*results)
