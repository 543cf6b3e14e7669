"""Skew-tolerant equi-joins that split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.reduce import union_by_name

# For nearly unique keys, counting per hash bucket shuffles far less data than counting per key.
_BUCKETS_PER_PARTITION = 256


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``left``, which may be heavily skewed, to ``right``, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join adjacent to an
    aggregation on the same keys meets neither condition and leaves the hot key in one task. Null-safe
    equality makes Spark partition on derived keys, which restores both conditions.

    ``where`` is an additional join predicate. Only the join keys may have the same name on both sides.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        *(f"{key} <=> {alias}" for key, alias in aliases.items()),
        f"({where})",
    ]
    if not nulls_match:
        conditions.append(all_not_null(*aliases.values()))
    aliased_right = right.toDF(
        *(aliases.get(column, column) for column in right.columns)
    )
    return left.join(aliased_right, F.expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def distinct_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate both inputs and inner join them. Null keys never match.

    Each input is shuffled once by the join keys, which also co-locates duplicates. Spark cannot split such a join,
    so hot keys are detected first, and their rows are deduplicated in a separate shuffle before a skew join.
    """
    inputs = [df.filter(all_not_null(*keys)) for df in (left, right)]
    num_buckets = _BUCKETS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = HotKeys.of(
        [f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"], *inputs
    )
    deduped_left, deduped_right = (
        _deduplicate_by_sort(hot_keys.ordinary_rows(df), keys) for df in inputs
    )
    ordinary_joined = deduped_left.join(deduped_right, list(keys))
    hot_joined = skew_join(*(hot_keys.hot_rows(df).distinct() for df in inputs), keys)
    return (
        union_by_name(ordinary_joined, hot_joined) if hot_keys.any else ordinary_joined
    )


def matching(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``df`` to ``lookup`` on ``keys``, tolerating skew on either side."""
    return skew_join(df, lookup.selectExpr(*keys).distinct(), keys, "semi")


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def _deduplicate_by_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate using the sort that a join on the keys already needs, avoiding the hash tables of ``distinct``."""
    columns = ", ".join(dict.fromkeys([*keys, *df.columns]))
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {columns} ORDER BY {keys[0]}) AS _copy"
    )
    return (
        df.repartition(*keys)
        .selectExpr("*", row_number_expr)
        .filter("_copy = 1")
        .drop("_copy")
    )
