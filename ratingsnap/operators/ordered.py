"""Skew-tolerant window functions.

A window partitioned by key sends all of a hot key's rows to one task. This module splits each key's rows
into consecutive blocks. One window runs within each block, a second runs over one summary row per
block, and the two results are combined. The result is identical to that of a plain window but requires
more shuffles, so :func:`apply_per_key` uses this approach only for hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.dates import hour_number
from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import all_not_null
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize

# Either along_time or along_whole_key.
WindowApplier = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for a window function that can be evaluated blockwise.

    ``summary`` aggregates ``{value}`` to one value per block, ``gather`` aggregates the values in the
    window frame, and ``combine`` merges the partial results from ``{inside}`` and ``{outside}`` the row's block.
    """

    value: str
    descending: bool
    summary: str
    gather: str
    combine: str
    frame: str = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def previous(value: str) -> WindowFunction:
    """Build a window function for the last non-null ``value`` in the preceding rows, or null if there is none."""
    return _nearest_non_null(value, descending=False)


def following(value: str) -> WindowFunction:
    """Build a window function for the first non-null ``value`` in the following rows, or null if there is none."""
    return _nearest_non_null(value, descending=True)


def total_before(value: str) -> WindowFunction:
    """Build a window function that sums ``value`` over the preceding rows, defaulting to 0."""
    return _running_total(value, descending=False)


def total_after(value: str) -> WindowFunction:
    """Build a window function that sums ``value`` over the following rows, defaulting to 0."""
    return _running_total(value, descending=True)


def total(value: str) -> WindowFunction:
    """Build a window function that sums ``value`` over all rows of the key."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return WindowFunction(
        value,
        False,
        "sum({value})",
        "sum({value})",
        "coalesce({outside}, {inside})",
        unbounded_frame,
    )


def apply_per_key(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, WindowApplier], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that processes each key independently, passing it the appropriate window applier.

    Ordinary keys are shuffled once, and all of the transform's aggregations and windows reuse that partitioning.
    Hot keys go through the same transform with blockwise windows.
    """
    ordinary_result = transform(
        hot_keys.ordinary_rows(rows).repartition(*hot_keys.keys), along_whole_key
    )
    return (
        union_by_name(ordinary_result, transform(hot_keys.hot_rows(rows), along_time))
        if hot_keys.any
        else ordinary_result
    )


def along_time(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *then_by: str,
    **looks: WindowFunction,
) -> DataFrame:
    """Add one column per window function, ordering each key's rows by the timestamp ``time`` and ``then_by``.

    Keys and time must be non-null, and the ordering must have no ties. Each block is one clock hour, so no
    task holds more than one hour of a key's distinct timestamps, or one summary row for each of its hours.
    """
    return apply_blockwise_windows(
        rows, keys, hour_number(time), [time, *then_by], **looks
    )


def along_whole_key(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *then_by: str,
    **looks: WindowFunction,
) -> DataFrame:
    """Compute the same result as :func:`along_time` with a plain window, for keys known not to be hot."""
    result_exprs = (
        f"{window_fn.combine.format(inside=_window_sql(window_fn, window_fn.value, keys, [time, *then_by]), outside='NULL')} AS {name}"
        for name, window_fn in looks.items()
    )
    return rows.selectExpr("*", *result_exprs)


def along_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **looks: WindowFunction,
) -> DataFrame:
    """Add one column per window function, ordering each key's rows by ``order_by`` ascending.

    Keys must be non-null, and the ordering must have no ties. Blocks are balanced range partitions. Their
    boundaries are sampled, so the partitions are materialized to keep them stable across task retries.
    """
    partitioned = rows.repartitionByRange(*map(F.expr, [*keys, *order_by]))
    with_partition_id = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range")
    )
    return apply_blockwise_windows(
        with_partition_id, keys, "_range", order_by, **looks
    ).drop("_range")


def apply_blockwise_windows(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str],
    **looks: WindowFunction,
) -> DataFrame:
    """Add one column per window function, ordering each key's rows by ``block`` and then ``order_by``."""
    block_keys = [*keys, "_block"]
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    summary_exprs = []
    cross_block_exprs = []
    result_exprs = []
    for name, window_fn in looks.items():
        summary_exprs.append(
            f"{window_fn.summary.format(value=window_fn.value, position=sort_key)} AS _summary_{name}"
        )
        cross_block_exprs.append(
            f"{_window_sql(window_fn, f'_summary_{name}', keys, ['_block'])} AS _outside_{name}"
        )
        in_block_expr = _window_sql(window_fn, window_fn.value, block_keys, order_by)
        result_exprs.append(
            f"{window_fn.combine.format(inside=in_block_expr, outside=f'_outside_{name}')} AS {name}"
        )

    # Applying the join's implied null filter explicitly keeps both input subplans identical, so they are computed once.
    with_block_id = rows.selectExpr("*", f"{block} AS _block").filter(
        all_not_null(*block_keys)
    )
    cross_block_values = aggregate(
        with_block_id, block_keys, *summary_exprs
    ).selectExpr(*block_keys, *cross_block_exprs)
    return with_block_id.join(cross_block_values, block_keys).selectExpr(
        *rows.columns, *result_exprs
    )


def _nearest_non_null(value: str, descending: bool) -> WindowFunction:
    summary = (
        "min_by" if descending else "max_by"
    ) + "({value}, IF(({value}) IS NULL, NULL, {position}))"
    return WindowFunction(
        value,
        descending,
        summary,
        "last({value}, true)",
        "coalesce({inside}, {outside})",
    )


def _running_total(value: str, descending: bool) -> WindowFunction:
    return WindowFunction(
        value,
        descending,
        "sum({value})",
        "sum({value})",
        "coalesce({inside}, 0) + coalesce({outside}, 0)",
    )


def _window_sql(
    window_fn: WindowFunction, value: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    # Reverse the sort to read following rows, because Spark recomputes a forward-looking frame for every row.
    order_clause = ", ".join(
        f"{expr} {'DESC' if window_fn.descending else 'ASC'}" for expr in order_by
    )
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{window_fn.gather.format(value=value)} OVER ({partition_clause}ORDER BY {order_clause} {window_fn.frame})"
