"""Exact order statistics without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratingsnap.operators.ordered import along_order, total, total_before
from ratingsnap.operators.reduce import aggregate


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the median of a non-null ``value`` per key, averaging the two middle values for even counts."""
    histogram = aggregate(df, [*keys, f"{value} AS _value"], "count(*) AS _rows")
    cumulative = along_order(
        histogram, keys, ["_value"], _below=total_before("_rows"), _all=total("_rows")
    )
    middle_values = cumulative.filter(
        "_all BETWEEN 2 * _below AND 2 * (_below + _rows)"
    )
    return aggregate(middle_values, keys, f"avg(_value) AS {output_col}")


def day_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    days_col: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, str],
) -> DataFrame:
    """Return one row per key with the named conditional counts and nearest-rank percentiles of a day count.

    Null day counts are excluded from the percentiles. The window runs over a histogram, whose size
    is bounded by the date range rather than the row count.
    """
    histogram = aggregate(
        df,
        [*keys, days_col],
        f"count({days_col}) AS _rows",
        *(f"count_if({condition}) AS {name}" for name, condition in counts.items()),
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_clause} ORDER BY {days_col}) AS _reached",
        f"sum(_rows) OVER ({partition_clause}) AS _all",
    )
    return aggregate(
        cumulative,
        keys,
        *(f"sum({name}) AS {name}" for name in counts),
        *(
            f"min(IF(100 * _reached >= {percentile} * _all, {days_col}, NULL)) AS {name}"
            for name, percentile in percentiles.items()
        ),
    )
