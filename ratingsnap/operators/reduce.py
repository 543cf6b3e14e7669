"""Per-key reductions, implemented as aggregations so that hot keys are combined map-side before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregations given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return one row per key, with the ``order_by`` columns of its greatest row and any additional aggregations.

    Rows are compared column by column; nulls sort lowest and strings compare by code point. No other
    columns are taken from the greatest row, so the result never depends on input order.
    """
    max_expr = f"max(struct({', '.join(order_by)})) AS _greatest"
    return aggregate(df, keys, max_expr, *agg_exprs).selectExpr(
        "* EXCEPT (_greatest)", "_greatest.*"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
