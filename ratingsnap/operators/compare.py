"""Compare two snapshots of a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingsnap.operators.reduce import aggregate, union_by_name


def compare_snapshots(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Report whether each key's set of rows differs between two snapshots.

    ``df`` holds both snapshots, distinguished by a boolean ``is_new``. The result has ``in_old``,
    ``in_new`` and ``changed``, plus ``old_<name>`` and ``new_<name>`` for each named aggregate. Nulls
    compare as equal. Rows are matched individually, so a key's rows are never collected into a list.
    """
    data_cols = [column for column in df.columns if column != "is_new"]
    matched = aggregate(df, data_cols, "any(NOT is_new) AS _old", "any(is_new) AS _new")
    snapshot_aggs = [
        f"{measure} FILTER (WHERE _{snapshot}) AS {snapshot}_{name}"
        for name, measure in measures.items()
        for snapshot in ("old", "new")
    ]
    return aggregate(
        matched,
        keys,
        "any(_old) AS in_old",
        "any(_new) AS in_new",
        *snapshot_aggs,
        "any(_old != _new) AS changed",
    )


def unseen(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``. Nulls compare as equal.

    Unlike ``subtract``, this deduplicates rows map-side, before the shuffle.
    """
    combined = union_by_name(df, existing.selectExpr("*", "true AS _known"))
    return (
        aggregate(combined, df.columns, "count(_known) AS _known")
        .filter("_known = 0")
        .drop("_known")
    )
