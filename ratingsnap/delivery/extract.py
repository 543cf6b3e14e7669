"""Write a typed warehouse extract for later runs and profile its columns."""

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.sources.schemas import CONVERSIONS, TABLES, TYPED_COLUMNS
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import run_in_parallel

_PROFILE_METRICS = ("row_count", "null_count", "distinct_count", "unreadable_count")


def write_extract(
    spark: SparkSession, warehouse: Warehouse, output_dir: str
) -> Warehouse:
    """Write all nine tables in full with typed ids and flags, overwriting any existing extract.

    Overwrites are atomic per table, not across tables: after a failure, rerun before using the extract.
    """
    # Open all tables first so that a missing one fails the run before anything is overwritten.
    typed_dfs = {table: warehouse[table] for table in TABLES}
    run_in_parallel(
        spark,
        lambda table: StoredTable(spark, f"{output_dir}/{table}").overwrite(
            typed_dfs[table]
        ),
        TABLES,
    )
    return Warehouse.from_extract(spark, output_dir)


def profile_extract(source: Warehouse, extract: Warehouse) -> DataFrame:
    """Return row, null, exact distinct and cast failure counts for each column of the extract."""
    column_counts = [_compute_column_counts(extract[table], table) for table in TABLES]
    cast_failures = [
        _count_cast_failures(source.raw(table), table) for table in CONVERSIONS
    ]
    agg_exprs = (
        f"coalesce(sum({metric}), 0) AS {metric}" for metric in _PROFILE_METRICS
    )
    return aggregate(
        union_by_name(*column_counts, *cast_failures),
        ["table_name", "column_name"],
        *agg_exprs,
    )


def _compute_column_counts(df: DataFrame, table: str) -> DataFrame:
    """Compute row, null and distinct counts for each column.

    Columns are scanned and grouped separately, so a task holds only one partition of one column's values. Multiple
    distinct counts in one aggregation would make it hold values from all columns, each expanded to full row width.
    """

    def profile_column(column: str) -> DataFrame:
        return aggregate(df, [f"{column} AS value"], "count(*) AS copies").selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "sum(copies) AS row_count",
            "sum(IF(value IS NULL, copies, 0)) AS null_count",
            "count(value) AS distinct_count",
        )

    return union_by_name(*map(profile_column, TYPED_COLUMNS[table]))


def _count_cast_failures(df: DataFrame, table: str) -> DataFrame:
    agg_exprs = {
        column: f"count({column}) - count({convert(f'CAST({column} AS STRING)')}) AS unreadable_count"
        for column, convert in CONVERSIONS[table].items()
    }
    return _aggregate_per_column(df, table, agg_exprs)


def _aggregate_per_column(
    df: DataFrame, table: str, agg_exprs: dict[str, str]
) -> DataFrame:
    """Evaluate all aggregates in a single table scan and return one row per column."""
    structs = ", ".join(
        f"struct('{column}' AS column_name, {expr})"
        for column, expr in agg_exprs.items()
    )
    return df.selectExpr(f"array({structs}) AS entries").selectExpr(
        f"'{table}' AS table_name", "inline(entries)"
    )
