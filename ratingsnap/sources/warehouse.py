"""Lazy, source-independent access to the warehouse tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsnap.functions.literals import literal
from ratingsnap.sources.schemas import (
    CONVERSIONS,
    TABLES,
    TIMESTAMPED_TABLES,
    raw_columns,
    raw_schema,
)
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.workspace import run_in_parallel


class WarehouseError(ValueError):
    """Raised when a table or a required column is missing."""


class Warehouse:
    """Access the nine tables by name: ``warehouse[name]`` converts types, ``warehouse.raw(name)`` does not."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, base_dir: str, *, check: bool = False
    ) -> Warehouse:
        """Read ``<base_dir>/<table>.parquet`` with the declared schemas.

        Spark returns nulls for declared columns that are missing from the files. ``check`` guards against
        this by reading a Parquet footer from each table first. Jobs that publish output should enable it.
        """
        if check:
            run_in_parallel(
                spark, lambda table: _check_parquet(spark, base_dir, table), TABLES
            )
        return cls(
            lambda table: spark.read.schema(raw_schema(table)).parquet(
                f"{base_dir}/{table}.parquet"
            )
        )

    @classmethod
    def from_extract(cls, spark: SparkSession, base_dir: str) -> Warehouse:
        """Read the typed tables written by :func:`ratingsnap.delivery.extract.write_extract`."""
        return cls(lambda table: StoredTable(spark, f"{base_dir}/{table}").read())

    @classmethod
    def from_frames(cls, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Create a warehouse from typed or raw DataFrames from any source."""
        return cls(lambda table: tables[table])

    def raw(self, table: str) -> DataFrame:
        """Return the source table without type conversion."""
        return self._open_table(table)

    def __getitem__(self, table: str) -> DataFrame:
        return conform_types(self.raw(table), table)

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given tables replaced."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self.raw(table)
        )

    def before(self, cutoff: datetime) -> Warehouse:
        """Return a warehouse without the rows loaded at or after ``cutoff``. Rows with a null load time are kept."""
        predicate = f"loaded_at < {literal(cutoff)} OR loaded_at IS NULL"
        return self.replacing(
            **{table: self.raw(table).filter(predicate) for table in TIMESTAMPED_TABLES}
        )

    def loads_since(self, cutoff: datetime) -> dict[str, DataFrame]:
        """Return the rows loaded at or after ``cutoff``, keyed by table. This is the complement of :meth:`before`."""
        return {
            table: self.raw(table).filter(f"loaded_at >= {literal(cutoff)}")
            for table in TIMESTAMPED_TABLES
        }


def conform_types(df: DataFrame, table: str) -> DataFrame:
    """Convert ID and flag columns that are still strings to their declared types. Supports streaming DataFrames."""
    converted_cols = {
        column: F.expr(convert(column))
        for column, convert in CONVERSIONS.get(table, {}).items()
        if (column, "string") in df.dtypes
    }
    return df.withColumns(converted_cols) if converted_cols else df


def _check_parquet(spark: SparkSession, base_dir: str, table: str) -> None:
    try:
        actual_cols = {
            column.lower()
            for column in spark.read.parquet(f"{base_dir}/{table}.parquet").columns
        }
    except AnalysisException as error:
        raise WarehouseError(f"table {table} is missing from {base_dir}") from error
    missing_cols = [
        column for column in raw_columns(table) if column not in actual_cols
    ]
    if missing_cols:
        raise WarehouseError(
            f"table {table} lacks the columns {', '.join(missing_cols)}"
        )
