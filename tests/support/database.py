"""Helpers for an embedded Derby database. Derby ships with Spark, runs in-process and opens no port."""

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def create_in_memory_database(spark: SparkSession, log_dir: Path) -> str:
    """Return the JDBC URL of an empty in-memory database."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(log_dir / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def write_database_table(df: DataFrame, url: str, table: str) -> None:
    """Write a DataFrame over JDBC, casting timestamps to strings because Derby stores them in the JVM's time zone.

    Spark writes strings as CLOB, which Derby cannot compare, so ``table`` is a view that casts them to VARCHAR.
    """
    string_cols = {
        column for column, dtype in df.dtypes if dtype in ("string", "timestamp_ntz")
    }
    cast_df = df.withColumns(
        {column: df[column].cast("string") for column in string_cols}
    )
    cast_df.coalesce(1).write.jdbc(url, f"{table}_raw")
    select_exprs = (
        f'CAST("{c}" AS VARCHAR(8000)) AS "{c}"' if c in string_cols else f'"{c}"'
        for c in df.columns
    )
    execute(
        df.sparkSession,
        url,
        f"CREATE VIEW {table} AS SELECT {', '.join(select_exprs)} FROM {table}_raw",
    )


def execute(spark: SparkSession, url: str, statement: str) -> None:
    """Execute a single SQL statement over JDBC."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()
