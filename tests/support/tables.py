"""Helpers for building small warehouses and DataFrames from Python values."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratingsnap.sources.schemas import OLD_EXPORT_COLUMNS, TABLES, raw_columns

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(21,3)": pa.decimal128(21, 3),
}


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame from tuples, with a schema such as ``id BIGINT, code STRING``."""
    columns = dict(column.split(" ") for column in schema.split(", "))
    return spark.createDataFrame(
        make_arrow_table(columns, [dict(zip(columns, row)) for row in rows]), schema
    )


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows of one warehouse table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(raw_columns(table), rows), path)


def write_warehouse(base_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all nine tables and the old exports as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        write_table(base_dir / f"{table}.parquet", table, tables.get(table, []))
    pq.write_table(
        make_arrow_table(OLD_EXPORT_COLUMNS, tables.get("old_export", [])),
        base_dir / "old_export.parquet",
    )
    return str(base_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write records across all stages that run during ``action``."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total records read from files across all stages that run during ``action``."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    scala_context = spark.sparkContext._jsc.sc()

    def probe_next_stage_id() -> int:
        probe_data = spark.sparkContext._jvm.java.util.ArrayList([0])
        job = spark.sparkContext._jsc.parallelize(probe_data, 1).countAsync()
        job.get()
        scala_context.listenerBus().waitUntilEmpty()
        return (
            spark.sparkContext.statusTracker().getJobInfo(job.jobIds()[0]).stageIds[0]
        )

    start_id = probe_next_stage_id()
    action()
    stage_ids = [
        i
        for i in range(start_id, probe_next_stage_id())
        if spark.sparkContext.statusTracker().getStageInfo(i)
    ]
    return [
        scala_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
