"""Shared streaming utilities: the file source, exactly-once sink helpers and the job runner."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingsnap.functions.literals import literal_list
from ratingsnap.operators.joins import matching
from ratingsnap.sources.schemas import raw_schema
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.workspace import create_empty_dataframe

# State grows with the number of entities, so default to off-heap RocksDB storage with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream the Parquet files in ``path`` and its subdirectories, using the table's raw schema."""
    reader = spark.readStream.schema(raw_schema(table))
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    ).parquet(path)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to the table. Spark replays the last batch after a crash."""
    return table.progress(default=-1) < batch_id


def read_affected_rows(table: StoredTable, partition_col: str, key: str) -> DataFrame:
    """Return all rows whose ``key`` appears in the last write.

    The key must determine ``partition_col``, because partitions outside the last write are pruned.
    """
    last_write_df = table.read(last_write_only=True)
    partitions = last_write_df.selectExpr(f"collect_set({partition_col})").first()[0]
    return matching(
        table.read().filter(
            f"{partition_col} IN ({literal_list(partitions)})"
            if partitions
            else "false"
        ),
        last_write_df,
        key,
    )


def load_or_build_table(
    table: StoredTable, build: Callable[[], DataFrame], cache_key: str | None = None
) -> DataFrame:
    """Read the table, building it first if it does not exist. Raise if it was built for a different ``cache_key``."""
    if not table.exists():
        table.overwrite(build(), progress=cache_key)
    elif table.progress() != cache_key:
        raise ValueError(
            f"{table.path} was built for {table.progress()}, not for {cache_key}"
        )
    return table.read()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result table.

    The checkpoint is stored under ``folder``, so a restarted job resumes where it stopped.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: StoredTable
    folder: str

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query, passing options such as ``processingTime`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
        """
        writer = _with_isolated_session(
            self.stream, state_partitions
        ).writeStream.outputMode("update")
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self._apply).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the job's original session; the stream's cloned session cannot split hot keys.
        self.apply_batch(
            create_empty_dataframe(self.stream.sparkSession, batch_df.schema).union(
                batch_df
            ),
            batch_id,
        )


def _with_isolated_session(
    stream_df: DataFrame, state_partitions: int | None
) -> DataFrame:
    """Rebind the stream to a copy of its session so its state store settings do not affect other jobs."""
    shared_session = stream_df.sparkSession
    isolated_session = stream_df.sparkSession.newSession()
    for name, value in {**_STATE_DEFAULTS, **shared_session.conf.getAll}.items():
        if name.startswith(
            "spark.sql.streaming.stateStore"
        ) or isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    if state_partitions:
        isolated_session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
