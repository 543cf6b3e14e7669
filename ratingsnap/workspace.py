"""Utilities for intermediate storage that survives executor loss, and for running Spark jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that the whole cluster can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratingsnap-")
    if not (
        active_dir
        and urlparse(active_dir).path.startswith(urlparse(checkpoint_dir).path)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, computing it once and truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so Spark plans downstream joins using the actual data size.

    A checkpoint retains its plan's size estimate, which grows without bound in iterative self-joins.
    """
    path = make_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context ends, unless the session already configures cleanup.

    Otherwise the files remain until garbage collection runs on the driver. Intended for steps that write their
    result to storage.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    return spark.range(0).limit(0).select().to(schema.toNullable())


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs do not wait for large ones."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
