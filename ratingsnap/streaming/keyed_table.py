"""Key lookups on a stored table that avoid a full scan or shuffle for each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.functions.literals import literal_list
from ratingsnap.operators.joins import matching
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.streaming.runner import is_batch_pending

BUCKETS = 4096


class BucketedTable:
    """An append-only table whose files are sorted by a hash bucket of ``key`` to enable Parquet data skipping."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._table = StoredTable(spark, path, sort_by=["_bucket"])
        self._key = key
        self._bucket = f"pmod(hash({key}), {BUCKETS})"

    def add(self, df: DataFrame, batch_id: int = 0) -> BucketedTable:
        """Append a batch unless it has already been committed."""
        if is_batch_pending(self._table, batch_id):
            self._table.append(
                df.selectExpr("*", f"{self._bucket} AS _bucket"), progress=batch_id
            )
        return self

    def last_batch(self) -> DataFrame:
        """Return the last appended batch. It is read from storage, so Spark knows its size."""
        return self._table.read(last_write_only=True).drop("_bucket")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows whose key appears in ``keys_df``, which should be read from storage.

        The table is not shuffled as long as ``keys_df`` is small.
        """
        buckets = keys_df.selectExpr(f"collect_set({self._bucket})").first()[0]
        pruned_df = self._table.read().filter(
            f"_bucket IN ({literal_list(buckets)})" if buckets else "false"
        )
        return matching(pruned_df.drop("_bucket"), keys_df, self._key)
