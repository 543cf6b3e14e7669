"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

# Session config for the row count above which a key is considered hot.
HOT_ROWS_CONFIG_KEY = "spark.ratingsnap.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of all hot values of ``keys``, and whether ``any`` value is hot.

    The hashes only route rows between two exact algorithms, so they never affect results. They are
    materialized, so Spark knows their size and broadcasts them when they are small enough.
    """

    keys: Sequence[str]
    hashes: DataFrame
    any: bool

    @classmethod
    def of(cls, keys: Sequence[str], *dfs: DataFrame) -> HotKeys:
        """Detect hot keys by counting rows across all inputs. Runs eagerly and reads only the key columns."""
        key_hashes = union_by_name(
            *(df.selectExpr(f"{_hash(keys)} AS _hot_hash") for df in dfs)
        )
        threshold = int(
            key_hashes.sparkSession.conf.get(HOT_ROWS_CONFIG_KEY, str(DEFAULT_HOT_ROWS))
        )
        key_counts = aggregate(key_hashes, ["_hot_hash"], "count(*) AS size")
        hot_hashes = materialize_as_table(
            key_counts.filter(f"size > {threshold}").drop("size")
        )
        return cls(keys, hot_hashes, not hot_hashes.isEmpty())

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._join(df, "left_anti") if self.any else df

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.hashes, F.expr(f"{_hash(self.keys)} = _hot_hash"), how)


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
