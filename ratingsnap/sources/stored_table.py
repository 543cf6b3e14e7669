"""Parquet tables with atomic overwrite, append and upsert."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.sources.files import Folder
from ratingsnap.workspace import create_empty_dataframe

# Maximum number of active parts per table. Writes trigger compaction as needed.
MAX_PARTS = 16


class StoredTable:
    """A single-writer table stored as immutable Parquet directories named ``part=<n>``.

    Each write adds a part and then replaces the manifest that lists the active parts, so an interrupted
    write is never visible and can safely be retried. An upsert writes only the rows for changed keys.
    Files are never deleted, so concurrent readers are safe; see :meth:`obsolete_paths`.

    Every write can commit ``progress``, any JSON value, atomically with its data. Rows are sorted by
    ``sort_by`` within each file.
    """

    def __init__(self, spark: SparkSession, path: str, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self._sort_by = sort_by
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._state())

    def progress(self, default: Any = None) -> Any:
        """Return the progress recorded by the last commit, or ``default`` if there is none."""
        recorded = self._state().get("progress")
        return default if recorded is None else recorded

    def read(self, *, last_write_only: bool = False) -> DataFrame:
        """Return a snapshot of the table, or of only its last write. Later writes do not affect the snapshot."""
        state = self._state()
        if not state:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        parts = state["parts"]
        keys = state["keys"]
        schema = StructType.fromJson(state["schema"])
        if not parts:
            return create_empty_dataframe(self.spark, schema)
        if last_write_only:
            parts = parts[-1:]
        df = self._read_parts(parts, schema)
        if keys and len(parts) > 1:
            # Read the upserts separately so Spark knows their size. While they are small, nothing else is shuffled.
            latest_df = aggregate(
                self._read_parts(parts[1:], schema), keys, "max(part) AS _newest"
            )
            df = skew_join(df, latest_df, keys, "left", nulls_match=True).filter(
                "part = coalesce(_newest, part)"
            )
        return df.filter("_removed IS NULL").selectExpr(*schema.names)

    def create(self, schema: StructType) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(schema, parts=[], keys=[], partition_by=[], progress=None)
        return self

    def overwrite(self, df: DataFrame, progress: Any = None) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df, kept=[], keys=[], progress=progress)

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), progress: Any = None
    ) -> None:
        """Append ``df`` to the table. Not supported for tables that receive upserts."""
        state = self._state()
        if state.get("keys"):
            raise ValueError(
                f"{self.path} is upserted by {state['keys']} and cannot be appended to"
            )
        if len(state.get("parts", [])) >= MAX_PARTS:
            self._fold_small_parts(state)
        self._commit(
            df,
            kept=self._state().get("parts", []),
            keys=[],
            progress=progress,
            partition_by=partition_by,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        progress: Any = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert or replace all rows for each key in ``df``, and delete keys that appear only in ``cleared``."""
        state = self._state()
        active_parts = state.get("parts", [])
        if len(active_parts) > 1 and state["keys"] != list(keys):
            raise ValueError(
                f"{self.path} has parts that were not written by the keys {list(keys)}"
            )
        if cleared is not None:
            df = union_by_name(df, cleared.selectExpr(*keys, "true AS _removed"))
        partition_by = partition_by or state.get("partition_by", ())
        self._commit(
            df,
            kept=active_parts,
            keys=keys,
            progress=progress,
            partition_by=partition_by,
        )
        if len(active_parts) >= MAX_PARTS:
            self.compact()

    def compact(self) -> None:
        """Compact all active parts into one."""
        state = self._state()
        self._commit(
            self.read(),
            kept=[],
            keys=[],
            progress=state["progress"],
            partition_by=state["partition_by"],
        )

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and uncommitted parts, which can be deleted once no reader uses them."""
        parts = self._state().get("parts")
        if not parts:
            return []
        all_parts = (
            int(name.removeprefix("part="))
            for name in self._folder.names()
            if name.startswith("part=")
        )
        return [
            f"{self.path}/part={part}"
            for part in sorted(all_parts)
            if part < parts[-1] and part not in parts
        ]

    def _fold_small_parts(self, state: dict[str, Any]) -> None:
        """Compact from the first part that is no larger than all later ones combined, to limit write amplification."""
        parts = state["parts"]
        schema = StructType.fromJson(state["schema"])
        sizes = [self._folder.size(f"part={part}") for part in parts]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        df = self._read_parts(parts[start:], schema).selectExpr(*schema.names)
        self._commit(
            df,
            kept=parts[:start],
            keys=[],
            progress=state["progress"],
            partition_by=state["partition_by"],
        )

    def _read_parts(self, parts: Sequence[int], schema: StructType) -> DataFrame:
        read_schema = (
            StructType(list(schema)).add("_removed", "boolean").add("part", "long")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/part={part}" for part in parts))

    def _commit(
        self,
        df: DataFrame,
        kept: list[int],
        keys: Sequence[str],
        progress: Any,
        partition_by: Sequence[str] = (),
    ) -> None:
        part_ids = count(1 + max(self._state().get("parts", []), default=-1))
        part = next(
            part_id for part_id in part_ids if not self._folder.holds(f"part={part_id}")
        )
        sorted_df = (
            df.sortWithinPartitions(*partition_by, *self._sort_by)
            if self._sort_by
            else df
        )
        sorted_df.write.partitionBy(*partition_by).parquet(f"{self.path}/part={part}")
        schema = StructType([field for field in df.schema if field.name != "_removed"])
        self._publish(
            schema,
            parts=[*kept, part],
            keys=keys,
            partition_by=partition_by,
            progress=progress,
        )

    def _publish(self, schema: StructType, **state: Any) -> None:
        self._folder.publish_text(
            "_state", json.dumps({**state, "schema": schema.jsonValue()})
        )

    def _state(self) -> dict[str, Any]:
        return (
            json.loads(self._folder.read_text("_state"))
            if self._folder.holds("_state")
            else {}
        )
