"""An archive with one full snapshot per report date. A rerun replaces its own partition, and nothing is deleted."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from ratingsnap.sources.files import Folder

# Staged and superseded snapshots are stored in a sibling directory named after the archive plus this suffix.
SNAPSHOTS_SUFFIX = "-editions"

_DRAFT, _SUPERSEDED = "draft-", "superseded-"


def dated_folder(archive_path: str, report_date: date) -> str:
    """Return the archive's partition path for a report date."""
    return f"{archive_path}/{_folder_name(f'{report_date:%Y%m%d}')}"


class DatedArchive:
    """Stage snapshots and publish each with two renames: move the old partition out, then move the new one in.

    The old snapshot is retained as a record of what readers may have seen, and is restored if the second rename
    does not complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._dates = Folder(spark, path)
        self._editions = Folder(spark, self._dates.uri + SNAPSHOTS_SUFFIX)

    @contextmanager
    def new_edition(self, report_date: date) -> Iterator[str]:
        """Yield a staging path for a new snapshot, and publish it if the block exits without an error."""
        self.recover()
        snapshot_id = f"{report_date:%Y%m%d}-{uuid.uuid4().hex}"
        yield f"{self._editions.uri}/{_DRAFT}{snapshot_id}"

        partition_name = _folder_name(snapshot_id)
        self._dates.make_subfolder(".")
        if self._dates.holds(partition_name):
            self._dates.rename(
                partition_name, _SUPERSEDED + snapshot_id, into=self._editions
            )
        try:
            self._editions.rename(
                _DRAFT + snapshot_id, partition_name, into=self._dates
            )
        except BaseException:
            self.recover()
            raise

    def recover(self) -> None:
        """Restore the previous snapshot of any partition left missing by a run interrupted between the two renames."""
        names = set(self._editions.names())
        for snapshot_id in (
            name.removeprefix(_DRAFT) for name in names if name.startswith(_DRAFT)
        ):
            if _SUPERSEDED + snapshot_id in names and not self._dates.holds(
                _folder_name(snapshot_id)
            ):
                self._editions.rename(
                    _SUPERSEDED + snapshot_id,
                    _folder_name(snapshot_id),
                    into=self._dates,
                )


def _folder_name(snapshot_id: str) -> str:
    return f"report_date={snapshot_id.partition('-')[0]}"
