"""Daily export job: build the report for a date, write it as CSV and record the run status for the scheduler."""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import SparkSession

from ratingsnap.delivery.render import REPORT_ORDER, render_report
from ratingsnap.plans.report import ReportBatch, build_report
from ratingsnap.plans.scenarios import FINANCIAL_ONLY, Models
from ratingsnap.settings import CUTOVER
from ratingsnap.sources import report_files
from ratingsnap.sources.dated_archive import DatedArchive, dated_folder
from ratingsnap.sources.files import Folder
from ratingsnap.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The archive's status marker file, and the entries a run can append to it.
STATUS_FILE = "_status"
SUCCESS = "0|SUCCESS"
FAILURE = "1|FAILURE"


def export_report(
    spark: SparkSession,
    report_date: date | str,
    source: str | Callable[[], Warehouse],
    archive: str,
    *,
    run_day: date | None = None,
    cutover: datetime = CUTOVER,
    models: Models = FINANCIAL_ONLY,
    batch: ReportBatch | None = None,
) -> str:
    """Write the report for a date to the archive and return its directory. A rerun overwrites only that date.

    ``source`` is a directory of Parquet tables or a callable that returns a warehouse. ``run_day``
    (default: today) determines which review dates have expired. Failures are recorded in the status
    marker and re-raised. Any report left missing by a killed run is restored first. Exports from the
    same source with the same ``batch`` of dates share one pass over that source.
    """
    with _status_marker(Folder(spark, archive)):
        DatedArchive(spark, archive).recover()
        parsed_date = (
            parse_date(report_date) if isinstance(report_date, str) else report_date
        )
        logger.info("building the report of %s", parsed_date)
        warehouse = (
            source()
            if callable(source)
            else Warehouse.from_parquet(spark, source, check=True)
        )
        report_df = build_report(
            warehouse, parsed_date, cutover=cutover, models=models, batch=batch
        )
        report_files.write_report(
            render_report(report_df, run_day or date.today()),
            REPORT_ORDER,
            archive,
            parsed_date,
        )
    report_dir = dated_folder(archive, parsed_date)
    logger.info("delivered the report to %s", report_dir)
    return report_dir


def parse_date(text: str) -> date:
    """Parse ``2024-06-30``, ``2024/06/30`` or ``20240630``. Day-first formats are rejected as ambiguous."""
    match = re.fullmatch(r"([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})", text.strip())
    if not match:
        raise ValueError(f"cannot read {text!r} as a date; write it as yyyy-MM-dd")
    return date(int(match[1]), int(match[3]), int(match[4]))


@contextmanager
def _status_marker(archive: Folder) -> Iterator[None]:
    try:
        yield
    except BaseException:
        archive.append_line(STATUS_FILE, FAILURE)
        raise
    archive.append_line(STATUS_FILE, SUCCESS)
