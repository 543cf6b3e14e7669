"""Resumable backfill of multiple report dates into one stored table."""

import calendar
import logging
from collections.abc import Sequence
from datetime import date, datetime

from ratingsnap.plans.report import build_reports
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def list_month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates from ``start_date`` to ``end_date``, inclusive."""
    months = (
        (year, month)
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    month_ends = (
        date(year, month, calendar.monthrange(year, month)[1]) for year, month in months
    )
    return [day for day in month_ends if start_date <= day <= end_date]


def get_completed_dates(table: StoredTable) -> list[date]:
    """Return the report dates committed to the table, including those with an empty report."""
    return [
        date.fromisoformat(day) for day in table.progress(default={}).get("dates", [])
    ]


def backfill(
    warehouse: Warehouse,
    report_dates: Sequence[date],
    table: StoredTable,
    *,
    cutover: datetime = CUTOVER,
    dates_per_pass: int = 12,
    stop_after: int | None = None,
) -> list[date]:
    """Append missing reports to the table, partitioned by ``report_date``, and return their dates.

    Each batch of dates shares one pass over the warehouse. Its rows and progress metadata are
    committed atomically, so partial output from an interrupted run is never read and is rebuilt on
    resume. ``stop_after`` limits the number of dates in this run, leaving the rest for the next.
    """
    stored_cutover = table.progress(default={}).get("cutover", str(cutover))
    if stored_cutover != str(cutover):
        raise ValueError(
            f"{table.path} holds reports with the cut-over {stored_cutover}, not {cutover}"
        )

    completed_dates = get_completed_dates(table)
    pending_dates = sorted(set(report_dates) - set(completed_dates))[:stop_after]
    for offset in range(0, len(pending_dates), dates_per_pass):
        batch = pending_dates[offset : offset + dates_per_pass]
        completed_dates = sorted([*completed_dates, *batch])
        progress = {
            "cutover": str(cutover),
            "dates": [day.isoformat() for day in completed_dates],
        }
        table.append(
            build_reports(warehouse, batch, cutover=cutover),
            partition_by=["report_date"],
            progress=progress,
        )
        logger.info(
            "stored %d reports from %s to %s in %s",
            len(batch),
            batch[0],
            batch[-1],
            table.path,
        )
    return pending_dates
