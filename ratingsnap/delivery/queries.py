"""Queries that run the publishing jobs on a directory of Parquet tables and return the written data.

If ``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.delivery import audit, backfill, changes, evidence, extract
from ratingsnap.delivery.export import export_report
from ratingsnap.plans.report import ReportBatch
from ratingsnap.settings import REPORT_DATE, RUN_DAY
from ratingsnap.sources import report_files
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import make_temp_path

YEAR_END = date(2023, 12, 31)
FIRST_BACKFILL_DATE = date(2023, 7, 31)
LAST_REFRESH = datetime(2024, 4, 1)

# (report date, run day) pairs: two regular runs, a date before any approval, and a late rerun.
ARCHIVE_RUNS = (
    (YEAR_END, date(2024, 1, 1)),
    (REPORT_DATE, RUN_DAY),
    (date(2016, 12, 31), RUN_DAY),
    (YEAR_END, RUN_DAY),
)


def rating_report_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run the end-to-end export for a report date and read the rows back from the CSV output."""
    archive = output_dir or make_temp_path(spark, "reports")
    export_report(spark, report_date, source_dir, archive, run_day=run_day)
    return report_files.read_archive(spark, archive, report_date).drop("report_date")


def report_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run the export and return the raw CSV records with their line numbers."""
    archive = output_dir or make_temp_path(spark, "reports")
    export_report(spark, report_date, source_dir, archive, run_day=run_day)
    return report_files.read_records(spark, archive, report_date)


def dated_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[tuple[date, date]] = ARCHIVE_RUNS,
) -> DataFrame:
    """Run the export for each (report date, run day) pair and return the full archive contents."""
    archive = output_dir or make_temp_path(spark, "reports")
    batch = ReportBatch(
        report_date for report_date, _ in runs if isinstance(report_date, date)
    )
    for report_date, run_day in runs:
        export_report(
            spark, report_date, source_dir, archive, run_day=run_day, batch=batch
        )
    return report_files.read_archive(spark, archive)


def report_evidence_archive(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Snapshot a report's source rows, verify that they reproduce it, and return row counts by table and key."""
    warehouse = Warehouse.from_parquet(spark, source_dir, check=True)
    archive = output_dir or make_temp_path(spark, "evidence")
    return evidence.build_inventory(
        evidence.archive_evidence(spark, warehouse, report_date, archive)
    )


def entity_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Write an audit of why each selected entity has financials, lacks them or was excluded, plus a run summary."""
    warehouse = Warehouse.from_parquet(spark, source_dir, check=True)
    return audit.write_audit(
        warehouse, report_date, output_dir or make_temp_path(spark, "audit")
    )


def report_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start_date: date = FIRST_BACKFILL_DATE,
    end_date: date = REPORT_DATE,
) -> DataFrame:
    """Backfill month-end reports for a date range in two runs: one that stops halfway and one that resumes."""
    warehouse = Warehouse.from_parquet(spark, source_dir, check=True)
    path = output_dir or make_temp_path(spark, "backfill")
    report_dates = backfill.list_month_ends(start_date, end_date)
    backfill.backfill(
        warehouse,
        report_dates,
        StoredTable(spark, path),
        stop_after=len(report_dates) // 2,
    )
    backfill.backfill(warehouse, report_dates, StoredTable(spark, path))
    return StoredTable(spark, path).read()


def warehouse_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the nine tables, write a typed extract and profile its columns."""
    warehouse = Warehouse.from_parquet(spark, source_dir, check=True)
    return extract.profile_extract(
        warehouse,
        extract.write_extract(
            spark, warehouse, output_dir or make_temp_path(spark, "extract")
        ),
    )


def snapshot_changes(
    spark: SparkSession,
    source_dir: str,
    old_date: date = YEAR_END,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the report changes between two dates for downstream systems."""
    return changes.diff_reports(
        Warehouse.from_parquet(spark, source_dir), old_date, report_date
    )


def snapshot_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    last_refresh: datetime = LAST_REFRESH,
) -> DataFrame:
    """Write the report as of ``last_refresh``, then merge in the changes from later loads."""
    warehouse = Warehouse.from_parquet(spark, source_dir, check=True)
    table = StoredTable(spark, output_dir or make_temp_path(spark, "report"))
    changes.store_report(table, warehouse.before(last_refresh), report_date)
    changes.refresh_report(table, warehouse, warehouse.loads_since(last_refresh))
    return table.read()
