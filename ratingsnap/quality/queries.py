"""Entry points that run the data quality checks on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.plans.report import ReportPlan
from ratingsnap.quality import (
    hindsight,
    integrity,
    migration,
    old_export,
    old_history,
    provenance,
    validation,
)
from ratingsnap.settings import REPORT_DATE
from ratingsnap.sources.schemas import OLD_EXPORT_COLUMNS
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import make_temp_path

PAST_REPORT_DATE = date(2022, 12, 31)


def scenario_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the scenarios into accepted and quarantine tables, and return the quarantined rows."""
    output = output or make_temp_path(spark, "validation")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    scenarios = Warehouse.from_parquet(spark, source, check=True).raw(
        "scenario_current"
    )
    validation.quarantine_scenarios(
        scenarios, StoredTable(spark, f"{output}/accepted"), quarantine
    )
    return quarantine.read().selectExpr(
        "approval_id", "entity_id", "context", "approved_at", "loaded_at", "faults"
    )


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count foreign key violations, which cause missing grades, identities or financials in the report."""
    return integrity.count_orphans(Warehouse.from_parquet(spark, source))


def duplicate_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where the report depends on a tie-break."""
    return integrity.key_conflicts(Warehouse.from_parquet(spark, source))


def statement_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the latest legacy and current versions of each statement."""
    return migration.reconcile_statements(Warehouse.from_parquet(spark, source))


def scenario_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find scenarios approved at or before the cutover whose legacy and current row counts differ."""
    return migration.reconcile_scenarios(Warehouse.from_parquet(spark, source))


def identity_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find entity versions that are missing from one generation or have mismatched codes."""
    return migration.reconcile_identities(Warehouse.from_parquet(spark, source))


def cutover_impact(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Show how the report would change if the legacy financials were retired."""
    return migration.cutover_impact(Warehouse.from_parquet(spark, source), report_date)


def backdated_rating_gaps(
    spark: SparkSession, source: str, report_date: date = PAST_REPORT_DATE
) -> DataFrame:
    """Find entities missing or outdated in a backdated report because they were later re-rated."""
    return hindsight.backdating_gaps(Warehouse.from_parquet(spark, source), report_date)


def ranking_lookahead(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find ratings whose top-ranked statement depends on rows loaded later or filed under another entity."""
    return hindsight.find_lookahead_bias(
        ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    )


def pinned_version_drift(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each reported statement version with the version pinned in the rating's context."""
    return hindsight.version_drift(
        ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    )


def fallback_trace(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each statement listed by a latest rating, with the reason it was reported or skipped."""
    return provenance.fallback_trace(
        ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    )


def tie_break_exposure(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find reported entities whose rows depend on a tie that another implementation may break differently."""
    return provenance.decisive_ties(
        ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    )


def load_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile approval load lag by month, to decide when a month-end report is safe to run."""
    return hindsight.load_lags(
        Warehouse.from_parquet(spark, source)["scenario_current"]
    )


def amount_text_compat(spark: SparkSession, source: str) -> DataFrame:
    """Return each amount in the legacy export and report formats, flagging any differences."""
    return old_export.format_amounts(
        Warehouse.from_parquet(spark, source)["statement_current"]
    )


def old_export_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Classify each line that differs between the legacy exports and the reports for the same dates."""
    return old_export.reconcile(
        _old_lines(spark, source), Warehouse.from_parquet(spark, source)
    )


def old_export_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the legacy exports into a typed history table and quarantine lines that fail to parse."""
    output = output or make_temp_path(spark, "old-reports")
    history = StoredTable(spark, f"{output}/history")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    return old_history.import_lines(_old_lines(spark, source), history, quarantine)


def _old_lines(spark: SparkSession, source: str) -> DataFrame:
    lines = spark.read.parquet(f"{source}/old_export.parquet")
    return lines.selectExpr(
        *(
            f"CAST({column} AS {sql_type})"
            for column, sql_type in OLD_EXPORT_COLUMNS.items()
        )
    )
