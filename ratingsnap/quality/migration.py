"""Reconcile the legacy and current table generations and measure the impact on the report."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal
from ratingsnap.functions.text import normalize_code
from ratingsnap.operators.compare import compare_snapshots
from ratingsnap.operators.reduce import aggregate
from ratingsnap.plans import identity, report, scenarios, statements
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.warehouse import Warehouse

# Approval IDs and load timestamps are specific to each generation, so they are not compared.
COMPARED_SCENARIO_COLUMNS = (
    "entity_id",
    "context",
    "approved_at",
    "next_review_at",
    "model_id",
    "approval_status",
    "is_deleted",
    "is_latest_approved",
    "is_primary",
)


def reconcile_statements(warehouse: Warehouse) -> DataFrame:
    """Compare the latest legacy and current versions, returning one row per statement key."""
    version_struct = f"struct({', '.join(statements.VERSION_ORDER)})"
    latest_versions = aggregate(
        statements.statement_versions(warehouse),
        ["statement_key"],
        f"max(IF(generation = 'legacy', {version_struct}, NULL)) AS old",
        f"max(IF(generation = 'current', {version_struct}, NULL)) AS new",
    )
    is_equal = " AND ".join(
        f"old.{field} <=> new.{field}"
        for field in ("version_id", "fiscal_year", "sales", "assets")
    )
    return latest_versions.selectExpr(
        "statement_key",
        f"""CASE WHEN new IS NULL THEN 'only_legacy' WHEN old IS NULL THEN 'only_current'
                 WHEN {is_equal} THEN 'equal' ELSE 'different' END AS status""",
        "old.version_id AS legacy_version",
        "new.version_id AS current_version",
        "new.sales - old.sales AS sales_gap",
        "new.assets - old.assets AS assets_gap",
    )


def reconcile_scenarios(warehouse: Warehouse, cutover: datetime = CUTOVER) -> DataFrame:
    """Find scenarios approved at or before the cutover whose legacy and current row counts differ."""
    counts = aggregate(
        scenarios.both_generations(warehouse).filter(
            f"approved_at <= {literal(cutover)}"
        ),
        COMPARED_SCENARIO_COLUMNS,
        "count_if(generation = 'legacy') AS legacy_rows",
        "count_if(generation = 'current') AS current_rows",
    )
    return counts.filter("legacy_rows != current_rows")


def reconcile_identities(warehouse: Warehouse) -> DataFrame:
    """Find entity versions that are missing from one generation or whose codes differ in formatting or value."""
    codes_match = " AND ".join(
        f"{normalize_code(f'legacy_codes.{code}')} <=> {normalize_code(f'current_codes.{code}')}"
        for code in ("cdi", "afm")
    )
    mismatches = identity.codes_by_version(warehouse).filter(
        "NOT legacy_codes <=> current_codes"
    )
    return mismatches.selectExpr(
        "entity_id",
        "version_id",
        f"""CASE WHEN current_codes IS NULL THEN 'only_legacy' WHEN legacy_codes IS NULL THEN 'only_current'
                 WHEN {codes_match} THEN 'spelling' ELSE 'different' END AS status""",
        "legacy_codes.cdi AS legacy_cdi",
        "current_codes.cdi AS current_cdi",
        "legacy_codes.afm AS legacy_afm",
        "current_codes.afm AS current_afm",
    )


def cutover_impact(
    warehouse: Warehouse, report_date: date, cutover: datetime = CUTOVER
) -> DataFrame:
    """Show how each legacy rating's report rows would change if they were read from the current tables.

    Each legacy rating is duplicated, once per generation, so that a single report plan evaluates both.
    """
    ratings_per_generation = (
        scenarios.latest_ratings(warehouse, report_date, cutover)
        .filter("generation = 'legacy'")
        .selectExpr(
            "* EXCEPT (generation)", "explode(array('legacy', 'current')) AS generation"
        )
    )
    rows = report.reported(
        report.ReportPlan(ratings_per_generation, warehouse, cutover=None).lines,
        "generation = 'current' AS is_new",
    )
    comparison = compare_snapshots(
        rows, ["entity_id"], kind="max(kind)", sales="sum(sales)", assets="sum(assets)"
    )
    return comparison.drop("in_old", "in_new")
