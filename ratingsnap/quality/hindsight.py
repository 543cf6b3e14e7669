"""Point-in-time checks that compare the report with the data available at the time."""

from datetime import date

from pyspark.sql import DataFrame

from ratingsnap.functions import context
from ratingsnap.functions.dates import days_between, month_start
from ratingsnap.functions.literals import literal
from ratingsnap.operators.joins import all_not_null
from ratingsnap.operators.quantiles import day_percentiles
from ratingsnap.operators.reduce import aggregate
from ratingsnap.plans import scenarios, statements
from ratingsnap.plans.report import ReportPlan
from ratingsnap.settings import APPROVED_STATUS
from ratingsnap.sources.warehouse import Warehouse


def backdating_gaps(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Find entities missing or outdated in a backdated report because ``is_latest_approved`` was later cleared."""
    approvals = scenarios.approved_as_of(
        scenarios.approved(warehouse["scenario_current"]), report_date
    )
    gaps = aggregate(
        approvals.filter("entity_id IS NOT NULL"),
        ["entity_id"],
        "max(struct(approved_at, approval_id)) AS actual",
        "max(struct(approved_at, approval_id)) FILTER (WHERE is_latest_approved) AS flagged",
    ).filter("flagged IS NULL OR flagged.approved_at < actual.approved_at")
    # Unpivot the two scenarios into rows so that a single join looks up both grades.
    unpivoted = gaps.selectExpr(
        "entity_id", "stack(2, true, actual, false, flagged) AS (is_actual, scenario)"
    )
    graded = scenarios.with_grade(
        unpivoted.filter("scenario IS NOT NULL").selectExpr(
            "entity_id", "is_actual", "scenario.*"
        ),
        scenarios.final_grades(warehouse),
    )
    return aggregate(
        graded,
        ["entity_id"],
        "IF(every(is_actual), 'vanished', 'outdated') AS gap",
        "max(approved_at) FILTER (WHERE is_actual) AS true_approved_at",
        "max(grade) FILTER (WHERE is_actual) AS true_grade",
        "max(approved_at) FILTER (WHERE NOT is_actual) AS reported_approved_at",
        "max(grade) FILTER (WHERE NOT is_actual) AS reported_grade",
    )


def find_lookahead_bias(plan: ReportPlan) -> DataFrame:
    """Find ratings whose top-ranked statement changes when ranking uses only the headers visible to the rating."""
    visible_headers = statements.visible_rows(
        plan.listed, plan.warehouse["statement_legacy"]
    )
    known_dates = aggregate(
        visible_headers,
        ["entity_id", "statement_id"],
        "max(statement_date_key) AS statement_date_key",
    )
    top_statement_expr = f"max({statements.PRECEDENCE}).statement_id"
    top_ranked = aggregate(
        plan.candidates, ["entity_id"], f"{top_statement_expr} AS ranked_statement_id"
    )
    top_known = aggregate(
        known_dates, ["entity_id"], f"{top_statement_expr} AS known_statement_id"
    )
    return top_ranked.join(top_known, "entity_id", "left").filter(
        "NOT ranked_statement_id <=> known_statement_id"
    )


def version_drift(plan: ReportPlan) -> DataFrame:
    """Compare each reported statement version with the version pinned in the rating's context."""
    versions = plan.lines.filter("outcome = 'with_financials'").selectExpr(
        "entity_id",
        "statement_key",
        "statement_id",
        "version_id AS reported_version",
        f"{context.pinned_version('context', 'statement_id')} AS pinned_version",
    )
    return versions.selectExpr(
        "*",
        """CASE WHEN reported_version > pinned_version THEN 'newer' WHEN reported_version < pinned_version THEN 'older'
                WHEN reported_version = pinned_version THEN 'same' ELSE 'unknown' END AS drift""",
    )


def load_lags(scenario_rows: DataFrame) -> DataFrame:
    """Summarize the lag in days between approval and first warehouse load, by approval month."""
    approvals = scenario_rows.filter(
        f"approval_status = {literal(APPROVED_STATUS)} AND {all_not_null('entity_id', 'approved_at', 'loaded_at')}"
    )
    lags = aggregate(
        approvals, ["entity_id", "approved_at"], "min(loaded_at) AS loaded_at"
    ).selectExpr(
        f"{month_start('approved_at')} AS approval_month",
        f"{month_start('loaded_at')} AS load_month",
        f"{days_between('approved_at', 'loaded_at')} AS lag_days",
    )
    return day_percentiles(
        lags,
        ["approval_month"],
        "lag_days",
        percentiles={"median_days": 50, "p95_days": 95, "max_days": 100},
        counts={"approvals": "true", "after_month_end": "load_month > approval_month"},
    )
