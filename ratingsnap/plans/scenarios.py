"""Select the effective rating for each entity and look up its grade."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ratingsnap.functions.grades import grade_bucket
from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, greatest_per_key, union_by_name
from ratingsnap.settings import APPROVED_STATUS, CUTOVER, FINANCIAL_MODEL
from ratingsnap.sources.warehouse import Warehouse

# Model ids to report on. None disables the filter, so rows with a null model id are included too.
Models = Collection[str] | None
FINANCIAL_ONLY = (FINANCIAL_MODEL,)

# Identifies a selected rating. An entity can have several when a run covers multiple dates or both generations.
RATING_KEY = ("entity_id", "approved_at", "generation")

# Ordering used to select the latest scenario. The grade is determined by approval_id, so it is never
# needed as a tiebreaker and can be joined after deduplication.
SCENARIO_ORDER = (
    "approved_at",
    "approval_id",
    "loaded_at",
    "context",
    "next_review_at",
    "model_id",
)


def both_generations(warehouse: Warehouse) -> DataFrame:
    """Union the current and legacy scenarios under a common schema, adding a ``generation`` column."""
    return union_by_name(
        warehouse["scenario_current"].selectExpr("'current' AS generation", "*"),
        warehouse["scenario_legacy"].selectExpr("'legacy' AS generation", "*"),
    )


def approved(scenarios: DataFrame, models: Models = FINANCIAL_ONLY) -> DataFrame:
    """Filter to approved scenarios, excluding deleted, draft, withdrawn and what-if rows, and rows with null flags."""
    approvals = scenarios.filter(
        f"NOT is_deleted AND is_primary AND approval_status = {literal(APPROVED_STATUS)} AND approved_at IS NOT NULL"
    )
    if models is None:
        return approvals
    return approvals.filter(
        f"model_id IN ({literal_list(models)})" if models else "false"
    )


def eligible(
    scenarios: DataFrame,
    report_date: date | None = None,
    models: Models = FINANCIAL_ONLY,
) -> DataFrame:
    """Filter to approvals flagged as latest, approved on or before ``report_date`` if given.

    The flag reflects the current state, so a backdated report can omit an entity that has since been re-rated.
    """
    latest_approvals = approved(scenarios, models).filter("is_latest_approved")
    return (
        latest_approvals
        if report_date is None
        else approved_as_of(latest_approvals, report_date)
    )


def approved_as_of(scenarios: DataFrame, report_date: date) -> DataFrame:
    """Filter to scenarios approved on or before ``report_date``, ignoring the time of day."""
    return scenarios.filter(f"CAST(approved_at AS DATE) <= {literal(report_date)}")


def route_by_cutover(scenarios: DataFrame, cutover: datetime = CUTOVER) -> DataFrame:
    """Add a ``generation`` column indicating whether a scenario's financials are in the legacy or current tables."""
    return scenarios.selectExpr(
        "*", f"IF(approved_at <= {literal(cutover)}, 'legacy', 'current') AS generation"
    )


def latest_ratings(
    warehouse: Warehouse,
    report_date: date,
    cutover: datetime = CUTOVER,
    models: Models = FINANCIAL_ONLY,
) -> DataFrame:
    """Return each entity's latest eligible scenario as of the report date, with its generation."""
    scenarios = eligible(warehouse["scenario_current"], report_date, models).filter(
        "entity_id IS NOT NULL"
    )
    return route_by_cutover(
        greatest_per_key(scenarios, ["entity_id"], SCENARIO_ORDER), cutover
    )


def ratings_in_force(
    warehouse: Warehouse,
    report_dates: Sequence[date],
    cutover: datetime = CUTOVER,
    models: Models = FINANCIAL_ONLY,
) -> DataFrame:
    """Compute :func:`latest_ratings` for multiple dates in one pass.

    Returns one row per rating with the ``report_dates`` on which it is effective. The window input
    has at most one row per entity and report date.
    """
    dates_sql = f"array({literal_list(sorted(set(report_dates)))})"
    scenarios = (
        eligible(warehouse["scenario_current"], max(report_dates), models)
        .filter("entity_id IS NOT NULL")
        .selectExpr(
            "*",
            f"array_min(filter({dates_sql}, day -> day >= CAST(approved_at AS DATE))) AS since",
        )
    )
    ratings = (
        greatest_per_key(scenarios, ["entity_id", "since"], SCENARIO_ORDER)
        .selectExpr(
            "*", "lead(since) OVER (PARTITION BY entity_id ORDER BY since) AS ended"
        )
        .selectExpr(
            "* EXCEPT (since, ended)",
            f"filter({dates_sql}, day -> day >= since AND (ended IS NULL OR day < ended)) AS report_dates",
        )
    )
    return route_by_cutover(ratings, cutover)


def with_generation_copies(
    ratings: DataFrame, warehouse: Warehouse, cutover: datetime | None
) -> DataFrame:
    """Add the count (``own_copies``) and latest ``own_review_date`` of each rating's rows in its generation's table.

    If ``cutover`` is given, each generation is filtered to its own side of it. Contexts can be long,
    so their MD5 hash is used in the grouping and join keys instead.
    """
    scenarios = eligible(both_generations(warehouse))
    if cutover is not None:
        cutover_sql = literal(cutover)
        scenarios = scenarios.filter(
            f"IF(generation = 'legacy', approved_at <= {cutover_sql}, approved_at > {cutover_sql})"
        )
    digest_sql = "unhex(md5(context)) AS digest"
    review_date_sql = "CAST(max(next_review_at) AS DATE) AS own_review_date"
    copy_counts = aggregate(
        scenarios, [*RATING_KEY, digest_sql], "count(*) AS own_copies", review_date_sql
    )
    return (
        ratings.selectExpr("*", digest_sql)
        .join(copy_counts, [*RATING_KEY, "digest"], "left")
        .drop("digest")
    )


def as_known_before(warehouse: Warehouse, cutoff: datetime) -> Warehouse:
    """Return the warehouse state before ``cutoff``, restoring the latest flags cleared by approvals loaded since.

    Grades and legacy amounts have no load timestamp, so their earlier state cannot be reconstructed.
    """
    is_new_sql = f"loaded_at >= {literal(cutoff)}"
    latest_approvals = aggregate(
        approved(warehouse["scenario_current"], models=None),
        ["entity_id"],
        f"max(IF({is_new_sql}, NULL, approved_at)) AS approved_at",
        f"max(IF({is_new_sql}, approved_at, NULL)) AS approved_again_at",
    )
    superseded = latest_approvals.filter("approved_again_at > approved_at")
    snapshot = warehouse.before(cutoff)

    def restore_latest_flag(table: str) -> DataFrame:
        joined = skew_join(
            snapshot[table], superseded, ["entity_id", "approved_at"], "left"
        )
        flag_sql = (
            "is_latest_approved OR approved_again_at IS NOT NULL AS is_latest_approved"
        )
        return joined.selectExpr(
            "* EXCEPT (is_latest_approved, approved_again_at)", flag_sql
        )

    return snapshot.replacing(
        **{
            table: restore_latest_flag(table)
            for table in ("scenario_current", "scenario_legacy")
        }
    )


def labelled_grades(warehouse: Warehouse) -> DataFrame:
    """Join each recorded grade to its label. Spark broadcasts the rating scale if its estimated size is small enough."""
    return skew_join(
        warehouse["entity_rating"], warehouse["rating_scale"], ["grade_key"], "left"
    )


def final_grades(warehouse: Warehouse) -> DataFrame:
    """Return one ``grade_label`` per approval, taking the maximum if there are several."""
    return aggregate(
        labelled_grades(warehouse), ["approval_id"], "max(grade_label) AS grade_label"
    )


def with_grade(scenarios: DataFrame, grades: DataFrame) -> DataFrame:
    """Add ``grade_label`` and the reported ``grade``. Unmatched scenarios are kept with an empty grade."""
    labelled = skew_join(scenarios, grades, ["approval_id"], "left")
    return labelled.selectExpr("*", f"{grade_bucket('grade_label')} AS grade")


def graded_ratings(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Return :func:`latest_ratings` joined to their grades."""
    return with_grade(latest_ratings(warehouse, report_date), final_grades(warehouse))
