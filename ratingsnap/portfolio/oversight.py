"""Supervisory and audit analyses of effective ratings: review backlog, statement staleness and sampling."""

from datetime import date

from pyspark.sql import DataFrame

from ratingsnap.functions.dates import date_from_key, days_between
from ratingsnap.functions.literals import literal
from ratingsnap.operators.ordered import apply_blockwise_windows, total, total_before
from ratingsnap.operators.quantiles import day_percentiles
from ratingsnap.operators.reduce import aggregate

EIGHTEEN_MONTHS_IN_DAYS = 548


def backlog(graded_ratings: DataFrame, run_date: date) -> DataFrame:
    """Count ratings by grade and by how long their review is overdue. A review due on ``run_date`` counts as overdue."""
    days_overdue_sql = days_between("next_review_at", literal(run_date))
    band_sql = f"""CASE WHEN next_review_at IS NULL THEN 'no_date'
                    WHEN {days_overdue_sql} < 0 THEN 'not_due'
                    WHEN {days_overdue_sql} <= 90 THEN 'up_to_90'
                    WHEN {days_overdue_sql} <= 365 THEN 'up_to_365'
                    ELSE 'over_365' END AS band"""
    oldest_review_sql = "CAST(min(next_review_at) AS DATE) AS oldest_review"
    return aggregate(
        graded_ratings, ["grade", band_sql], "count(*) AS entities", oldest_review_sql
    )


def staleness(selected_statements: DataFrame) -> DataFrame:
    """Summarize the age of reported statements at rating approval, by generation and fallback rank."""
    age_sql = days_between(date_from_key("statement_date_key"), "approved_at")
    return day_percentiles(
        selected_statements.selectExpr(
            "generation", "statement_rank", f"{age_sql} AS age"
        ),
        ["generation", "statement_rank"],
        "age",
        percentiles={"median_age_days": 50},
        counts={
            "entities": "true",
            "undated": "age IS NULL",
            "over_18_months": f"age > {EIGHTEEN_MONTHS_IN_DAYS}",
        },
    )


def sample(graded_ratings: DataFrame, seed: str, percent: int) -> DataFrame:
    """Draw a reproducible stratified sample of ``percent`` percent of each grade's entities, at least one per grade.

    Entities are selected in order of the SHA-256 hash of ``<seed>:<entity id>``. Hashes are uniformly
    distributed, so their first three characters split even the largest grade into 4,096 similarly sized blocks.
    """
    hash_sql = (
        f"sha2(concat({literal(seed)}, ':', CAST(entity_id AS STRING)), 256) AS ticket"
    )
    ranked = apply_blockwise_windows(
        graded_ratings.selectExpr("entity_id", "grade", "approval_id", hash_sql),
        ["grade"],
        block="left(ticket, 3)",
        order_by=["ticket", "entity_id"],
        earlier=total_before("1"),
        grade_entities=total("1"),
    )
    return ranked.filter(f"100 * earlier < {percent:d} * grade_entities").selectExpr(
        "entity_id", "grade", "approval_id", "grade_entities", "earlier + 1 AS draw_no"
    )
