"""Diagnostic views of the financials lookup: each rating's candidates, selected statement and failure reason."""

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.plans import statements
from ratingsnap.plans.report import ReportPlan
from ratingsnap.plans.scenarios import RATING_KEY

FINANCIAL_COLUMNS = (
    "entity_id",
    "statement_id",
    "statement_key",
    "statement_rank",
    "version_id",
    "cdi",
    "afm",
    "review_date",
    "fiscal_year",
    "sales",
    "assets",
)

_CANDIDATE_KEY = (*RATING_KEY, "statement_id")
_VISIBLE_ROWS = {
    "legacy": statements.visible_legacy_rows,
    "current": statements.visible_current_rows,
}


def first_candidates(plan: ReportPlan) -> DataFrame:
    """Return each rating's top-ranked candidate (0 if none) and the fiscal year from its last loaded header."""
    fiscal_year_expr = (
        "max(struct(loaded_at, version_id, fiscal_year)).fiscal_year AS fiscal_year"
    )
    statement_dates = statements.statement_dates(
        plan.narrowed["statement_legacy"], fiscal_year_expr
    )
    top_candidate_expr = (
        f"max_by(struct(statement_id, fiscal_year), {statements.PRECEDENCE}) AS newest"
    )
    top_candidates = aggregate(
        skew_join(plan.listed, statement_dates, statements.STATEMENT_ID_COLUMNS),
        RATING_KEY,
        top_candidate_expr,
    )
    return plan.ratings.join(top_candidates, list(RATING_KEY), "left").selectExpr(
        "entity_id",
        "coalesce(newest.statement_id, 0) AS statement_id",
        "newest.fiscal_year",
    )


def candidate_financials(plan: ReportPlan, generation: str) -> DataFrame:
    """Return the financials of all available candidates for the ratings of one generation."""
    financials = statements.newest_versions(
        _VISIBLE_ROWS[generation](plan.listed, plan.narrowed)
    )
    reportable_ratings = plan.facts.filter(
        f"generation = '{generation}' AND legacy_codes IS NOT NULL AND obstacle IS NULL"
    ).selectExpr(*RATING_KEY, "own_codes.*", "own_review_date AS review_date")
    ranked_candidates = statements.with_rank(plan.candidates).join(
        reportable_ratings, list(RATING_KEY)
    )
    return skew_join(financials, ranked_candidates, _CANDIDATE_KEY).selectExpr(
        *FINANCIAL_COLUMNS
    )


def first_available_financials(plan: ReportPlan) -> DataFrame:
    """Return the report lines that have financials, with the ``statement_rank`` of the selected statement."""
    return _with_chosen_rank(plan.lines.filter("outcome = 'with_financials'"), plan)


def chosen_statements(plan: ReportPlan) -> DataFrame:
    """Return one row per rating with financials, including the rank and date key of its selected statement."""
    with_financials = plan.verdicts.filter("outcome = 'with_financials'")
    return _with_chosen_rank(
        with_financials.selectExpr(*RATING_KEY, "chosen.statement_id"), plan
    )


def missing_financials(plan: ReportPlan) -> DataFrame:
    """Return the ratings reported as placeholders, with their number of ``candidates`` and the ``reason``."""
    return plan.verdicts.filter("outcome = 'placeholder'").selectExpr(
        "entity_id",
        "generation",
        "candidates",
        "coalesce(obstacle, 'no_visible_statement') AS reason",
    )


def _with_chosen_rank(selected: DataFrame, plan: ReportPlan) -> DataFrame:
    return skew_join(
        selected,
        statements.with_rank(plan.candidates),
        _CANDIDATE_KEY,
        nulls_match=True,
    )
