"""Identify ratings that need an early review because their financials were superseded after the rating was loaded."""

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from ratingsnap.plans import statements
from ratingsnap.plans.report import ReportPlan

_ENTITY_KEY = ("entity_id", "generation")


def triggers(plan: ReportPlan) -> DataFrame:
    """Return the report rows whose financials were later ``restated`` or whose entity has since filed a ``newer_year``.

    Only the latest version of each statement is compared, so a reverted restatement does not trigger a review.
    """
    order_by = [*statements.VERSION_ORDER, "entity_id"]
    latest_versions = greatest_per_key(
        statements.statement_versions(plan.warehouse),
        ["generation", "statement_key"],
        order_by,
    )
    ratings = plan.ratings.selectExpr(*_ENTITY_KEY, "loaded_at AS seen_at")
    loaded_after_rating = skew_join(
        latest_versions, ratings, _ENTITY_KEY, where="loaded_at > seen_at"
    )
    amounts = loaded_after_rating.selectExpr(
        *_ENTITY_KEY, "statement_key", "struct(sales, assets) AS now"
    )
    latest_years = aggregate(
        loaded_after_rating, _ENTITY_KEY, "max(fiscal_year) AS newest_year"
    )

    reported = plan.lines.filter("outcome = 'with_financials'")
    joined = skew_join(
        skew_join(reported, amounts, [*_ENTITY_KEY, "statement_key"], "left"),
        latest_years,
        _ENTITY_KEY,
        "left",
    )
    with_triggers = joined.selectExpr(
        "entity_id",
        "statement_key",
        "generation",
        "fiscal_year",
        "now IS NOT NULL AND NOT (now.sales <=> sales AND now.assets <=> assets) AS restated",
        "IF(restated, now.sales - sales, NULL) AS sales_change",
        "IF(restated, now.assets - assets, NULL) AS assets_change",
        "IF(newest_year > fiscal_year, newest_year, NULL) AS newer_year",
    )
    return with_triggers.filter("restated OR newer_year IS NOT NULL")
