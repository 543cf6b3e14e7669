"""Entry points that run the portfolio analyses on a directory of Parquet tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.history.approvals import get_approvals_with_grade_level
from ratingsnap.plans import figures, scenarios, statements
from ratingsnap.plans.queries import END_OF_REPORT_DATE, rating_snapshot
from ratingsnap.plans.report import ReportPlan, reported
from ratingsnap.portfolio import (
    estimates,
    exposure,
    financials,
    linkage,
    migration,
    oversight,
    rerating,
)
from ratingsnap.settings import REPORT_DATE, RUN_DAY
from ratingsnap.sources.warehouse import Warehouse

FIRST_STOCK_MONTH = date(2017, 1, 31)
LAST_STOCK_MONTH = date(2024, 9, 30)
MIGRATION_YEARS = range(2017, 2023)
BENCHMARK_PERCENTILES = (5, 25, 50, 75, 95, 99)


def grade_distribution(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the report by grade and fiscal year, with subtotals and a grand total."""
    return exposure.distribution(rating_snapshot(spark, source, report_date))


def largest_entities_by_grade(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` entities by total assets in each grade."""
    return exposure.largest_by_grade(rating_snapshot(spark, source, report_date), top_n)


def asset_concentration(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the concentration curve: the cumulative share of reported assets held by the largest entities."""
    return exposure.concentration(rating_snapshot(spark, source, report_date))


def monthly_rating_stock(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_STOCK_MONTH,
    last_month: date = LAST_STOCK_MONTH,
) -> DataFrame:
    """Count rated entities and ratings over a year old per month end and grade level."""
    return migration.monthly_stock(
        get_approvals_with_grade_level(Warehouse.from_parquet(spark, source)),
        first_month,
        last_month,
    )


def rating_migration_matrix(
    spark: SparkSession, source: str, from_years: Sequence[int] = MIGRATION_YEARS
) -> DataFrame:
    """Compute the yearly transition matrices between grade levels."""
    return migration.yearly_transitions(
        get_approvals_with_grade_level(Warehouse.from_parquet(spark, source)),
        from_years,
    )


def migration_projection(
    spark: SparkSession, source: str, years: int = 30
) -> DataFrame:
    """Project grade migration, including each level's cumulative probability of reaching the worst grade."""
    return migration.project_transitions(rating_migration_matrix(spark, source), years)


def downgrade_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute survival curves for the time to first downgrade below each starting grade level."""
    return migration.survival(
        get_approvals_with_grade_level(Warehouse.from_parquet(spark, source))
    )


def review_backlog(
    spark: SparkSession,
    source: str,
    report_date: date = REPORT_DATE,
    run_date: date = RUN_DAY,
) -> DataFrame:
    """Count rating reviews by grade and time overdue. The report itself leaves overdue review dates blank."""
    return oversight.backlog(
        scenarios.graded_ratings(Warehouse.from_parquet(spark, source), report_date),
        run_date,
    )


def statement_staleness(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize how often the report falls back to older statements, and the age of its financials at approval."""
    plan = ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    return oversight.staleness(figures.chosen_statements(plan))


def rerating_triggers(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find ratings that need an early review because their financials were restated or a later fiscal year was filed."""
    return rerating.triggers(
        ReportPlan.for_date(Warehouse.from_parquet(spark, source), report_date)
    )


def audit_sample(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE, percent: int = 5
) -> DataFrame:
    """Sample rated entities, stratified by grade and seeded with the report date so that auditors can reproduce it."""
    ratings = scenarios.graded_ratings(
        Warehouse.from_parquet(spark, source), report_date
    )
    return oversight.sample(ratings, f"{report_date:%Y%m%d}", percent)


def annual_financials(spark: SparkSession, source: str) -> DataFrame:
    """Return each entity's annual sales and assets from the latest restatement, with sales growth and asset turnover."""
    return financials.yearly_figures(
        Warehouse.from_parquet(spark, source)["statement_current"]
    )


def statement_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find annual financials whose sales-to-assets ratio is an outlier for the fiscal year, e.g. due to unit errors."""
    return financials.outliers(annual_financials(spark, source))


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster entities into firms by transitively linking shared tax ids and customer codes."""
    return linkage.clusters(Warehouse.from_parquet(spark, source)["entity_legacy"])


def firm_exposure(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the combined assets and grade range of each firm that appears in the report as multiple entities."""
    warehouse = Warehouse.from_parquet(spark, source)
    report = reported(ReportPlan.for_date(warehouse, report_date).lines, "grade_label")
    return exposure.aggregate_by_firm(
        report, linkage.clusters(warehouse["entity_legacy"])
    )


def distress_link_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each entity's shortest distance, via shared codes, to an entity in one of the two worst grades."""
    warehouse = Warehouse.from_parquet(spark, source)
    return linkage.distress_distances(
        warehouse["entity_legacy"], get_approvals_with_grade_level(warehouse)
    )


def approx_active_entities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct entities with statements loaded in each month and in the twelve months ending with it."""
    return estimates.active_entities(
        Warehouse.from_parquet(spark, source)["statement_legacy"]
    )


def approx_heavy_entities(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy hitters: entities that account for a large share of the statement rows loaded each year."""
    return estimates.heavy_hitter_entities(
        Warehouse.from_parquet(spark, source)["statement_legacy"]
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, as_of: datetime = END_OF_REPORT_DATE
) -> DataFrame:
    """Estimate percentiles of sales and assets per fiscal year, for use as size benchmarks."""
    latest_versions = statements.latest_versions_as_of(
        Warehouse.from_parquet(spark, source)["statement_current"], as_of
    )
    return estimates.amount_percentiles(latest_versions, BENCHMARK_PERCENTILES)
