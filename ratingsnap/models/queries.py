"""Entry points that train and score the models on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.history.approvals import with_financials
from ratingsnap.models import grades, sales, segments
from ratingsnap.portfolio.queries import annual_financials
from ratingsnap.sources.warehouse import Warehouse

SHADOW_TEST_FROM = date(2023, 1, 1)
RISK_TRAIN_BEFORE = date(2020, 7, 1)
RISK_TEST_YEAR = 2022


def shadow_grade_model(
    spark: SparkSession, source: str, test_from: date = SHADOW_TEST_FROM
) -> DataFrame:
    """Predict the grade level from an entity's financials alone, as a challenger to the approved grade."""
    return grades.predict_shadow_grades(
        with_financials(Warehouse.from_parquet(spark, source)), test_from
    )


def downgrade_risk_model(
    spark: SparkSession,
    source: str,
    train_before: date = RISK_TRAIN_BEFORE,
    test_year: int = RISK_TEST_YEAR,
) -> DataFrame:
    """Predict each approval's probability of a subsequent downgrade from point-in-time features."""
    return grades.predict_downgrade_risks(
        with_financials(Warehouse.from_parquet(spark, source)), train_before, test_year
    )


def missing_sales_model(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing annual sales from the entity's assets and prior-year sales."""
    return sales.estimate_missing_sales(annual_financials(spark, source))


def peer_segments(spark: SparkSession, source: str, count: int = 6) -> DataFrame:
    """Cluster entities into peer groups by size and asset turnover, for comparing their ratings."""
    return segments.assign_peer_groups(annual_financials(spark, source), count)
