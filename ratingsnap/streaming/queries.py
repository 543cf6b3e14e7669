"""Queries that replay each streaming job over a directory of Parquet tables, restarting it between deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.settings import REPORT_DATE
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.streaming import scenarios, statements
from ratingsnap.streaming.replay import replay


def stream_scenario_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest scenarios into a typed table exactly once, dropping duplicate deliveries."""
    return replay(
        spark, _read_raw_tables(spark, source, "scenario_current"), scenarios.ingest
    ).drop("load_year")


def stream_latest_rating(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each entity's latest approved grade as scenarios arrive."""
    job_factory = partial(
        scenarios.latest_ratings, warehouse=Warehouse.from_parquet(spark, source)
    )
    return replay(
        spark, _read_raw_tables(spark, source, "scenario_current"), job_factory
    )


def stream_daily_approvals(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally count total and late-arriving approvals per day and model."""
    return replay(
        spark,
        _read_raw_tables(spark, source, "scenario_current"),
        scenarios.daily_approvals,
    )


def stream_downgrade_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Maintain a watch list of sharp downgrades, correcting it when approvals arrive out of order."""
    job_factory = partial(
        scenarios.downgrade_alerts, warehouse=Warehouse.from_parquet(spark, source)
    )
    return replay(
        spark, _read_raw_tables(spark, source, "scenario_current"), job_factory
    )


def stream_statement_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Join the stream of legacy statement headers to the stream of their amounts."""
    return replay(
        spark,
        _read_raw_tables(spark, source, "statement_legacy", "statement_amount_legacy"),
        statements.pair_amounts,
    )


def stream_rating_snapshot(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Update the report as statements arrive, replacing placeholders with financial figures."""
    job_factory = partial(
        statements.live_report,
        warehouse=Warehouse.from_parquet(spark, source),
        report_date=report_date,
    )
    return replay(
        spark, _read_raw_tables(spark, source, "statement_current"), job_factory
    )


def stream_load_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each entity's statement loads to show when its figures have stopped changing."""
    return replay(
        spark,
        _read_raw_tables(spark, source, "statement_legacy"),
        statements.load_bursts,
    )


def _read_raw_tables(
    spark: SparkSession, source: str, *table_names: str
) -> dict[str, DataFrame]:
    warehouse = Warehouse.from_parquet(spark, source)
    return {name: warehouse.raw(name) for name in table_names}
