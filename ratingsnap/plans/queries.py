"""Standalone queries for the report and each of its intermediate steps, over a directory of Parquet tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.functions import context, formats
from ratingsnap.operators.joins import matching
from ratingsnap.plans import figures, identity, report, scenarios, statements
from ratingsnap.settings import CUTOVER, REPORT_DATE, RUN_DAY
from ratingsnap.sources.warehouse import Warehouse

END_OF_REPORT_DATE = datetime.combine(REPORT_DATE, time.max)

_SCENARIO_DETAILS = (
    "context",
    "approved_at",
    "loaded_at",
    "next_review_at",
    "generation",
)


def rating_snapshot(
    spark: SparkSession,
    source: str,
    report_date: date = REPORT_DATE,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Return each entity's latest approved rating, with sales and assets from the latest statement visible to it."""
    return report.build_report(
        Warehouse.from_parquet(spark, source), report_date, cutover=cutover
    )


def rating_snapshot_all_models(
    spark: SparkSession,
    source: str,
    report_date: date = REPORT_DATE,
    models: scenarios.Models = None,
) -> DataFrame:
    """Build the report for all rating models; entities rated without statements show identity and grade only."""
    report_df = report.build_report(
        Warehouse.from_parquet(spark, source), report_date, models=models
    )
    return report_df.selectExpr(
        "*", f"{formats.format_approval_time('approved_at', 'kind')} AS approveddate"
    )


def report_as_known(
    spark: SparkSession,
    source: str,
    report_date: date = REPORT_DATE,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Reproduce a past delivery of the report, using the rows and latest flags as they were before ``run_day``."""
    warehouse = scenarios.as_known_before(
        Warehouse.from_parquet(spark, source), datetime.combine(run_day, time.min)
    )
    return report.build_report(warehouse, report_date)


def conform_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Return the scenarios of both generations as one typed table."""
    return scenarios.both_generations(Warehouse.from_parquet(spark, source))


def eligible_scenarios(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the approved scenarios eligible on the report date, each routed to its generation."""
    eligible = scenarios.eligible(
        Warehouse.from_parquet(spark, source)["scenario_current"], report_date
    )
    return scenarios.route_by_cutover(eligible).selectExpr(
        "approval_id", "entity_id", *_SCENARIO_DETAILS
    )


def grade_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return every grade recorded for each approval, with its label and reported form. Unrated approvals are kept."""
    warehouse = Warehouse.from_parquet(spark, source)
    approvals = (
        warehouse["scenario_current"].select("entity_id", "approval_id").distinct()
    )
    return scenarios.with_grade(
        approvals, scenarios.labelled_grades(warehouse).distinct()
    )


def latest_scenario(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each entity's latest approved rating and grade as of the report date."""
    ratings = scenarios.graded_ratings(
        Warehouse.from_parquet(spark, source), report_date
    )
    return ratings.selectExpr(
        "entity_id", "approval_id", *_SCENARIO_DETAILS, "grade_label", "grade"
    )


def context_keys(spark: SparkSession, source: str) -> DataFrame:
    """Extract the financial set id and the pinned entity version from each scenario's context."""
    return Warehouse.from_parquet(spark, source)["scenario_current"].selectExpr(
        "approval_id",
        "entity_id",
        "context",
        f"{context.financial_id('context')} AS financial_id",
        f"{context.entity_version('context')} AS entity_version",
    )


def context_statement_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Explode the statement lists encoded in contexts into a scenario-to-statement bridge table."""
    return statements.statement_bridge(
        Warehouse.from_parquet(spark, source)["scenario_current"]
    )


def entity_version_asof(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest entity version as of load time for scenarios that do not pin one."""
    warehouse = Warehouse.from_parquet(spark, source)
    return identity.unpinned_versions(
        warehouse["scenario_current"], warehouse["entity_legacy"]
    )


def entity_identity(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each rated entity's customer code and tax id from the version that its rating refers to."""
    warehouse = Warehouse.from_parquet(spark, source)
    identified_ratings = identity.with_identity(
        scenarios.latest_ratings(warehouse, report_date), warehouse
    )
    return identified_ratings.filter("legacy_codes IS NOT NULL").selectExpr(
        "entity_id", "entity_version", "legacy_codes.*"
    )


def conform_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return the statement versions of both generations, with their amounts, as one typed table."""
    return statements.all_variants(Warehouse.from_parquet(spark, source))


def statement_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement's ranking date and the number of distinct dates across its versions."""
    headers = Warehouse.from_parquet(spark, source)["statement_legacy"]
    return statements.statement_dates(
        headers, "count(DISTINCT statement_date_key) AS distinct_dates"
    )


def candidate_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return the legacy versions of the statements listed by any scenario."""
    warehouse = Warehouse.from_parquet(spark, source)
    listed = statements.listed_statements(warehouse["scenario_current"], keep=())
    return matching(
        warehouse["statement_legacy"], listed, *statements.STATEMENT_ID_COLUMNS
    )


def ranked_statements(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the statements listed by each entity's latest rating, ranked in fallback order."""
    ranked = statements.with_rank(_plan(spark, source, report_date).candidates)
    return ranked.selectExpr(
        *statements.ENTITY_STATEMENT_KEY, "statement_date_key", "statement_rank"
    )


def latest_statement_year(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each latest rating's newest listed statement (0 if none) and its fiscal year, regardless of visibility."""
    return figures.first_candidates(_plan(spark, source, report_date))


def latest_statement_version(
    spark: SparkSession, source: str, as_of: datetime = END_OF_REPORT_DATE
) -> DataFrame:
    """Return the latest version of each current-generation statement as of the given timestamp."""
    latest_versions = statements.latest_versions_as_of(
        Warehouse.from_parquet(spark, source)["statement_current"], as_of
    )
    return latest_versions.selectExpr(
        "statement_key", "version_id", "loaded_at", "fiscal_year", "sales", "assets"
    )


def legacy_financials_asof(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each candidate's legacy financials as of its rating, for ratings up to the cutover."""
    return figures.candidate_financials(_plan(spark, source, report_date), "legacy")


def current_financials_asof(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each candidate's current-generation financials as of its rating, for ratings after the cutover."""
    return figures.candidate_financials(_plan(spark, source, report_date), "current")


def first_available_statement(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each entity's financials from its highest-ranked available candidate."""
    return figures.first_available_financials(
        _plan(spark, source, report_date)
    ).selectExpr("generation", *figures.FINANCIAL_COLUMNS)


def entities_without_statement(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the entities reported without financials, each with the reason."""
    return figures.missing_financials(_plan(spark, source, report_date))


def _plan(spark: SparkSession, source: str, report_date: date) -> report.ReportPlan:
    return report.ReportPlan.for_date(
        Warehouse.from_parquet(spark, source), report_date
    )
