"""Snapshots of the warehouse rows needed to reproduce a report.

The warehouse is mutable: latest flags are cleared and later loads change statement rankings, so past reports can no
longer be reproduced from it. A report's evidence is a small, self-contained warehouse of unmodified raw rows that any
job can read in place of the live one.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.operators.joins import matching, skew_join
from ratingsnap.operators.key_filter import possibly_matching
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans import identity, scenarios
from ratingsnap.plans.report import REPORT_COLUMNS, ReportPlan, build_report
from ratingsnap.plans.statements import (
    ENTITY_STATEMENT_KEY,
    STATEMENT_ID_COLUMNS,
    STATEMENT_VERSION_KEY,
)
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.dated_archive import DatedArchive, dated_folder
from ratingsnap.sources.schemas import TYPED_COLUMNS, raw_columns
from ratingsnap.sources.warehouse import Warehouse, conform_types
from ratingsnap.workspace import run_in_parallel, materialize_as_table


class EvidenceMismatchError(RuntimeError):
    """Raised when the evidence does not reproduce the warehouse's report, e.g. because a load arrived mid-run."""


def archive_evidence(
    spark: SparkSession,
    warehouse: Warehouse,
    report_date: date,
    archive: str,
    cutover: datetime = CUTOVER,
) -> Warehouse:
    """Write the nine evidence tables for a date, replacing any for that date, and return them as a warehouse.

    They are published only after a report rebuilt from the evidence alone matches the warehouse's report.
    """
    with DatedArchive(spark, archive).new_edition(report_date) as staging_dir:
        snapshot = Warehouse.from_parquet(spark, staging_dir)
        _write(
            spark, _select_rating_evidence(warehouse, report_date, cutover), staging_dir
        )
        _write(spark, _rows_referred_to(warehouse, snapshot), staging_dir)
        reports = (
            build_report(source, report_date, cutover=cutover)
            for source in (warehouse, snapshot)
        )
        if mismatch_count := _count_differing_rows(*reports):
            raise EvidenceMismatchError(
                f"{mismatch_count} report rows differ when they are rebuilt from {staging_dir}"
            )
    return Warehouse.from_parquet(spark, dated_folder(archive, report_date))


def build_inventory(evidence: Warehouse) -> DataFrame:
    """Return the ``row_count`` per ``table_name`` and ``key_text`` (the table's first column as a string)."""
    key_dfs = (
        evidence.raw(table).selectExpr(
            f"'{table}' AS table_name", f"string({key_column}) AS key_text"
        )
        for table, (key_column, *_) in TYPED_COLUMNS.items()
    )
    return aggregate(
        union_by_name(*key_dfs), ["table_name", "key_text"], "count(*) AS row_count"
    )


def _select_rating_evidence(
    warehouse: Warehouse, report_date: date, cutover: datetime
) -> dict[str, DataFrame]:
    """Select the current and legacy rows that the latest ratings depend on, including all tied candidates."""
    ratings_df = materialize_as_table(
        scenarios.latest_ratings(warehouse, report_date, cutover)
    )
    candidates_df = materialize_as_table(
        ReportPlan(ratings_df, warehouse, cutover).candidates
    )
    identified_df = identity.with_identity(ratings_df, warehouse).filter(
        "legacy_codes IS NOT NULL"
    )
    versions_df = materialize_as_table(
        identified_df.selectExpr("entity_id", "entity_version AS version_id")
    )
    approvals_df = ratings_df.select("entity_id", "approved_at")
    cutoffs_df = candidates_df.select(*ENTITY_STATEMENT_KEY, "seen_at")

    current_df = _get_typed_rows_with_raw(
        warehouse, "statement_current", cutoffs_df.drop("seen_at")
    )
    visible_df = skew_join(
        current_df,
        cutoffs_df,
        ENTITY_STATEMENT_KEY,
        "semi",
        where="loaded_at <= seen_at",
    )
    return {
        **{
            table: _filter_by_keys(warehouse, table, approvals_df)
            for table in ("scenario_current", "scenario_legacy")
        },
        **{
            table: _filter_by_keys(warehouse, table, versions_df)
            for table in ("entity_current", "entity_legacy")
        },
        # A statement's rank depends on all its legacy rows, regardless of entity or load time.
        "statement_legacy": _filter_by_keys(
            warehouse, "statement_legacy", candidates_df.select(*STATEMENT_ID_COLUMNS)
        ),
        "statement_current": visible_df.select("delivered.*"),
        "rating_scale": warehouse.raw("rating_scale"),
    }


def _rows_referred_to(warehouse: Warehouse, frozen: Warehouse) -> dict[str, DataFrame]:
    """Select the grades and amounts referenced by the snapshot's scenarios and statement headers."""
    keys_by_table = {
        "entity_rating": frozen["scenario_current"].select("approval_id"),
        "statement_amount_legacy": frozen["statement_legacy"].select(
            *STATEMENT_VERSION_KEY
        ),
    }
    return {
        table: _filter_by_keys(warehouse, table, keys)
        for table, keys in keys_by_table.items()
    }


def _filter_by_keys(warehouse: Warehouse, table: str, keys: DataFrame) -> DataFrame:
    """Return the table's raw rows whose typed key columns match a row of ``keys``."""
    return matching(
        _get_typed_rows_with_raw(warehouse, table, keys), keys, *keys.columns
    ).select("delivered.*")


def _get_typed_rows_with_raw(
    warehouse: Warehouse, table: str, keys: DataFrame
) -> DataFrame:
    """Return the typed rows that may match ``keys``, with their raw values in a ``delivered`` struct."""
    typed_df = conform_types(
        warehouse.raw(table).selectExpr("*", "struct(*) AS delivered"), table
    )
    return possibly_matching(typed_df, keys, keys.columns)


def _write(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    def write_table(table: str) -> None:
        cast_exprs = (
            f"CAST({name} AS {sql_type})"
            for name, sql_type in raw_columns(table).items()
        )
        tables[table].selectExpr(*cast_exprs).write.parquet(f"{folder}/{table}.parquet")

    run_in_parallel(spark, write_table, list(tables))


def _count_differing_rows(one: DataFrame, other: DataFrame) -> int:
    signed_df = union_by_name(
        one.selectExpr("*", "1 AS sign"), other.selectExpr("*", "-1 AS sign")
    )
    return (
        aggregate(signed_df, REPORT_COLUMNS, "sum(sign) AS surplus")
        .filter("surplus != 0")
        .count()
    )
