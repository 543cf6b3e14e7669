"""Streaming jobs that process incoming financial statements."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import all_not_null, matching, skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans import report, statements
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.files import Folder
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.streaming.keyed_table import BucketedTable
from ratingsnap.streaming.runner import (
    StreamJob,
    is_batch_pending,
    load_or_build_table,
    read_affected_rows,
)
from ratingsnap.workspace import create_empty_dataframe

# A longer gap between two loads starts a new session. Must be at least one day; see _aggregate_daily_intervals.
SESSION_GAP_HOURS = 72
SESSION_SHARDS = 64


def pair_amounts(headers: DataFrame, amounts: DataFrame, output: str) -> StreamJob:
    """Join legacy headers to their amount rows, regardless of arrival order or delay.

    Each joined row is written exactly once, by the batch that contains the later of its two input rows.
    """
    spark = headers.sparkSession
    combined_df = union_by_name(
        headers.selectExpr("*", "'header' AS side"),
        amounts.selectExpr("*", "'amount' AS side"),
    )

    def join_amounts(
        header_source_df: DataFrame, amount_source_df: DataFrame
    ) -> DataFrame:
        headers_df = header_source_df.filter("side = 'header'").selectExpr(
            *headers.columns
        )
        amounts_df = amount_source_df.filter("side = 'amount'").selectExpr(
            *amounts.columns
        )
        return skew_join(headers_df, amounts_df, statements.STATEMENT_VERSION_KEY)

    history_table = BucketedTable(spark, f"{output}/received", "statement_key")
    empty_df = create_empty_dataframe(spark, combined_df.schema)
    joined_table = StoredTable(spark, f"{output}/pairs").create(
        join_amounts(empty_df, empty_df).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history_table.add(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        ).last_batch()
        if is_batch_pending(joined_table, batch_id):
            matched_df = history_table.matching(new_df)
            prior_df = matched_df.filter(f"batch_id < {batch_id}")
            joined_table.append(
                union_by_name(
                    join_amounts(new_df, matched_df), join_amounts(prior_df, new_df)
                ),
                progress=batch_id,
            )

    return StreamJob(
        combined_df.filter("version_id IS NOT NULL"), apply_batch, joined_table, output
    )


def live_report(
    arrivals: DataFrame,
    output: str,
    warehouse: Warehouse,
    report_date: date,
    cutover: datetime = CUTOVER,
) -> StreamJob:
    """Update the report as ``statement_current`` rows arrive, treating the other tables as static.

    Everything independent of current statements is computed on the first run. Each batch stores the statement
    versions visible to at least one rating and reruns the fallback logic only for the affected ratings.
    """

    def get_table(name: str) -> StoredTable:
        return StoredTable(arrivals.sparkSession, f"{output}/{name}")

    plan = report.ReportPlan.for_date(warehouse, report_date, cutover)
    facts_df = load_or_build_table(
        get_table("facts"),
        lambda: plan.facts,
        f"report date {report_date} with cut-over {cutover}",
    )
    listed_df = statements.listed_statements(facts_df)
    candidates_df = load_or_build_table(
        get_table("candidates"), lambda: statements.candidates(listed_df, warehouse)
    )
    legacy_figures_df = statements.newest_versions(
        statements.visible_legacy_rows(candidates_df, warehouse)
    )
    report_table = get_table("report")
    if not report_table.exists():
        report_table.overwrite(
            _build_report_rows(facts_df, candidates_df, legacy_figures_df)
        )
    figures_table = BucketedTable(
        arrivals.sparkSession, f"{output}/figures", "entity_id"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        visible_df = statements.visible_current_rows(
            candidates_df, warehouse.replacing(statement_current=batch_df)
        )
        new_df = figures_table.add(
            statements.newest_versions(visible_df), batch_id
        ).last_batch()
        affected_facts_df, affected_candidates_df = (
            matching(df, new_df, "entity_id") for df in (facts_df, candidates_df)
        )
        affected_figures_df = figures_table.matching(new_df)
        updates_df = _build_report_rows(
            affected_facts_df,
            affected_candidates_df,
            statements.newest_versions(affected_figures_df),
        )
        report_table.upsert(updates_df, ["entity_id"], progress=batch_id)

    return StreamJob(arrivals, apply_batch, report_table, output)


def load_bursts(
    headers: DataFrame, output: str, shards: int = SESSION_SHARDS
) -> StreamJob:
    """Sessionize each entity's statement loads, including open sessions. A late row may merge two sessions.

    Each batch appends its load intervals to a table partitioned by a hash of the entity ID, then reads only the
    affected shards to recompute those entities' sessions. ``shards`` cannot change after the first run.
    """
    spark = headers.sparkSession
    folder = Folder(headers.sparkSession, output)
    if not folder.holds("_shards"):
        folder.publish_text("_shards", f"{shards:d}")
    shard_expr = f"pmod(hash(entity_id), {folder.read_text('_shards')}) AS shard"
    loads_df = headers.filter(all_not_null("entity_id", "loaded_at")).select(
        "entity_id", "loaded_at", "fiscal_year"
    )
    intervals_table = StoredTable(spark, f"{output}/spans")
    sessions_table = StoredTable(spark, f"{output}/bursts").create(
        _aggregate_daily_intervals(loads_df).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(intervals_table, batch_id):
            by_shard_df = (
                _aggregate_daily_intervals(batch_df)
                .selectExpr("*", shard_expr)
                .hint("rebalance", "shard")
            )
            intervals_table.append(
                by_shard_df, partition_by=["shard"], progress=batch_id
            )
        if is_batch_pending(sessions_table, batch_id):
            sessions_table.upsert(
                _merge_intervals(
                    read_affected_rows(intervals_table, "shard", "entity_id")
                ),
                ["entity_id"],
                progress=batch_id,
            )

    return StreamJob(loads_df, apply_batch, sessions_table, output)


def _build_report_rows(
    facts_df: DataFrame, candidates_df: DataFrame, figures_df: DataFrame
) -> DataFrame:
    return report.reported(
        report.report_lines(
            facts_df, report.decide(facts_df, candidates_df, figures_df), figures_df
        )
    )


def _aggregate_daily_intervals(loads_df: DataFrame) -> DataFrame:
    """Aggregate loads into one interval per entity and day.

    A day never contains two sessions, so this safely reduces a hot entity to one row per day.
    """
    return aggregate(
        loads_df,
        ["entity_id", "CAST(loaded_at AS DATE) AS day"],
        "min(loaded_at) AS first_loaded_at",
        "max(loaded_at) AS last_loaded_at",
        "count(*) AS loads",
        "max(fiscal_year) AS newest_year",
    ).drop("day")


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each entity's intervals that overlap or are at most :data:`SESSION_GAP_HOURS` hours apart."""
    window_spec = "PARTITION BY entity_id ORDER BY first_loaded_at"
    max_prior_end = f"max(last_loaded_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = intervals_df.selectExpr(
        "*",
        f"first_loaded_at - {max_prior_end} > INTERVAL {SESSION_GAP_HOURS} HOURS AS after_pause",
    )
    return aggregate(
        flagged_df.selectExpr(
            "*", f"count_if(after_pause) OVER ({window_spec}) AS burst"
        ),
        ["entity_id", "burst"],
        "min(first_loaded_at) AS first_loaded_at",
        "max(last_loaded_at) AS last_loaded_at",
        "sum(loads) AS loads",
        "max(newest_year) AS newest_year",
    ).drop("burst")
