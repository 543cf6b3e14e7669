"""Report diffs between two dates, and incremental refresh after new loads."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal
from ratingsnap.operators.compare import compare_snapshots
from ratingsnap.operators.joins import matching, skew_join
from ratingsnap.operators.reduce import greatest_per_key, union_by_name
from ratingsnap.plans import scenarios, statements
from ratingsnap.plans.report import REPORT_COLUMNS, ReportPlan, build_reports, reported
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse, conform_types
from ratingsnap.workspace import materialize_as_table

# Tables where any row can affect its own entity, but no others.
_ENTITY_TABLES = (
    "scenario_current",
    "scenario_legacy",
    "entity_current",
    "entity_legacy",
)


def diff_reports(warehouse: Warehouse, old_date: date, new_date: date) -> DataFrame:
    """Return one row per entity that was added, removed, regraded or otherwise refreshed between two reports."""
    if old_date == new_date:
        raise ValueError("the two report dates must differ")
    snapshots_df = build_reports(warehouse, [old_date, new_date]).selectExpr(
        *REPORT_COLUMNS, f"report_date = {literal(new_date)} AS is_new"
    )
    diff_df = compare_snapshots(
        snapshots_df, ["entity_id"], grade="max(grade)", assets="sum(assets)"
    )
    return diff_df.filter("changed").selectExpr(
        "entity_id",
        """CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                WHEN old_grade != new_grade THEN 'regraded' ELSE 'refreshed' END AS change_kind""",
        "old_grade",
        "new_grade",
        "old_assets",
        "new_assets",
    )


def store_report(
    table: StoredTable,
    warehouse: Warehouse,
    report_date: date,
    cutover: datetime = CUTOVER,
) -> None:
    """Write a full report, its build parameters and its selected ratings as the baseline for :func:`refresh_report`."""
    ratings_table = get_latest_ratings_table(table)
    ratings_table.overwrite(scenarios.latest_ratings(warehouse, report_date, cutover))
    report_df = reported(ReportPlan(ratings_table.read(), warehouse, cutover).lines)
    metadata = {"report_date": report_date.isoformat(), "cutover": cutover.isoformat()}
    table.overwrite(
        report_df.selectExpr("*", "'kept' AS merge_action"), progress=metadata
    )


def get_latest_ratings_table(report_table: StoredTable) -> StoredTable:
    """Return the report's auxiliary table of latest ratings per entity, including unreported entities."""
    return StoredTable(report_table.spark, f"{report_table.path}/ratings")


def refresh_report(
    table: StoredTable, warehouse: Warehouse, batch: Mapping[str, DataFrame]
) -> None:
    """Incrementally refresh a stored report from a ``batch`` of new rows already present in ``warehouse``.

    Only entities that the batch can affect are recomputed, and only those that changed are
    upserted, with ``merge_action`` set to ``inserted`` or ``updated``. The refresh is idempotent.
    """
    metadata = table.progress()
    if metadata is None:
        raise FileNotFoundError(f"no report has been stored in {table.path}")
    report_date = date.fromisoformat(metadata["report_date"])
    cutover = datetime.fromisoformat(metadata["cutover"])

    ratings_table = get_latest_ratings_table(table)
    affected_df = materialize_as_table(
        find_affected_entities(ratings_table.read(), warehouse, batch)
    )
    candidates_df = matching(ratings_table.read(), affected_df, "entity_id")
    if "scenario_current" in batch:
        candidates_df = union_by_name(
            candidates_df,
            scenarios.latest_ratings(
                Warehouse.from_frames(batch), report_date, cutover
            ),
        )
    latest_df = greatest_per_key(
        candidates_df, ["entity_id"], [*scenarios.SCENARIO_ORDER, "generation"]
    )
    ratings_df = materialize_as_table(latest_df)
    ratings_table.upsert(ratings_df, ["entity_id"])

    new_df = reported(
        ReportPlan(ratings_df, _prune_warehouse(warehouse, ratings_df), cutover).lines,
        "true AS is_new",
    )
    old_df = matching(table.read(), ratings_df, "entity_id").selectExpr(
        *REPORT_COLUMNS, "false AS is_new"
    )
    snapshots_df = materialize_as_table(union_by_name(old_df, new_df))
    changed_df = compare_snapshots(snapshots_df, ["entity_id"]).filter("changed")
    upserts_df = skew_join(
        snapshots_df.filter("is_new"), changed_df, ["entity_id"]
    ).selectExpr(*REPORT_COLUMNS, "IF(in_old, 'updated', 'inserted') AS merge_action")
    table.upsert(
        upserts_df,
        ["entity_id"],
        cleared=changed_df.filter("NOT in_new"),
        progress=metadata,
    )


def find_affected_entities(
    ratings_df: DataFrame, warehouse: Warehouse, batch: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``entity_id`` whose report rows the batch can change, given the currently selected ratings."""
    typed_batch = {table: conform_types(df, table) for table, df in batch.items()}
    listed_df = statements.listed_statements(ratings_df)
    affected_dfs = [
        listed_df.limit(0),
        *(typed_batch[table] for table in _ENTITY_TABLES if table in typed_batch),
    ]
    if "statement_current" in typed_batch:
        affected_dfs.append(
            statements.visible_rows(listed_df, typed_batch["statement_current"])
        )
    if "statement_legacy" in typed_batch:
        # A header sets the statement date for every rating that lists it, regardless of its load time or entity.
        affected_dfs.append(
            matching(
                listed_df,
                typed_batch["statement_legacy"],
                *statements.STATEMENT_ID_COLUMNS,
            )
        )
    if "statement_amount_legacy" in typed_batch:
        affected_dfs.append(
            matching(
                warehouse["statement_legacy"],
                typed_batch["statement_amount_legacy"],
                "statement_key",
            )
        )
    if "entity_rating" in typed_batch:
        affected_dfs.append(
            matching(ratings_df, typed_batch["entity_rating"], "approval_id")
        )
    if "rating_scale" in typed_batch:
        relabelled_df = matching(
            warehouse["entity_rating"], typed_batch["rating_scale"], "grade_key"
        )
        affected_dfs.append(matching(ratings_df, relabelled_df, "approval_id"))
    return union_by_name(*(df.select("entity_id") for df in affected_dfs)).distinct()


def _prune_warehouse(warehouse: Warehouse, ratings_df: DataFrame) -> Warehouse:
    """Filter the warehouse to the rows these stored ratings need. Avoids full-table shuffles when they are few."""
    listed_df = statements.listed_statements(ratings_df)
    headers_df = materialize_as_table(
        matching(
            warehouse["statement_legacy"], listed_df, *statements.STATEMENT_ID_COLUMNS
        )
    )
    return warehouse.replacing(
        **{
            table: matching(warehouse[table], ratings_df, "entity_id")
            for table in (*_ENTITY_TABLES, "statement_current")
        },
        entity_rating=matching(warehouse["entity_rating"], ratings_df, "approval_id"),
        statement_legacy=headers_df,
        statement_amount_legacy=matching(
            warehouse["statement_amount_legacy"], headers_df, "statement_key"
        ),
    )
