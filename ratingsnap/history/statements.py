"""Statement version history: restatements, retention, and a unified store for legacy and current statements."""

from pyspark.sql import DataFrame

from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import all_not_null
from ratingsnap.operators.ordered import (
    WindowApplier,
    following,
    apply_per_key,
    previous,
    total_after,
)
from ratingsnap.operators.reduce import aggregate, greatest_per_key, union_by_name
from ratingsnap.plans.statements import (
    ENTITY_STATEMENT_KEY,
    STATEMENT_VERSION_KEY,
    VERSION_ORDER,
    statement_bridge,
)
from ratingsnap.sources.stored_table import StoredTable

STORED_VALUES = ("entity_id", "loaded_at", "fiscal_year", "sales", "assets")


def find_restatements(statements_df: DataFrame) -> DataFrame:
    """Return every load that changed a statement's sales or assets, with the deltas from the previous load."""

    def add_previous_load(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        deduplicated_df = greatest_per_key(
            df, ["statement_key", "loaded_at"], VERSION_ORDER[1:]
        )
        return apply_window(
            deduplicated_df,
            ["statement_key"],
            "loaded_at",
            earlier=previous("struct(loaded_at, sales, assets)"),
        )

    valid_df = statements_df.filter("loaded_at IS NOT NULL")
    lagged_df = apply_per_key(
        valid_df, HotKeys.of(["statement_key"], valid_df), add_previous_load
    )
    changes_df = lagged_df.filter(
        "earlier IS NOT NULL AND NOT (sales <=> earlier.sales AND assets <=> earlier.assets)"
    )
    return changes_df.selectExpr(
        "statement_key",
        "loaded_at",
        "earlier.loaded_at AS previous_loaded_at",
        "version_id",
        "sales",
        "assets",
        "sales - earlier.sales AS sales_change",
        "assets - earlier.assets AS assets_change",
    )


def compute_retention(statements_df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Count the scenario loads for which each statement load was the latest, and flag whether to retain it.

    ``readers`` is the number of scenario loads at or after a statement load, minus those at or after the next
    one. Subtracting running counts avoids a range join between statement loads and scenario loads.
    """
    event_key = [*ENTITY_STATEMENT_KEY, "loaded_at"]

    def add_remaining_readers(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        timeline_df = aggregate(
            df,
            [*event_key, "is_reader", "statement_key"],
            "count_if(is_reader) AS readers",
        )
        order_columns = ("loaded_at", "is_reader", "statement_key")
        loads_df = apply_window(
            timeline_df,
            ENTITY_STATEMENT_KEY,
            *order_columns,
            remaining=total_after("readers"),
        ).filter("NOT is_reader")
        next_load = following("struct(loaded_at, remaining)")
        return apply_window(
            loads_df,
            [*ENTITY_STATEMENT_KEY, "statement_key"],
            "loaded_at",
            successor=next_load,
        )

    events_df = union_by_name(
        statements_df.selectExpr(*event_key, "false AS is_reader", "statement_key"),
        statement_bridge(scenarios_df).selectExpr(*event_key, "true AS is_reader"),
    )
    hot_keys = HotKeys.of(["entity_id"], statements_df, scenarios_df)
    windowed_df = apply_per_key(
        events_df.filter(all_not_null(*event_key)), hot_keys, add_remaining_readers
    )
    return windowed_df.selectExpr(
        "statement_key",
        *event_key,
        "successor.loaded_at AS superseded_at",
        "remaining - coalesce(successor.remaining, 0) AS readers",
    ).selectExpr("*", "readers > 0 OR superseded_at IS NULL AS retain")


def initialize_store(store: StoredTable, legacy_df: DataFrame) -> None:
    """Initialize the store from the legacy statements, deduplicated by key and version."""
    store.overwrite(
        _deduplicate_versions(legacy_df).selectExpr(
            "*", "'legacy_only' AS merge_action"
        )
    )


def merge_into_store(store: StoredTable, current_df: DataFrame) -> None:
    """Merge current versions into the store as updates or inserts. Never deletes a version and is safe to rerun.

    Nearly every row is affected, so the store is overwritten rather than upserted.
    """
    values_struct = f"struct({', '.join(STORED_VALUES)})"
    existing_df = store.read().selectExpr(
        *STATEMENT_VERSION_KEY, f"{values_struct} AS known", "merge_action"
    )
    incoming_df = _deduplicate_versions(current_df).selectExpr(
        *STATEMENT_VERSION_KEY, f"{values_struct} AS incoming"
    )
    merged_df = existing_df.join(
        incoming_df, list(STATEMENT_VERSION_KEY), "full"
    ).selectExpr(
        *STATEMENT_VERSION_KEY,
        "coalesce(incoming, known) AS winner",
        """CASE WHEN incoming IS NULL THEN merge_action WHEN known IS NULL THEN 'inserted'
                WHEN incoming <=> known THEN 'unchanged' ELSE 'updated' END AS merge_action""",
    )
    store.overwrite(
        merged_df.selectExpr(*STATEMENT_VERSION_KEY, "winner.*", "merge_action")
    )


def _deduplicate_versions(statements_df: DataFrame) -> DataFrame:
    order_columns = ["loaded_at", "fiscal_year", "sales", "assets", "entity_id"]
    deduplicated_df = greatest_per_key(
        statements_df.filter("version_id IS NOT NULL"),
        STATEMENT_VERSION_KEY,
        order_columns,
    )
    return deduplicated_df.selectExpr(*STATEMENT_VERSION_KEY, *STORED_VALUES)
