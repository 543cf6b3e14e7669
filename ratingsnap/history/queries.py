"""History queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.history import approvals, entities, statements
from ratingsnap.plans.statements import with_amounts
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import make_temp_path

# Predicates that split entity versions into batches by load time. Together they cover every row.
LOAD_BATCHES = {
    "before_2023": "year(loaded_at) < 2023 OR loaded_at IS NULL",
    "in_2023": "year(loaded_at) = 2023",
    "after_2023": "year(loaded_at) > 2023",
}


def approval_history(spark: SparkSession, source_path: str) -> DataFrame:
    """Return each entity's full sequence of approved ratings, with the current and previous grade level."""
    approvals_df = approvals.sequence_approvals(
        Warehouse.from_parquet(spark, source_path)
    )
    detail_columns = (
        "approval_id",
        "context",
        "loaded_at",
        "grade_label",
        "grade_level",
        "previous_level",
    )
    return approvals_df.selectExpr(
        *approvals.APPROVAL_KEY, "approval_no", *detail_columns
    )


def rating_financials_history(spark: SparkSession, source_path: str) -> DataFrame:
    """Return point-in-time financials for every historical approval, for backtesting."""
    return approvals.with_financials(Warehouse.from_parquet(spark, source_path)).drop(
        "grade_label"
    )


def rating_spells(spark: SparkSession, source_path: str) -> DataFrame:
    """Collapse each entity's ratings into periods of unchanged grade level."""
    return approvals.build_grade_spells(Warehouse.from_parquet(spark, source_path))


def identity_history(
    spark: SparkSession, source_path: str, output_path: str | None = None
) -> DataFrame:
    """Write the validity periods of each entity's customer code and tax ID, overwriting any previous output."""
    table = StoredTable(spark, output_path or make_temp_path(spark, "identity-history"))
    table.overwrite(
        entities.build_identity_periods(
            Warehouse.from_parquet(spark, source_path, check=True)["entity_legacy"]
        )
    )
    return table.read()


def entity_master_upsert(
    spark: SparkSession, source_path: str, output_path: str | None = None
) -> DataFrame:
    """Build the entity master table by upserting batches, one of which arrives late and is then replayed."""
    output_path = output_path or make_temp_path(spark, "entity-master")
    master = StoredTable(spark, f"{output_path}/master")
    quarantine = StoredTable(spark, f"{output_path}/quarantine")
    versions_df = Warehouse.from_parquet(spark, source_path, check=True).raw(
        "entity_current"
    )
    for batch_name in ("before_2023", "after_2023", "in_2023", "in_2023"):
        entities.upsert_master(
            versions_df.filter(LOAD_BATCHES[batch_name]), master, quarantine, batch_name
        )
    return master.read()


def statement_restatements(spark: SparkSession, source_path: str) -> DataFrame:
    """Return every load that changed a statement's sales or assets."""
    return statements.find_restatements(
        Warehouse.from_parquet(spark, source_path)["statement_current"]
    )


def statement_version_retention(spark: SparkSession, source_path: str) -> DataFrame:
    """Flag the statement loads that are still visible to any rating, so the rest can be archived."""
    warehouse = Warehouse.from_parquet(spark, source_path)
    return statements.compute_retention(
        warehouse["statement_current"], warehouse["scenario_current"]
    )


def statement_store_merge(
    spark: SparkSession, source_path: str, output_path: str | None = None
) -> DataFrame:
    """Initialize a store from legacy statements and merge in current ones, so a single table serves both."""
    warehouse = Warehouse.from_parquet(spark, source_path, check=True)
    store = StoredTable(spark, output_path or make_temp_path(spark, "statement-store"))
    if not store.exists():
        statements.initialize_store(
            store,
            with_amounts(
                warehouse["statement_legacy"], warehouse["statement_amount_legacy"]
            ),
        )
    statements.merge_into_store(store, warehouse["statement_current"])
    return store.read()
