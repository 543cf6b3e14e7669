"""Track entity identifier history and maintain a master table of each entity's latest identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.text import to_bigint
from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import all_not_null
from ratingsnap.operators.ordered import (
    WindowApplier,
    following,
    apply_per_key,
    previous,
)
from ratingsnap.operators.reduce import greatest_per_key
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import conform_types

# The row that sorts highest on these columns is the entity's latest version.
ENTITY_ORDER = ("loaded_at", "version_id", "cdi", "afm")


def build_identity_periods(entities_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which an entity's customer code and tax ID were unchanged."""
    load_key = ["entity_id", "loaded_at"]

    def detect_changes(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        deduplicated_df = greatest_per_key(df, load_key, ENTITY_ORDER[1:])
        lagged_df = apply_window(
            deduplicated_df,
            ["entity_id"],
            "loaded_at",
            earlier=previous("struct(cdi, afm)"),
        )
        changes_df = lagged_df.filter("NOT earlier <=> struct(cdi, afm)")
        return apply_window(
            changes_df, ["entity_id"], "loaded_at", valid_to=following("loaded_at")
        )

    valid_df = entities_df.filter(all_not_null(*load_key))
    periods_df = apply_per_key(
        valid_df, HotKeys.of(["entity_id"], valid_df), detect_changes
    )
    return periods_df.selectExpr(
        "entity_id", "loaded_at AS valid_from", "valid_to", "version_id", "cdi", "afm"
    )


def upsert_master(
    batch_df: DataFrame, master: StoredTable, quarantine: StoredTable, batch_name: str
) -> None:
    """Upsert a batch of entity versions into the master table, which has one row per entity.

    Batches may arrive out of order or be replayed: an older row never overwrites a newer one. Rows with an
    unparseable ID or a null load time are written to ``quarantine`` as received, once per ``batch_name``.
    """
    is_valid = all_not_null(to_bigint("CAST(entity_id AS STRING)"), "loaded_at")
    rejected_df = batch_df.filter(f"NOT {is_valid}").withColumn(
        "batch_name", F.lit(batch_name)
    )
    quarantine.upsert(rejected_df, ["batch_name"])

    valid_df = conform_types(batch_df.filter(is_valid), "entity_current")
    changes_df = greatest_per_key(
        valid_df, ["entity_id"], ENTITY_ORDER, "min(loaded_at) AS first_loaded_at"
    )
    if master.exists():
        changes_df = _merge_changed_entities(changes_df, master.read())
    columns = ("entity_id", "version_id", "loaded_at", "cdi", "afm", "first_loaded_at")
    master.upsert(changes_df.selectExpr(*columns), ["entity_id"])


def _merge_changed_entities(incoming_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return merged rows for entities that are new or have a newer version or an earlier ``first_loaded_at``."""
    version = f"struct({', '.join(ENTITY_ORDER)})"
    existing_df = master_df.selectExpr(
        "entity_id", f"{version} AS known", "first_loaded_at AS known_since"
    )
    return (
        incoming_df.join(existing_df, "entity_id", "left")
        .filter(f"known IS NULL OR {version} > known OR first_loaded_at < known_since")
        .selectExpr("*", f"greatest({version}, known) AS newest")
        .selectExpr(
            "entity_id",
            "newest.*",
            "least(first_loaded_at, known_since) AS first_loaded_at",
        )
    )
