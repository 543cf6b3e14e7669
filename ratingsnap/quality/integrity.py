"""Referential integrity checks and detection of duplicate keys with conflicting values."""

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import all_not_null
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans.statements import STATEMENT_VERSION_KEY
from ratingsnap.sources.warehouse import Warehouse

# Maps each foreign key name to (child table, parent table, key columns).
FOREIGN_KEYS = {
    "scenario_rating": ("scenario_current", "entity_rating", ("approval_id",)),
    "rating_grade": ("entity_rating", "rating_scale", ("grade_key",)),
    "scenario_entity": ("scenario_current", "entity_legacy", ("entity_id",)),
    "statement_entity": ("statement_legacy", "entity_legacy", ("entity_id",)),
    "header_amount": (
        "statement_legacy",
        "statement_amount_legacy",
        STATEMENT_VERSION_KEY,
    ),
    "amount_header": (
        "statement_amount_legacy",
        "statement_legacy",
        STATEMENT_VERSION_KEY,
    ),
}

# The columns expected to uniquely identify a row in each table.
TABLE_KEYS = {
    "entity_rating": ("approval_id",),
    "entity_legacy": ("entity_id", "version_id"),
    "statement_legacy": STATEMENT_VERSION_KEY,
    "statement_amount_legacy": STATEMENT_VERSION_KEY,
    "statement_current": STATEMENT_VERSION_KEY,
}


def count_orphans(warehouse: Warehouse) -> DataFrame:
    """Count child rows with a null key or no matching parent, returning one row per foreign key."""
    return union_by_name(
        *(_foreign_key_summary(warehouse, fk_name) for fk_name in FOREIGN_KEYS)
    )


def key_conflicts(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and key with multiple distinct rows. Exact duplicates alone are not conflicts."""
    return union_by_name(*(_table_conflicts(warehouse, table) for table in TABLE_KEYS))


def _foreign_key_summary(warehouse: Warehouse, fk_name: str) -> DataFrame:
    child, parent, keys = FOREIGN_KEYS[fk_name]
    # Counting both tables per key avoids a join. Sorting by name lets a foreign key and its reverse share a shuffle.
    tables = sorted([child, parent])
    tagged_keys = union_by_name(
        *(warehouse[table].selectExpr(*keys, f"true AS {table}") for table in tables)
    )
    key_counts = aggregate(
        tagged_keys, keys, *(f"count({table}) AS {table}" for table in tables)
    )
    is_orphan = f"{all_not_null(*keys)} AND {parent} = 0"
    return key_counts.selectExpr(
        f"'{fk_name}' AS link",
        f"coalesce(sum({child}), 0) AS child_rows",
        f"coalesce(sum({child}) FILTER (WHERE NOT {all_not_null(*keys)}), 0) AS null_key_rows",
        f"coalesce(sum({child}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def _table_conflicts(warehouse: Warehouse, table: str) -> DataFrame:
    keys = TABLE_KEYS[table]
    df = warehouse.raw(table).filter(all_not_null(*keys))
    variants = aggregate(df, df.columns, "count(*) AS copies")
    conflicts = aggregate(
        variants, keys, "sum(copies) AS row_count", "count(*) AS variants"
    ).filter("variants > 1")
    key_parts = ", ".join(f"CAST({key} AS STRING)" for key in keys)
    return conflicts.selectExpr(
        f"'{table}' AS table_name",
        f"concat_ws('/', {key_parts}) AS key_text",
        "row_count",
        "variants",
    )
