"""Schemas and raw-to-typed column conversions for the nine warehouse tables."""

from ratingsnap.functions.text import to_bigint, to_flag

_SCENARIO = {
    "approval_id": "BIGINT",
    "entity_id": "BIGINT",
    "context": "STRING",
    "approved_at": "TIMESTAMP_NTZ",
    "loaded_at": "TIMESTAMP_NTZ",
    "next_review_at": "TIMESTAMP_NTZ",
    "model_id": "STRING",
    "approval_status": "STRING",
    "is_deleted": "BOOLEAN",
    "is_latest_approved": "BOOLEAN",
    "is_primary": "BOOLEAN",
}
_ENTITY = {
    "entity_id": "BIGINT",
    "version_id": "INT",
    "loaded_at": "TIMESTAMP_NTZ",
    "cdi": "STRING",
    "afm": "STRING",
}
_HEADER = {
    "statement_key": "STRING",
    "version_id": "INT",
    "entity_id": "BIGINT",
    "financial_id": "BIGINT",
    "statement_id": "BIGINT",
    "statement_date_key": "INT",
    "fiscal_year": "INT",
    "loaded_at": "TIMESTAMP_NTZ",
}
AMOUNT_DECIMALS = 3
_AMOUNTS = dict.fromkeys(["sales", "assets"], f"DECIMAL(21,{AMOUNT_DECIMALS})")

TYPED_COLUMNS = {
    "scenario_current": _SCENARIO,
    "scenario_legacy": _SCENARIO,
    "entity_rating": {"approval_id": "BIGINT", "grade_key": "STRING"},
    "rating_scale": {"grade_key": "STRING", "grade_label": "STRING"},
    "entity_legacy": _ENTITY,
    "entity_current": _ENTITY,
    "statement_legacy": _HEADER,
    "statement_amount_legacy": {
        "statement_key": "STRING",
        "version_id": "INT",
        **_AMOUNTS,
    },
    "statement_current": {**_HEADER, **_AMOUNTS},
}
TABLES = tuple(TYPED_COLUMNS)
TIMESTAMPED_TABLES = tuple(
    table for table in TABLES if "loaded_at" in TYPED_COLUMNS[table]
)

# Lines exported by the legacy program, without record terminators. Not part of the warehouse.
OLD_EXPORT_COLUMNS = {
    "line_id": "BIGINT",
    "report_date": "DATE",
    "run_day": "DATE",
    "line": "STRING",
}

# Columns that arrive as strings in the current-generation tables, mapped to their conversion functions.
CONVERSIONS = {
    "scenario_current": {"is_latest_approved": to_flag, "is_primary": to_flag},
    "entity_current": {"entity_id": to_bigint},
    "statement_current": {"entity_id": to_bigint},
}


def raw_columns(table: str) -> dict[str, str]:
    """Return the table's column names and SQL types before type conversion."""
    return {
        **TYPED_COLUMNS[table],
        **dict.fromkeys(CONVERSIONS.get(table, ()), "STRING"),
    }


def raw_schema(table: str) -> str:
    """Return :func:`raw_columns` as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{name} {sql_type}" for name, sql_type in raw_columns(table).items()
    )
