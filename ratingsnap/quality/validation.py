"""Validate approved scenarios to catch rows that would break or silently distort a report."""

from pyspark.sql import DataFrame

from ratingsnap.functions import context
from ratingsnap.functions.literals import literal
from ratingsnap.functions.text import to_flag
from ratingsnap.operators.joins import all_not_null
from ratingsnap.settings import APPROVED_STATUS, FINANCIAL_MODEL
from ratingsnap.sources.stored_table import StoredTable

# Maps each error code to its failure condition. Errors are reported in this order.
VALIDATION_RULES = {
    "no_approval_id": "approval_id IS NULL",
    "no_entity": "entity_id IS NULL",
    "no_approval_time": "approved_at IS NULL",
    "no_load_time": "loaded_at IS NULL",
    "no_review_date": "next_review_at IS NULL",
    "bad_flag": f"NOT {all_not_null('is_deleted', to_flag('is_latest_approved'), to_flag('is_primary'))}",
    "loaded_early": "loaded_at < approved_at",
    "bad_context": f"""model_id = {literal(FINANCIAL_MODEL)} AND (
        {context.financial_id("context")} = 0
        OR {context.entity_version("context")} = 0
        OR size({context.statement_ids("context")}) = 0)""",
}


def with_validation_errors(scenarios: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of error codes. It is empty for valid or unapproved rows."""
    error_exprs = ", ".join(
        f"IF({condition}, '{error}', NULL)"
        for error, condition in VALIDATION_RULES.items()
    )
    is_approved = f"approval_status = {literal(APPROVED_STATUS)}"
    return scenarios.selectExpr(
        "*", f"IF({is_approved}, concat_ws(',', {error_exprs}), '') AS faults"
    )


def quarantine_scenarios(
    scenarios: DataFrame, accepted: StoredTable, quarantine: StoredTable
) -> None:
    """Write every row, unchanged, to exactly one of the two tables; quarantined rows also include ``faults``."""
    validated = with_validation_errors(scenarios)
    quarantine.overwrite(validated.filter("faults != ''"))
    accepted.overwrite(validated.filter("faults = ''").drop("faults"))
