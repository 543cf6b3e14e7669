"""Format the typed report as the ten string columns of the export."""

from datetime import date

from pyspark.sql import DataFrame

from ratingsnap.functions.formats import (
    format_amount_two_decimals,
    format_approval_time,
    format_review_date,
)

# Sort rows with financials first, then by entity and statement key.
REPORT_ORDER = ("lacks_figures", "entity_id", "statement_key")


def render_report(
    report_df: DataFrame, run_day: date, *extra_columns: str
) -> DataFrame:
    """Return the report fields as non-null strings, followed by :data:`REPORT_ORDER` and ``extra_columns``.

    Review dates on or before ``run_day`` are left blank.
    """
    fields = {
        "cdi": "cdi",
        "afm": "afm",
        "grade": "grade",
        "approveddate": format_approval_time("approved_at", "kind"),
        "nextreviewdate": format_review_date("review_date", run_day),
        "ratingmodelname": "model_id",
        "fiscalyear": "CAST(fiscal_year AS STRING)",
        "salesrevenues": format_amount_two_decimals("sales"),
        "totalassets": format_amount_two_decimals("assets"),
        "entityid": "CAST(entity_id AS STRING)",
    }
    exprs = (f"coalesce({expr}, '') AS {field}" for field, expr in fields.items())
    return report_df.selectExpr(
        *exprs,
        "kind != 'with_financials' AS lacks_figures",
        "entity_id",
        "statement_key",
        *extra_columns,
    )
