"""Audit trail that records the outcome of each entity selected in a report run."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ratingsnap.operators.reduce import aggregate
from ratingsnap.plans.report import entity_outcomes
from ratingsnap.plans.scenarios import Models
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse


def write_audit(
    warehouse: Warehouse,
    report_date: date,
    output_dir: str,
    *,
    cutover: datetime = CUTOVER,
    models: Models = None,
) -> DataFrame:
    """Write ``outcomes`` and ``summary`` tables under ``<output_dir>/<yyyyMMdd>`` and return the stored outcomes."""
    outcomes_df = entity_outcomes(
        warehouse, report_date, cutover=cutover, models=models
    )
    spark = outcomes_df.sparkSession
    audit_dir = f"{output_dir}/{report_date:%Y%m%d}"
    table = StoredTable(spark, f"{audit_dir}/outcomes")
    table.overwrite(outcomes_df)
    stored_df = table.read()
    summary_df = aggregate(
        stored_df,
        ["outcome"],
        "count(*) AS entities",
        "sum(report_rows) AS report_rows",
    )
    StoredTable(spark, f"{audit_dir}/summary").overwrite(summary_df)
    return stored_df
