"""Tests for report output, parameters and invariants on a golden dataset small enough to verify by hand."""

import random
from datetime import date

from ratingsnap import Warehouse, build_report
from ratingsnap.delivery.render import REPORT_ORDER, render_report
from ratingsnap.history.queries import statement_version_retention
from ratingsnap.plans.report import ReportBatch, entity_outcomes
from ratingsnap.settings import REPORT_DATE, RUN_DAY
from ratingsnap.sources.report_files import csv_record
from tests.support.golden import EXPECTED_LINES, OTHER_MODEL_LINE
from tests.support.tables import collect_sorted_rows


def render_csv_lines(report_df) -> list[str]:
    return [
        row[0]
        for row in render_report(report_df, RUN_DAY)
        .orderBy(*REPORT_ORDER)
        .selectExpr(csv_record())
        .collect()
    ]


def test_report_matches_golden_output(spark, golden_source):
    assert (
        render_csv_lines(
            build_report(Warehouse.from_parquet(spark, golden_source), REPORT_DATE)
        )
        == EXPECTED_LINES[1:]
    )


def test_report_filters_by_model(spark, golden_source):
    warehouse = Warehouse.from_parquet(spark, golden_source)
    assert render_csv_lines(
        build_report(warehouse, REPORT_DATE, models=["OTHER", "it's"])
    ) == [OTHER_MODEL_LINE]
    assert render_csv_lines(build_report(warehouse, REPORT_DATE, models=[])) == []


def test_every_selected_entity_has_one_outcome(spark, golden_source):
    outcomes_df = entity_outcomes(
        Warehouse.from_parquet(spark, golden_source), REPORT_DATE
    )
    assert collect_sorted_rows(
        outcomes_df.select("entity_id", "outcome", "report_rows")
    ) == [
        (1, "with_financials", 1),
        (2, "with_financials", 1),
        (3, "with_financials", 1),
        (4, "placeholder", 1),
        (5, "no_candidates", 0),
        (6, "no_identity", 0),
        (7, "no_candidates", 0),
        (8, "with_financials", 2),
        (9, "with_financials", 1),
        (10, "other_model", 1),
        (11, "placeholder", 1),
        (12, "placeholder", 1),
    ]


def test_shared_batch_isolates_reports_for_different_models(spark, golden_source):
    warehouse = Warehouse.from_parquet(spark, golden_source)
    batch = ReportBatch([REPORT_DATE])
    assert (
        render_csv_lines(build_report(warehouse, REPORT_DATE, batch=batch))
        == EXPECTED_LINES[1:]
    )
    assert render_csv_lines(
        build_report(warehouse, REPORT_DATE, models=["OTHER"], batch=batch)
    ) == [OTHER_MODEL_LINE]
