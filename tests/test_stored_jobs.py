"""Tests for jobs that maintain stored tables: side outputs, failure recovery and idempotent replays."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from ratingsnap import StoredTable, Warehouse
from ratingsnap.definitions import definition
from ratingsnap.delivery import backfill, changes
from ratingsnap.history import queries as history
from ratingsnap.quality.queries import scenario_quarantine
from ratingsnap.settings import REPORT_DATE
from ratingsnap.sources.files import Folder
from tests.support.compare import assert_same_table, run_sql
from tests.support.tables import collect_sorted_rows, count_shuffled_rows


def patch_publish_failure():
    return mock.patch.object(Folder, "publish_text", side_effect=InterruptedError)


def test_list_month_ends():
    assert backfill.list_month_ends(date(2023, 12, 31), date(2024, 3, 30)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_incremental_refresh_shuffles_far_fewer_rows_than_full_build(
    spread_spark, sample_source, tmp_path
):
    spread_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    warehouse = Warehouse.from_parquet(spread_spark, sample_source)
    table = StoredTable(spread_spark, str(tmp_path))
    full_build_shuffled_rows = count_shuffled_rows(
        spread_spark, lambda: changes.store_report(table, warehouse, REPORT_DATE)
    )
    entity_id = table.read().selectExpr("max(entity_id)").first()[0]
    batch = {
        "scenario_current": warehouse.raw("scenario_current").filter(
            f"entity_id = {entity_id}"
        )
    }
    assert (
        count_shuffled_rows(
            spread_spark, lambda: changes.refresh_report(table, warehouse, batch)
        )
        < full_build_shuffled_rows / 50
    )


def test_union_of_accepted_and_quarantined_scenarios_equals_input(
    spark, hostile_source, tmp_path
):
    scenario_quarantine(spark, hostile_source, str(tmp_path))
    accepted_df, quarantined_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("accepted", "quarantine")
    )
    input_df = Warehouse.from_parquet(spark, hostile_source).raw("scenario_current")
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("faults"))
    ) == collect_sorted_rows(input_df)


def test_rejected_entity_versions_are_quarantined_once_despite_replay(
    spark, hostile_source, tmp_path
):
    history.entity_master_upsert(spark, hostile_source, str(tmp_path))
    warehouse = Warehouse.from_parquet(spark, hostile_source)
    row_pairs = zip(
        warehouse.raw("entity_current").collect(), warehouse["entity_current"].collect()
    )
    rejected_rows = [
        raw for raw, typed in row_pairs if None in (typed.entity_id, typed.loaded_at)
    ]
    quarantined_df = (
        StoredTable(spark, str(tmp_path / "quarantine")).read().drop("batch_name")
    )
    assert rejected_rows and Counter(quarantined_df.collect()) == Counter(rejected_rows)


def test_statement_store_merge_is_idempotent_after_failed_publish(
    spark, hostile_source, tmp_path
):
    merged_df = history.statement_store_merge(spark, hostile_source, str(tmp_path))
    with patch_publish_failure(), pytest.raises(InterruptedError):
        history.statement_store_merge(spark, hostile_source, str(tmp_path))
    rerun_df = history.statement_store_merge(spark, hostile_source, str(tmp_path))
    assert collect_sorted_rows(rerun_df.drop("merge_action")) == collect_sorted_rows(
        merged_df.drop("merge_action")
    )


def test_rerun_overwrites_identity_history(
    spark, hostile_source, golden_source, tmp_path
):
    history.identity_history(spark, hostile_source, str(tmp_path))
    rerun_df = history.identity_history(spark, golden_source, str(tmp_path))
    assert_same_table(
        rerun_df.toArrow(), run_sql(golden_source, definition("identity_history"))
    )
