"""Scalability checks on the physical plans Spark would generate for a large warehouse."""

import re
from collections import Counter

import pytest

from ratingsnap.catalog import discover_queries
from ratingsnap.operators.hot_keys import DEFAULT_HOT_ROWS, HOT_ROWS_CONFIG_KEY
from tests.support.golden import build_golden_tables
from tests.support.tables import (
    get_final_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    write_warehouse,
)

TABLE_SCAN_PATTERN = r"FileScan parquet .*?/(\w+)\.parquet"
# Only the key filter may be broadcast, because its size is bounded.
UNBOUNDED_BROADCAST_PATTERN = r"BroadcastHashJoin(?!.*, \[_word#\d+L\], LeftSemi)"

REPORT_SCANS = {
    "scenario_current": 2,
    "scenario_legacy": 1,
    "entity_rating": 1,
    "rating_scale": 1,
    "entity_legacy": 1,
    "entity_current": 1,
    "statement_legacy": 2,
    "statement_amount_legacy": 1,
    "statement_current": 1,
}
APPROVAL_SCANS = {"scenario_current": 1, "entity_rating": 1, "rating_scale": 1}

# DataFrames referenced twice must reuse their exchange. If reuse breaks, the plan gains an extra table scan.
EXPECTED_SCANS = {
    "rating_snapshot": REPORT_SCANS,
    "snapshot_changes": REPORT_SCANS,
    "approval_history": APPROVAL_SCANS,
    "audit_sample": APPROVAL_SCANS,
    "statement_restatements": {"statement_current": 1},
    "rating_financials_history": {
        "statement_legacy": 2,
        "statement_amount_legacy": 1,
        "statement_current": 1,
    },
}


@pytest.fixture
def plan_of(spread_spark, hostile_source):
    spread_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_query_plan(name: str, hot_rows: int = DEFAULT_HOT_ROWS) -> str:
        spread_spark.conf.set(HOT_ROWS_CONFIG_KEY, hot_rows)
        return get_final_plan(discover_queries()[name](spread_spark, hostile_source))

    return get_query_plan


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_plan_avoids_redundant_scans_and_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    assert Counter(re.findall(TABLE_SCAN_PATTERN, plan)) == EXPECTED_SCANS[name]
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|collect_", plan
    )
    assert not re.search(UNBOUNDED_BROADCAST_PATTERN, plan)


def test_report_avoids_unnecessary_shuffles(plan_of):
    plan = plan_of("rating_snapshot")
    exchanges = re.findall(r"- Exchange hashpartitioning\((.*)", plan)
    assert len(exchanges) <= 27
    assert not [keys for keys in exchanges if "context#" in keys]
    assert not re.search(r"Aggregate\(key=\[statement_key#\d+, version_id#\d+\]", plan)


def test_unreferenced_statements_are_not_shuffled(
    spread_spark, golden_source, tmp_path
):
    tables = build_golden_tables()
    report_query = discover_queries()["rating_snapshot"]
    actual_rows = []
    for rows in (tables["statement_legacy"], tables["statement_current"]):
        rows += [{**rows[0], "statement_id": 1000 + offset} for offset in range(20_000)]
    source = write_warehouse(tmp_path, tables)
    assert (
        count_shuffled_rows(
            spread_spark,
            lambda: actual_rows.extend(
                collect_sorted_rows(report_query(spread_spark, source))
            ),
        )
        < 500
    )
    assert actual_rows == collect_sorted_rows(report_query(spread_spark, golden_source))


def test_conform_statements_shuffles_each_table_once(plan_of):
    plan = plan_of("conform_statements")
    assert (
        plan.count("Exchange") == 3
        and plan.count("Sort [") == 2
        and "Broadcast" not in plan
    )


def test_extract_is_profiled_one_column_at_a_time(spark, tmp_path):
    raw_ids = ["7", " 7 ", "8", "seven", None, None]
    source = write_warehouse(
        tmp_path,
        {
            "entity_current": [
                {"entity_id": raw_id, "cdi": raw_id} for raw_id in raw_ids
            ]
        },
    )
    profile_df = discover_queries()["warehouse_extract"](spark, source)
    plan = get_final_plan(profile_df)
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(?!table_name#)(.*?)\]", plan)
    assert "Expand" not in plan and max(keys.count("#") for keys in grouping_keys) == 1
    counts = {row[:2]: row[2:] for row in collect_sorted_rows(profile_df)}
    assert counts["entity_current", "entity_id"] == (6, 3, 2, 1)
    assert counts["entity_current", "cdi"] == (6, 2, 4, 0)
    assert counts["entity_current", "afm"] == (6, 6, 0, 0)
    assert counts["entity_legacy", "cdi"] == (0, 0, 0, 0)


def test_percentiles_do_not_shuffle_amounts_by_year(spark, hostile_source):
    plan = get_final_plan(
        discover_queries()["approx_amount_quantiles"](spark, hostile_source)
    )
    assert (
        "BroadcastHashJoin [coalesce(fiscal_year" in plan
        and "hashpartitioning(coalesce(fiscal_year" not in plan
    )


def test_restatements_shuffle_once_without_skew_and_partition_hot_keys_by_block(
    plan_of,
):
    assert plan_of("statement_restatements").count("Exchange") == 1
    hot_key_plan = plan_of("statement_restatements", hot_rows=8)
    assert re.search(
        r"Exchange hashpartitioning\(statement_key#\d+, _block", hot_key_plan
    )
    assert len(re.findall(TABLE_SCAN_PATTERN, hot_key_plan)) == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan_lines = plan_of("ranked_statements").splitlines()
    scans = {
        table: line
        for line in plan_lines
        for table in re.findall(TABLE_SCAN_PATTERN, line)
    }
    for pushed_filter in (
        "EqualTo(approval_status,2)",
        "EqualTo(model_id,FA_FIN)",
        "LessThan(approved_at,2024-07-01T00:00)",
    ):
        assert pushed_filter in scans["scenario_current"]
    assert (
        "struct<financial_id:bigint,statement_id:bigint,statement_date_key:int>"
        in scans["statement_legacy"]
    )
