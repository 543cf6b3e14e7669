"""Tests for streaming jobs across micro-batches: late data, redelivery and crashes before the checkpoint commit."""

import dataclasses
import itertools
from datetime import datetime, timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ratingsnap import StoredTable, Warehouse
from ratingsnap.streaming import scenarios, statements
from ratingsnap.streaming.runner import read_file_stream
from tests.support.tables import (
    count_input_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    write_table,
    write_warehouse,
)

# Daylight saving time starts in the session time zone within three days of this timestamp.
START = datetime(2024, 3, 29, 3, 30)
MICROSECOND = timedelta(microseconds=1)


class StreamJobHarness:
    """Feeds rows to a streaming job, recreating the job for each run to simulate an application restart."""

    def __init__(self, spark, folder, make_job, *tables):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.tables = tables
        self.numbers = itertools.count()

    def deliver(self, *rows_by_table, crash=False):
        """Write the input rows, run the job and return its result.

        With ``crash``, the job first fails between the batch write and the checkpoint commit, then restarts.
        """
        for table, rows in zip(self.tables, rows_by_table):
            write_table(
                self.folder / table / f"{next(self.numbers)}.parquet", table, rows
            )
        if crash:
            job = self.job()

            def apply_batch_then_fail(batch_df, batch_id):
                job.apply_batch(batch_df, batch_id)
                raise InterruptedError("made-up crash")

            with pytest.raises(StreamingQueryException, match="made-up crash"):
                dataclasses.replace(job, apply_batch=apply_batch_then_fail).catch_up()
        job = self.job()
        job.catch_up()
        return job.result.read()

    def job(self):
        streams = (
            read_file_stream(self.spark, str(self.folder / table), table)
            for table in self.tables
        )
        return self.make_job(*streams, str(self.folder / "output"))


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamJobHarness, spark, tmp_path)


@pytest.fixture(scope="module")
def graded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse in which approval n has grade n."""
    tables = {
        "entity_rating": [
            {"approval_id": level, "grade_key": f"k{level}"} for level in range(1, 10)
        ],
        "rating_scale": [
            {"grade_key": f"k{level}", "grade_label": str(level)}
            for level in range(1, 10)
        ],
    }
    return Warehouse.from_parquet(
        spark, write_warehouse(tmp_path_factory.mktemp("graded"), tables)
    )


def scenario(approval_id: int, day: int = 0, **overrides) -> dict:
    timestamp = START + timedelta(days=day)
    flags = {
        "approval_status": "2",
        "is_deleted": False,
        "is_latest_approved": "t",
        "is_primary": "t",
    }
    row = {
        "approval_id": approval_id,
        "entity_id": 1,
        "approved_at": timestamp,
        "loaded_at": timestamp,
        "model_id": "FA_FIN",
    }
    return {**row, **flags, **overrides}


def make_statement_header(hours: int = 0, **overrides) -> dict:
    row = {
        "statement_key": "s",
        "version_id": 1,
        "entity_id": 1,
        "loaded_at": START + timedelta(hours=hours),
    }
    return {**row, **overrides}


def test_ingest_deduplicates_scenarios_and_quarantines_invalid_rows(
    spark, feed, tmp_path
):
    harness = feed(scenarios.ingest, "scenario_current")
    harness.deliver([scenario(1), scenario(1), scenario(2, entity_id=None)], crash=True)
    old_loaded_at = datetime(1999, 1, 1)
    rows = [
        scenario(1, is_primary=" YES "),
        scenario(1, loaded_at=old_loaded_at),
        scenario(3, loaded_at=None),
    ]
    assert collect_sorted_rows(
        harness.deliver(rows).select("approval_id", "loaded_at")
    ) == [(1, old_loaded_at), (1, START)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/output/quarantine").read().select("approval_id")
    ) == [(2,), (3,)]


def test_out_of_order_approval_does_not_overwrite_latest_rating(feed, graded):
    harness = feed(
        partial(scenarios.latest_ratings, warehouse=graded), "scenario_current"
    )
    harness.deliver([scenario(4, day=5), scenario(2, entity_id=2)], crash=True)
    ignored_rows = [scenario(9, day=-900), scenario(4, day=5, is_deleted=True)]
    result_df = harness.deliver([*ignored_rows, scenario(3, day=1, entity_id=2)])
    assert collect_sorted_rows(result_df.select("entity_id", "grade")) == [
        (1, "4"),
        (2, "3"),
    ]


def test_approval_is_counted_once_and_marked_late_when_duplicate_arrives_late(feed):
    harness = feed(scenarios.daily_approvals, "scenario_current")
    late_cutoff = START + timedelta(hours=168)
    first_df = harness.deliver(
        [scenario(1, model_id=None), scenario(2, model_id=None, loaded_at=late_cutoff)],
        crash=True,
    )
    assert collect_sorted_rows(first_df) == [(START.date(), None, 2, 0)]
    second_df = harness.deliver(
        [scenario(1, model_id=None, loaded_at=late_cutoff + MICROSECOND)] * 2
    )
    assert collect_sorted_rows(second_df) == [(START.date(), None, 2, 1)]
    third_df = harness.deliver(
        [
            scenario(approval_id)
            for approval_id in [*range(-130, 130), -(2**63), 2**63 - 1]
        ]
    )
    assert collect_sorted_rows(third_df) == [
        *collect_sorted_rows(second_df),
        (START.date(), "FA_FIN", 262, 0),
    ]


def test_late_approval_retracts_downgrade_alert(feed, graded):
    harness = feed(
        partial(scenarios.downgrade_alerts, warehouse=graded), "scenario_current"
    )
    downgrades = [
        scenario(level, day, entity_id=entity_id)
        for entity_id in (1, 2)
        for level, day in ((3, 0), (5, 10))
    ]
    assert collect_sorted_rows(
        harness.deliver(downgrades, crash=True).select("entity_id", "grade_level")
    ) == [(1, 5), (2, 5)]
    assert collect_sorted_rows(
        harness.deliver([scenario(4, day=5)]).select("entity_id", "grade_level")
    ) == [(2, 5)]


def test_joins_each_matching_header_and_amount_pair_exactly_once(feed):
    harness = feed(
        statements.pair_amounts, "statement_legacy", "statement_amount_legacy"
    )
    unversioned_row = make_statement_header(version_id=None)
    assert (
        harness.deliver(
            [unversioned_row], [make_statement_header(), unversioned_row]
        ).count()
        == 0
    )
    assert (
        harness.deliver(
            [make_statement_header(), make_statement_header()],
            [make_statement_header()],
            crash=True,
        ).count()
        == 4
    )
    assert harness.deliver([], [make_statement_header()]).count() == 6


def test_late_load_merges_adjacent_bursts(feed):
    harness = feed(statements.load_bursts, "statement_legacy")
    burst_end = START + timedelta(hours=144)
    row_after_gap = make_statement_header(
        loaded_at=burst_end + timedelta(hours=72) + MICROSECOND
    )
    assert (
        harness.deliver(
            [
                make_statement_header(0),
                make_statement_header(144, fiscal_year=2023),
                row_after_gap,
            ]
        ).count()
        == 3
    )
    merged_df = harness.deliver(
        [make_statement_header(72), make_statement_header(72)], crash=True
    )
    assert collect_sorted_rows(merged_df) == [
        (1, START, burst_end, 4, 2023),
        (1, row_after_gap["loaded_at"], row_after_gap["loaded_at"], 1, None),
    ]


def test_starting_job_does_not_modify_shared_session_config(spark, feed, tmp_path):
    harness = feed(scenarios.daily_approvals, "scenario_current")
    write_table(
        tmp_path / "scenario_current" / "first.parquet",
        "scenario_current",
        [scenario(1)],
    )
    with mock.patch.object(
        type(spark.conf), "set", autospec=True, side_effect=type(spark.conf).set
    ) as mock_conf_set:
        harness.job().catch_up(state_partitions=3)
    assert all(call.args[0] is not spark.conf for call in mock_conf_set.call_args_list)
    changelog_paths = (tmp_path / "output/progress/state/0").glob("*/*.changelog")
    assert sorted(path.parent.name for path in changelog_paths) == ["0", "1", "2"]


@pytest.mark.parametrize(
    "job",
    [scenarios.latest_ratings, scenarios.downgrade_alerts, statements.pair_amounts],
)
def test_small_batch_does_not_shuffle_history_or_grades(spread_spark, tmp_path, job):
    spread_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    row_ids = range(30_000)
    if job is statements.pair_amounts:
        harness = StreamJobHarness(
            spread_spark, tmp_path, job, "statement_legacy", "statement_amount_legacy"
        )
        history = [
            [make_statement_header(statement_key=f"s{row_id}") for row_id in row_ids]
        ] * 2
    else:
        grades = [
            {"approval_id": row_id, "grade_key": f"k{row_id}"} for row_id in row_ids
        ]
        warehouse = Warehouse.from_parquet(
            spread_spark, write_warehouse(tmp_path / "still", {"entity_rating": grades})
        )
        harness = StreamJobHarness(
            spread_spark,
            tmp_path,
            partial(job, warehouse=warehouse),
            "scenario_current",
        )
        history = [[scenario(row_id, entity_id=row_id) for row_id in row_ids]]

    assert count_shuffled_rows(spread_spark, lambda: harness.deliver(*history)) >= len(
        row_ids
    )
    assert (
        count_shuffled_rows(
            spread_spark, lambda: harness.deliver(*(rows[:3] for rows in history))
        )
        < 200
    )


def test_small_load_batch_reads_only_affected_shards(spark, feed):
    history = [
        make_statement_header(entity_id=entity_id) for entity_id in range(30_000)
    ]
    harness = feed(statements.load_bursts, "statement_legacy")
    harness.deliver(history)
    harness.make_job = partial(statements.load_bursts, shards=5)
    assert (
        count_input_rows(
            spark,
            lambda: harness.deliver(
                [
                    make_statement_header(70, entity_id=7),
                    make_statement_header(99, entity_id=8),
                ]
            ),
        )
        < 1500
    )
    result_df = harness.deliver([make_statement_header(entity_id=None)])
    assert collect_sorted_rows(
        result_df.filter("entity_id IN (7, 8)").select("entity_id", "loads")
    ) == [(7, 2), (8, 1), (8, 1)]
    assert result_df.count() == len(history) + 1


def test_small_approval_batch_reads_only_affected_months(spark, feed):
    harness = feed(scenarios.daily_approvals, "scenario_current")
    harness.deliver([scenario(64 * i, day=-(i % 1500)) for i in range(30_000)])
    assert (
        count_input_rows(
            spark, lambda: harness.deliver([scenario(1), scenario(2, day=-1000)])
        )
        < 1500
    )
    result_df = harness.deliver([scenario(3, is_deleted=True)])
    assert collect_sorted_rows(result_df.groupBy("approvals").count()) == [
        (20, 1498),
        (21, 2),
    ]
