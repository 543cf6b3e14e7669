"""Streaming jobs that process incoming scenarios."""

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.history.approvals import APPROVAL_KEY, deduplicate_approvals
from ratingsnap.operators.compare import unseen
from ratingsnap.operators.joins import all_not_null, matching
from ratingsnap.operators.ordered import along_time, previous
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from ratingsnap.plans import scenarios
from ratingsnap.settings import APPROVED_STATUS
from ratingsnap.sources.stored_table import StoredTable
from ratingsnap.sources.warehouse import Warehouse, conform_types
from ratingsnap.streaming.keyed_table import BucketedTable
from ratingsnap.streaming.runner import StreamJob, is_batch_pending, read_affected_rows
from ratingsnap.workspace import create_empty_dataframe

LATE_AFTER_HOURS = 168
SHARP_DOWNGRADE_LEVELS = 2


def ingest(arrivals: DataFrame, output: str) -> StreamJob:
    """Ingest deduplicated scenarios into a typed table, quarantining rows with a null entity ID or load time.

    Duplicates share the same load time, so each batch is checked only against its own ``load_year`` partitions.
    """
    spark = arrivals.sparkSession
    is_valid = all_not_null("entity_id", "loaded_at")

    def prepare_valid_rows(df: DataFrame) -> DataFrame:
        return conform_types(df.filter(is_valid), "scenario_current").selectExpr(
            "*", "year(loaded_at) AS load_year"
        )

    scenarios_table = StoredTable(spark, f"{output}/scenarios").create(
        prepare_valid_rows(arrivals).schema
    )
    quarantine_table = StoredTable(spark, f"{output}/quarantine").create(
        arrivals.schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(quarantine_table, batch_id):
            quarantine_table.append(
                batch_df.filter(f"NOT {is_valid}"), progress=batch_id
            )
        valid_df = prepare_valid_rows(batch_df)
        load_years = valid_df.selectExpr("collect_set(load_year)").first()[0]
        if load_years and is_batch_pending(scenarios_table, batch_id):
            pruned_df = scenarios_table.read().filter(
                f"load_year IN ({literal_list(load_years)})"
            )
            existing_df = matching(pruned_df, valid_df, "entity_id", "loaded_at")
            scenarios_table.append(
                unseen(valid_df, existing_df),
                partition_by=["load_year"],
                progress=batch_id,
            )

    return StreamJob(arrivals, apply_batch, scenarios_table, output)


def latest_ratings(arrivals: DataFrame, output: str, warehouse: Warehouse) -> StreamJob:
    """Maintain each entity's latest approved grade. The state store holds one scenario per entity."""
    spark = arrivals.sparkSession
    grades_table = _build_grades_table(spark, warehouse, output)
    eligible_df = scenarios.eligible(
        conform_types(arrivals, "scenario_current")
    ).filter("entity_id IS NOT NULL")
    latest_df = greatest_per_key(
        eligible_df, ["entity_id"], scenarios.SCENARIO_ORDER
    ).selectExpr("entity_id", "approval_id", "approved_at", "next_review_at")
    ratings_table = StoredTable(spark, f"{output}/ratings").create(
        scenarios.with_grade(latest_df, grades_table.last_batch()).schema
    )

    def apply_batch(updates_df: DataFrame, batch_id: int) -> None:
        staged_df = _stage_batch(updates_df, output)
        ratings_table.upsert(
            scenarios.with_grade(staged_df, grades_table.matching(staged_df)),
            ["entity_id"],
            progress=batch_id,
        )

    return StreamJob(latest_df, apply_batch, ratings_table, output)


def daily_approvals(arrivals: DataFrame, output: str) -> StreamJob:
    """Maintain exact distinct counts of total and late-arriving approvals per day and model.

    The state is a bitmap with one bit per approval, split into words of 64 consecutive IDs. Setting a bit is
    idempotent, duplicates are merged before the shuffle, and a high-volume day is spread across its words.

    Per-word counts are partitioned by approval month, so a batch reads only the affected months. Counts never
    decrease, so each batch only appends, and a word's maximum count is its latest.
    """
    valid_df = arrivals.filter(all_not_null("approval_id", "approved_at"))
    approvals_df = valid_df.filter(
        f"approval_status = {literal(APPROVED_STATUS)} AND NOT is_deleted"
    )
    bitmask = "shiftleft(1L, CAST(approval_id & 63 AS INT))"
    is_late = f"loaded_at - approved_at > INTERVAL {LATE_AFTER_HOURS} HOURS"
    bitmap_counts_df = aggregate(
        approvals_df,
        [
            "CAST(approved_at AS DATE) AS approval_day",
            "model_id",
            "shiftright(approval_id, 6) AS word",
        ],
        f"CAST(bit_count(bit_or({bitmask})) AS BIGINT) AS approvals",
        f"CAST(bit_count(bit_or(IF({is_late}, {bitmask}, 0))) AS BIGINT) AS late_approvals",
    )
    spark = arrivals.sparkSession
    keys = ["approval_day", "model_id"]
    month_expr = "100 * year(approval_day) + month(approval_day) AS approval_month"
    bitmap_counts_table = StoredTable(spark, f"{output}/words").create(
        bitmap_counts_df.selectExpr("*", month_expr).schema
    )
    daily_counts_table = StoredTable(spark, f"{output}/counts").create(
        bitmap_counts_df.drop("word").schema
    )

    def apply_batch(updates_df: DataFrame, batch_id: int) -> None:
        by_month_df = updates_df.selectExpr("*", month_expr).hint(
            "rebalance", "approval_month"
        )
        bitmap_counts_table.append(
            by_month_df, partition_by=["approval_month"], progress=batch_id
        )
        affected_df = read_affected_rows(
            bitmap_counts_table, "approval_month", "approval_day"
        )
        latest_df = aggregate(
            affected_df,
            [*keys, "word"],
            "max(approvals) AS total",
            "max(late_approvals) AS late",
        )
        daily_counts_df = aggregate(
            latest_df, keys, "sum(total) AS approvals", "sum(late) AS late_approvals"
        )
        daily_counts_table.upsert(daily_counts_df, keys, progress=batch_id)

    return StreamJob(bitmap_counts_df, apply_batch, daily_counts_table, output)


def downgrade_alerts(
    arrivals: DataFrame, output: str, warehouse: Warehouse
) -> StreamJob:
    """Maintain a table of sharp downgrade alerts.

    A late-arriving approval can fall between two others and add, change or retract an alert. The full approval
    history is therefore stored, and each batch recomputes the alerts for the affected entities.
    """
    spark = arrivals.sparkSession
    grades_table = _build_grades_table(spark, warehouse, output)
    history_table = BucketedTable(spark, f"{output}/approvals", "entity_id")
    approved_scenarios_df = scenarios.approved(
        conform_types(arrivals, "scenario_current")
    ).filter("entity_id IS NOT NULL")
    approvals_df = approved_scenarios_df.select(*APPROVAL_KEY, "approval_id")
    empty_graded_df = scenarios.with_grade(
        create_empty_dataframe(spark, approvals_df.schema), grades_table.last_batch()
    )
    alerts_table = StoredTable(spark, f"{output}/alerts").create(
        find_sharp_downgrades(deduplicate_approvals(empty_graded_df)).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = _stage_batch(batch_df, output)
        history_table.add(
            deduplicate_approvals(
                scenarios.with_grade(staged_df, grades_table.matching(staged_df))
            ),
            batch_id,
        )
        affected_keys_df = staged_df.select("entity_id").distinct()
        history_df = deduplicate_approvals(history_table.matching(affected_keys_df))
        alerts_table.upsert(
            find_sharp_downgrades(history_df),
            ["entity_id"],
            cleared=affected_keys_df,
            progress=batch_id,
        )

    return StreamJob(approvals_df, apply_batch, alerts_table, output)


def find_sharp_downgrades(approvals_df: DataFrame) -> DataFrame:
    """Return approvals graded at least :data:`SHARP_DOWNGRADE_LEVELS` levels worse than the entity's previous one."""
    lagged_df = along_time(
        approvals_df,
        ["entity_id"],
        "approved_at",
        previous_level=previous("grade_level"),
    )
    downgrades_df = lagged_df.filter(
        f"grade_level - previous_level >= {SHARP_DOWNGRADE_LEVELS}"
    )
    return downgrades_df.selectExpr(
        *APPROVAL_KEY, "approval_id", "previous_level", "grade_level"
    )


def _build_grades_table(
    spark: SparkSession, warehouse: Warehouse, output: str
) -> BucketedTable:
    return BucketedTable(spark, f"{output}/grades", "approval_id").add(
        scenarios.final_grades(warehouse)
    )


def _stage_batch(batch_df: DataFrame, output: str) -> DataFrame:
    """Write the batch to storage and read it back so Spark plans joins using its actual size."""
    staging_table = StoredTable(batch_df.sparkSession, f"{output}/last-batch")
    staging_table.overwrite(batch_df)
    return staging_table.read()
