"""Rating migration between grade levels. The input has one row per approval with a grade level."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsnap.functions.dates import days_between, month_from_number, month_number
from ratingsnap.functions.literals import literal
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from ratingsnap.settings import GRADE_LEVELS

STALE_AFTER_DAYS = 365


def monthly_stock(
    approvals: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count rated entities and stale ratings per month end and grade level.

    Instead of being exploded into one row per effective month, each rating emits deltas when it
    starts, becomes stale and ends. These are aggregated by level and month, then summed cumulatively.
    """
    start_sql = month_number(literal(first_month))
    end_sql = month_number(literal(last_month))
    effective_month_sql = (
        f"greatest({month_number('approved_at')}, {start_sql}) AS since"
    )
    latest_per_month = greatest_per_key(
        approvals, ["entity_id", effective_month_sql], ["approved_at", "grade_level"]
    )
    stale_month_sql = month_number(
        f"date_add(CAST(approved_at AS DATE), {STALE_AFTER_DAYS + 1})"
    )
    deltas = latest_per_month.selectExpr(
        "*",
        f"lead(since, 1, {end_sql} + 1) OVER (PARTITION BY entity_id ORDER BY since) AS ended",
    ).selectExpr(
        "grade_level",
        f"""stack(3, since, 1, 0,
                     least(greatest({stale_month_sql}, since), ended), 0, 1,
                     ended, -1, -1) AS (booked, entities, stale)""",
    )
    measures = ("sum(entities) AS entities", "sum(stale) AS stale")
    monthly_deltas = aggregate(
        deltas.filter(f"booked <= {end_sql}"), ["grade_level", "booked"], *measures
    )
    exploded_deltas = monthly_deltas.selectExpr(
        "*", f"explode(sequence(booked, {end_sql})) AS month"
    )
    stock = aggregate(
        exploded_deltas,
        [f"last_day({month_from_number('month')}) AS month_end", "grade_level"],
        *measures,
    )
    return stock.filter("entities > 0").selectExpr("*", _share_within_sql("month_end"))


def yearly_transitions(approvals: DataFrame, from_years: Sequence[int]) -> DataFrame:
    """Count entity transitions between grade levels from the end of each given year to the end of the next."""
    year_end_levels_sql = [
        f"max_by(grade_level, IF(year(approved_at) <= {year}, approved_at, NULL)) AS level_{year}"
        for year in sorted({*from_years, *(year + 1 for year in from_years)})
    ]
    stack_args_sql = ", ".join(
        f"{year}, level_{year}, level_{year + 1}" for year in from_years
    )
    transitions = aggregate(approvals, ["entity_id"], *year_end_levels_sql).selectExpr(
        f"stack({len(from_years)}, {stack_args_sql}) AS (from_year, from_level, to_level)"
    )
    counts = aggregate(
        transitions.filter("from_level IS NOT NULL"),
        transitions.columns,
        "count(*) AS entities",
    )
    return counts.selectExpr("*", _share_within_sql("from_year, from_level"))


def project_transitions(transitions: DataFrame, years: int) -> DataFrame:
    """Project transition probabilities 1 to ``years`` years ahead, using a Markov chain of the pooled transitions.

    The worst level and any level with no observed transitions are absorbing states. Spark aggregates
    the transitions; only the 10x10 count matrix is collected to compute matrix powers on the driver.
    """
    num_levels = len(GRADE_LEVELS)
    counts = np.zeros((num_levels, num_levels))
    for from_level, to_level, entity_count in aggregate(
        transitions, ["from_level", "to_level"], "sum(entities)"
    ).collect():
        counts[from_level - 1, to_level - 1] = entity_count
    counts[-1] = 0
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    probabilities = [transition_matrix]
    while len(probabilities) < years:
        probabilities.append(probabilities[-1] @ transition_matrix)
    horizon, from_level, to_level = (
        np.indices((years, num_levels, num_levels), dtype=np.int32).reshape(3, -1) + 1
    )
    columns = {"horizon_years": horizon, "from_level": from_level, "to_level": to_level}
    return transitions.sparkSession.createDataFrame(
        pa.table({**columns, "probability": np.ravel(probabilities)})
    )


def survival(approvals: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves, per starting level, for the days until an entity's first downgrade below that level."""
    # An entity's first approval at each of the ten levels is enough to derive its start and event times.
    first_approvals_sql = ", ".join(
        f"min(IF(grade_level = {level}, approved_at, NULL))" for level in GRADE_LEVELS
    )
    entities = aggregate(
        approvals,
        ["entity_id"],
        "min_by(grade_level, approved_at) AS start_level",
        "max(approved_at) AS last_approved_at",
        f"array({first_approvals_sql}) AS first_at_level",
    ).selectExpr(
        "start_level",
        "last_approved_at",
        "array_min(first_at_level) AS started_at",
        f"array_min(slice(first_at_level, start_level + 1, {len(GRADE_LEVELS)})) AS fell_at",
    )
    # From here on, rows are aggregated by level and day, so window sizes are bounded by the date range.
    cohorts = aggregate(
        entities,
        [
            "start_level",
            f"{days_between('started_at', 'fell_at')} AS days_to_fall",
            "IF(fell_at IS NULL, CAST(started_at AS DATE), NULL) AS open_since",
        ],
        "count(*) AS entities",
        "count(fell_at) AS downgrades",
        "max(last_approved_at) AS last_approved_at",
    )
    censored_duration_sql = days_between("open_since", "max(last_approved_at) OVER ()")
    durations = aggregate(
        cohorts.selectExpr(
            "*", f"coalesce(days_to_fall, {censored_duration_sql}) AS duration_days"
        ),
        ["start_level", "duration_days"],
        "sum(entities) AS entities",
        "sum(downgrades) AS downgrades",
    )
    at_risk_sql = "sum(entities) OVER (PARTITION BY start_level ORDER BY duration_days DESC) AS at_risk"
    events = durations.selectExpr(
        "start_level", "duration_days", at_risk_sql, "downgrades"
    ).filter("downgrades > 0")
    cumulative_window = Window.partitionBy("start_level").orderBy("duration_days")
    return events.withColumn(
        "survival",
        F.product(F.expr("1 - downgrades / at_risk")).over(cumulative_window),
    )


def _share_within_sql(partition_by: str) -> str:
    return f"entities / sum(entities) OVER (PARTITION BY {partition_by}) AS share"
