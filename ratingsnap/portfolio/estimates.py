"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingsnap.functions.dates import month_from_number, month_number
from ratingsnap.operators.joins import all_not_null, skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

# A theta sketch retains the 2^14 smallest hashes. It has a standard error of 0.8% and is exact below that cardinality.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# This many counters keeps the count error below 0.03% of all rows, well within the reporting margin.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_MARGIN = 0.0005

# Merge sketches in two stages so that no single task merges those of all input partitions.
_SHARD = "pmod(spark_partition_id(), 64) AS shard"

_MEASURE_KEY = ("fiscal_year", "measure")


def active_entities(headers: DataFrame) -> DataFrame:
    """Estimate the distinct entity count for each load month and for the twelve months ending with it."""
    loads = _entity_loads(headers).selectExpr(
        "entity_id", f"{month_number('loaded_at')} AS month", _SHARD
    )
    sketch_sql = f"theta_sketch_agg(entity_id, {DISTINCT_SKETCH_BITS}) AS sketch"
    sketches = aggregate(loads, ["month", "shard"], "count(*) AS row_count", sketch_sql)
    sketch_union_sql = f"theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})"
    return aggregate(
        sketches.selectExpr("*", "explode(sequence(0, 11)) AS months_later"),
        [f"{month_from_number('month + months_later')} AS load_month"],
        "sum(row_count) FILTER (WHERE months_later = 0) AS row_count",
        f"theta_sketch_estimate({sketch_union_sql} FILTER (WHERE months_later = 0)) AS entities",
        f"theta_sketch_estimate({sketch_union_sql}) AS entities_12m",
    ).filter("row_count IS NOT NULL")


def heavy_hitter_entities(headers: DataFrame) -> DataFrame:
    """Return the entities with at least :data:`HEAVY_HITTER_SHARE` of each load year's rows.

    Entities slightly below that share may also be included.
    """
    loads = _entity_loads(headers).selectExpr(
        "entity_id", "year(loaded_at) AS load_year", _SHARD
    )
    sketch_sql = (
        f"approx_top_k_accumulate(entity_id, {HEAVY_HITTER_COUNTERS}) AS sketch"
    )
    yearly_sketches = aggregate(
        aggregate(loads, ["load_year", "shard"], "count(*) AS year_rows", sketch_sql),
        ["load_year"],
        "sum(year_rows) AS year_rows",
        f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS}) AS sketch",
    )
    threshold = HEAVY_HITTER_SHARE - HEAVY_HITTER_MARGIN
    top_k = int(1 / (threshold - HEAVY_HITTER_MARGIN)) + 1
    frequent_items = yearly_sketches.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return frequent_items.filter(f"count >= {threshold}D * year_rows").selectExpr(
        "load_year", "item AS entity_id", "year_rows", "count AS estimated_rows"
    )


def amount_percentiles(statements: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of sales and assets per fiscal year. Each result is an amount present in the input.

    The amounts are scanned twice but never shuffled: the estimates are materialized so that Spark
    knows they are small enough to broadcast.
    """
    materialized = materialize_as_table(
        statements.select("fiscal_year", "sales", "assets")
    )
    amounts = materialized.selectExpr(
        "fiscal_year", "stack(2, 'sales', sales, 'assets', assets) AS (measure, amount)"
    )
    amounts = amounts.filter(all_not_null("fiscal_year", "amount")).selectExpr(
        "*", "CAST(amount AS DOUBLE) AS rough"
    )
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = f"percentile_approx(rough, array({fractions_sql}), {PERCENTILE_ACCURACY}) AS estimates"
    estimates = materialize_as_table(
        aggregate(amounts, _MEASURE_KEY, "count(*) AS value_count", estimates_sql)
    )
    percentile_rows = estimates.selectExpr(
        "* EXCEPT (estimates)",
        f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), estimates)) AS (percentile, rough)",
    )
    nearest_rank_sql = "coalesce(min(amount) FILTER (WHERE 100 * reached >= percentile * value_count), max(amount)) AS amount"
    candidates = _resolve_exact_amounts(amounts, estimates).join(
        percentile_rows, [*_MEASURE_KEY, "rough"]
    )
    return aggregate(
        candidates, [*_MEASURE_KEY, "percentile", "value_count"], nearest_rank_sql
    )


def _resolve_exact_amounts(amounts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the decimal amounts that equal an estimate when cast to double, with their cumulative count (``reached``).

    Large amounts exceed double precision, so several distinct decimals can map to the same estimate.
    """
    bucket_sql = "size(filter(estimates, estimate -> estimate < rough)) AS place"
    matching_amount_sql = "IF(array_contains(estimates, rough), amount, NULL) AS amount"
    bucketed = skew_join(amounts, estimates, _MEASURE_KEY).selectExpr(
        *_MEASURE_KEY, bucket_sql, matching_amount_sql
    )
    counts = aggregate(bucketed, bucketed.columns, "count(*) AS copies")
    cumulative_count_sql = f"sum(copies) OVER (PARTITION BY {', '.join(_MEASURE_KEY)} ORDER BY place, amount) AS reached"
    return counts.selectExpr(
        *_MEASURE_KEY, "amount", "CAST(amount AS DOUBLE) AS rough", cumulative_count_sql
    )


def _entity_loads(headers: DataFrame) -> DataFrame:
    return headers.filter(all_not_null("entity_id", "loaded_at"))
