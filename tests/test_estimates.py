"""Test estimates against exact counts on sample data, adversarial data and enough rows to saturate the sketches."""

import bisect
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ratingsnap import Warehouse
from ratingsnap.definitions import definition
from ratingsnap.portfolio import estimates
from ratingsnap.portfolio.queries import BENCHMARK_PERCENTILES, approx_amount_quantiles
from tests.support.compare import run_sql
from tests.support.tables import frame, collect_sorted_rows


@pytest.fixture(params=["sample_source", "hostile_source", "crowded"])
def headers(request, spark):
    if request.param != "crowded":
        return Warehouse.from_parquet(spark, request.getfixturevalue(request.param))[
            "statement_legacy"
        ]
    # One hot key has a third of the rows, a few dozen are near the heavy-hitter threshold, and the rest are unique.
    return spark.range(0, 240_000, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 - floor(sqrt(pmod(xxhash64(id), 6400))) ELSE id END AS entity_id",
        "TIMESTAMP_NTZ '2020-01-01' + make_ym_interval(0, array(0, 11, 12, 12)[id % 4]) AS loaded_at",
    )


def get_entity_months(headers_df) -> list[tuple[int, int]]:
    """Return (entity ID, month index) for each row with a non-null entity ID and load time."""
    rows = headers_df.select("entity_id", "loaded_at").toArrow().drop_null().to_pylist()
    return [
        (row["entity_id"], row["loaded_at"].year * 12 + row["loaded_at"].month - 1)
        for row in rows
    ]


def test_active_entity_counts_are_within_five_percent_and_ignore_duplicates(headers):
    by_month = defaultdict(list)
    for entity, month in get_entity_months(headers):
        by_month[month].append(entity)
    actual = collect_sorted_rows(estimates.active_entities(headers))
    assert [
        month_start.year * 12 + month_start.month - 1 for month_start, *_ in actual
    ] == sorted(by_month)
    for month, (_, row_count, entities, entities_12m) in zip(sorted(by_month), actual):
        window_entities = {
            entity
            for m in range(month - 11, month + 1)
            for entity in by_month.get(m, [])
        }
        assert row_count == len(by_month[month])
        assert entities == pytest.approx(len(set(by_month[month])), rel=0.05, abs=2)
        assert entities_12m == pytest.approx(len(window_entities), rel=0.05, abs=2)
    with_duplicates = collect_sorted_rows(
        estimates.active_entities(headers.union(headers).repartition(5))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def test_finds_all_heavy_hitters_with_counts_within_tolerance(headers):
    counts = Counter(
        (month // 12, entity) for entity, month in get_entity_months(headers)
    )
    totals = Counter(year for year, _ in counts.elements())
    actual = {
        (year, entity): metrics
        for year, entity, *metrics in estimates.heavy_hitter_entities(headers).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= set(actual)
    for (year, entity), (year_rows, estimated_rows) in actual.items():
        assert year_rows == totals[year]
        assert counts[year, entity] >= 0.004 * year_rows
        assert abs(estimated_rows - counts[year, entity]) <= 0.001 * year_rows


def assert_close_percentiles(result_df, statements: list[dict]) -> None:
    values = defaultdict(list)
    for row in statements:
        for measure in ("sales", "assets"):
            if None not in (row["fiscal_year"], row[measure]):
                bisect.insort(values[row["fiscal_year"], measure], row[measure])
    actual = collect_sorted_rows(result_df)
    expected_keys = [
        (*group, percentile)
        for group in sorted(values)
        for percentile in BENCHMARK_PERCENTILES
    ]
    assert [row[:3] for row in actual] == expected_keys
    assert actual == sorted(actual, key=lambda row: (*row[:2], row[4]))
    for year, measure, percentile, value_count, amount in actual:
        sorted_values = values[year, measure]
        min_rank = bisect.bisect_left(sorted_values, amount) + 1
        max_rank = bisect.bisect_right(sorted_values, amount)
        rank_tolerance = len(sorted_values) / 200 + 1
        assert value_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + rank_tolerance
        )


@pytest.mark.parametrize("source", ["sample_source", "hostile_source"])
def test_percentiles_are_input_values_within_rank_tolerance(request, spark, source):
    source_dir = request.getfixturevalue(source)
    statements = run_sql(source_dir, definition("latest_statement_version")).to_pylist()
    assert_close_percentiles(approx_amount_quantiles(spark, source_dir), statements)


def test_percentiles_distinguish_decimals_beyond_double_precision(spread_spark):
    rows = [
        (2020, Decimal(10**20 + i).scaleb(-3), Decimal(i**2 - 10**6))
        for i in range(20_000)
    ]
    statements_df = frame(
        spread_spark, "fiscal_year INT, sales DECIMAL(21,3), assets DECIMAL(21,3)", rows
    )
    result_df = estimates.amount_percentiles(statements_df, BENCHMARK_PERCENTILES)
    assert_close_percentiles(result_df, statements_df.toArrow().to_pylist())
