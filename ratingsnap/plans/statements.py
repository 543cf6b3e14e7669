"""Extract and rank the financial statements listed by each rating, and resolve their point-in-time versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ratingsnap.functions import context
from ratingsnap.functions.literals import literal
from ratingsnap.operators.joins import all_not_null, distinct_join, skew_join
from ratingsnap.operators.key_filter import possibly_matching
from ratingsnap.operators.reduce import aggregate, greatest_per_key, union_by_name
from ratingsnap.plans.scenarios import RATING_KEY
from ratingsnap.sources.warehouse import Warehouse

STATEMENT_ID_COLUMNS = ("financial_id", "statement_id")
ENTITY_STATEMENT_KEY = ("entity_id", *STATEMENT_ID_COLUMNS)
STATEMENT_VERSION_KEY = ("statement_key", "version_id")

# Ordering used to select a statement's latest version. Load time comes first because version ids are not monotonic.
VERSION_ORDER = ("loaded_at", "version_id", "fiscal_year", "sales", "assets")

# Candidate priority, sorted descending: undated statements first, then the latest date, then the highest id.
PRECEDENCE = (
    "struct(statement_date_key IS NULL AS undated, statement_date_key, statement_id)"
)


def listed_statements(
    scenarios: DataFrame, keep: Sequence[str] = (*RATING_KEY, "loaded_at AS seen_at")
) -> DataFrame:
    """Explode each scenario's context into one row per statement: ``keep``, ``financial_id`` and ``statement_id``."""
    parsed = scenarios.selectExpr(
        *keep, f"{context.financial_id('context')} AS financial_id", "context"
    )
    return parsed.selectExpr(
        "* EXCEPT (context)",
        f"explode({context.statement_ids('context')}) AS statement_id",
    )


def statement_bridge(scenarios: DataFrame) -> DataFrame:
    """Build a deduplicated bridge table between scenario loads and statements, regardless of scenario flags."""
    return listed_statements(
        scenarios, ["approval_id", "entity_id", "loaded_at"]
    ).distinct()


def statement_dates(headers: DataFrame, *measures: str) -> DataFrame:
    """Return the date used to rank each statement: the maximum across its rows, regardless of load time."""
    valid_headers = headers.filter(all_not_null(*STATEMENT_ID_COLUMNS))
    return aggregate(
        valid_headers,
        STATEMENT_ID_COLUMNS,
        "max(statement_date_key) AS statement_date_key",
        *measures,
    )


def prune_unlisted_statements(listed: DataFrame, warehouse: Warehouse) -> Warehouse:
    """Return a warehouse that filters out most rows of unlisted statements at scan time, before any shuffle."""
    tables = "statement_legacy", "statement_current"
    return warehouse.replacing(
        **{
            name: possibly_matching(warehouse.raw(name), listed, STATEMENT_ID_COLUMNS)
            for name in tables
        }
    )


def candidates(listed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the listed statements that exist, with their dates. Both generations are matched against legacy headers."""
    return skew_join(
        listed, statement_dates(warehouse["statement_legacy"]), STATEMENT_ID_COLUMNS
    )


def with_rank(dated_statements: DataFrame) -> DataFrame:
    """Rank each rating's candidates from 1. A window partition is bounded by the statements listed in one context."""
    window_sql = f"PARTITION BY {', '.join(RATING_KEY)} ORDER BY {PRECEDENCE} DESC"
    return dated_statements.selectExpr(
        "*", f"row_number() OVER ({window_sql}) AS statement_rank"
    )


def with_amounts(headers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Join ``sales`` and ``assets`` to legacy headers, dropping unmatched headers.

    When amounts conflict, only the greatest can be selected as the latest version, so they are
    deduplicated first to avoid join fan-out on duplicate keys.
    """
    return skew_join(
        headers,
        greatest_per_key(amounts, STATEMENT_VERSION_KEY, ["sales", "assets"]),
        STATEMENT_VERSION_KEY,
    )


def statement_versions(warehouse: Warehouse) -> DataFrame:
    """Return the legacy and current rows that could be a statement's latest version, tagged with their ``generation``."""
    legacy = with_amounts(
        warehouse["statement_legacy"], warehouse["statement_amount_legacy"]
    )
    return _union_generations(legacy, warehouse["statement_current"])


def all_variants(warehouse: Warehouse) -> DataFrame:
    """Return all distinct statement rows from both generations, including conflicting legacy amounts."""
    legacy = distinct_join(
        warehouse["statement_legacy"],
        warehouse["statement_amount_legacy"],
        STATEMENT_VERSION_KEY,
    )
    return _union_generations(legacy, warehouse["statement_current"].distinct())


def latest_versions_as_of(statements: DataFrame, as_of: datetime) -> DataFrame:
    """Return each statement's latest version loaded at or before ``as_of``."""
    return greatest_per_key(
        statements.filter(f"loaded_at <= {literal(as_of)}"),
        ["statement_key"],
        VERSION_ORDER,
    )


def visible_rows(
    listed: DataFrame, statements: DataFrame, generation: str | None = None
) -> DataFrame:
    """Return the rows of each listed statement that belong to the rated entity and were loaded no later than the rating.

    If ``generation`` is given, only ratings routed to it are included. Intended for selected ratings:
    with one per entity and report date, join fan-out stays low.
    """
    if generation is not None:
        listed = listed.filter(f"generation = {literal(generation)}")
    return skew_join(
        statements, listed, ENTITY_STATEMENT_KEY, where="loaded_at <= seen_at"
    )


def visible_legacy_rows(listed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the legacy versions available at each legacy rating's load time, joined to all their amount rows.

    Visible headers are first deduplicated to the latest per version. This avoids join fan-out on
    duplicate keys, and the amounts are shuffled only once, without pre-aggregation.
    """
    visible_headers = visible_rows(listed, warehouse["statement_legacy"], "legacy")
    headers = greatest_per_key(
        visible_headers,
        [*RATING_KEY, "statement_id", *STATEMENT_VERSION_KEY],
        ["loaded_at", "fiscal_year"],
    )
    return skew_join(
        warehouse["statement_amount_legacy"], headers, STATEMENT_VERSION_KEY
    )


def visible_current_rows(listed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the current-generation versions available at each current-generation rating's load time."""
    return visible_rows(listed, warehouse["statement_current"], "current")


def visible_versions(listed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the visible versions of each listed statement, read from its rating's generation."""
    return union_by_name(
        visible_legacy_rows(listed, warehouse), visible_current_rows(listed, warehouse)
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest visible version per rating, listed statement and ``statement_key``."""
    # Apply the null filter that a downstream join would infer, so all consumers share one plan and it is computed once.
    valid_versions = versions.filter(all_not_null(*RATING_KEY))
    return greatest_per_key(
        valid_versions, [*RATING_KEY, "statement_id", "statement_key"], VERSION_ORDER
    )


def _union_generations(legacy: DataFrame, current: DataFrame) -> DataFrame:
    return union_by_name(
        legacy.selectExpr("'legacy' AS generation", "*"),
        current.selectExpr("'current' AS generation", "*"),
    )
