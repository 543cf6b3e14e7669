"""Test queries against hand-calculated results on small synthetic warehouses."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ratingsnap.catalog import discover_queries
from ratingsnap.sources.warehouse import WarehouseError
from tests.support.golden import build_golden_tables
from tests.support.tables import collect_sorted_rows, write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, tables: dict, *columns: str, **parameters) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_warehouse(tmp_path, tables), **parameters
        )
        return collect_sorted_rows(result_df.select(*columns or "*"))

    return run_query


@pytest.fixture
def tables() -> dict:
    return build_golden_tables()


def copy_scenario(tables: dict, generation: str, of: int, **overrides) -> None:
    rows = tables[f"scenario_{generation}"]
    rows.append({**next(row for row in rows if row["approval_id"] == of), **overrides})


def make_approval_tables(*approvals: tuple[int, str, str]) -> dict:
    """Build warehouse tables from ``(entity ID, approval date, grade label)`` tuples."""
    defaults = {
        "approval_status": "2",
        "is_deleted": False,
        "is_primary": "t",
        "model_id": "FA_FIN",
    }
    return {
        "scenario_current": [
            {
                "approval_id": i,
                "entity_id": entity_id,
                "approved_at": datetime.fromisoformat(day),
                **defaults,
            }
            for i, (entity_id, day, _) in enumerate(approvals)
        ],
        "entity_rating": [
            {"approval_id": i, "grade_key": row[2]} for i, row in enumerate(approvals)
        ],
        "rating_scale": [
            {"grade_key": label, "grade_label": label}
            for label in {row[2] for row in approvals}
        ],
    }


HISTORY = make_approval_tables(
    (1, "2021-01-01", "3"),
    (1, "2021-01-05", "NR"),
    (1, "2021-01-06", "3-"),
    (1, "2021-01-11", "5"),
    (1, "2022-06-01", "2"),
    (2, "2021-01-01", "3+"),
    (2, "2021-01-31", "5"),
    (3, "2022-05-12", "3"),
)


def test_report_as_known_ignores_approvals_after_run_day(run, tables):
    rerated_at = datetime(2024, 8, 1)
    copy_scenario(
        tables,
        "current",
        of=20,
        approval_id=21,
        approved_at=rerated_at,
        loaded_at=rerated_at,
    )
    for table, cleared_flag in (("scenario_current", "f"), ("scenario_legacy", False)):
        for row in tables[table]:
            if row["approval_id"] in (20, 90):
                row["is_latest_approved"] = cleared_flag
    actual = run(
        "report_as_known",
        tables,
        "entity_id",
        "kind",
        "grade",
        "sales",
        run_day=date(2024, 7, 2),
    )
    assert (2, "with_financials", "B2", 200) in actual
    # The only statement of entity 4 was not loaded yet, and no later approval explains the cleared flag of entity 9.
    assert [row[0] for row in actual] == [1, 2, 3, 8, 8, 11, 12]


def test_tie_break_exposure_lists_only_ties_that_change_reported_values(run, tables):
    copy_scenario(tables, "legacy", of=20, next_review_at=datetime(2024, 9, 1))
    # This earlier load of entity 1 resolves to an older statement version.
    copy_scenario(tables, "current", of=11, loaded_at=datetime(2024, 3, 6))
    # These do not affect the report: a later reload, a same-day review time change, and a copy in the other generation.
    copy_scenario(tables, "current", of=80, loaded_at=datetime(2024, 7, 9))
    copy_scenario(tables, "current", of=90, next_review_at=datetime(2025, 1, 15, 12))
    copy_scenario(tables, "legacy", of=30, next_review_at=datetime(2024, 9, 1))
    tables["entity_rating"].append({"approval_id": 30, "grade_key": "k1"})
    assert run("tie_break_exposure", tables) == [
        (1, "scenario"),
        (2, "scenario"),
        (3, "grade"),
    ]


def test_fallback_trace_reports_outcome_for_every_listed_statement(run, tables):
    assert run(
        "fallback_trace", tables, "statement_id", "statement_rank", "result"
    ) == [
        (11, 2, "outranked"),
        (12, 1, "reported"),
        (21, 1, "reported"),
        (31, 2, "reported"),
        (32, 1, "not_loaded_in_time"),
        (41, 1, "not_loaded_in_time"),
        (61, 1, "rating_blocked"),
        (71, None, "unknown_statement"),
        (81, 1, "reported"),
        (91, 1, "reported"),
        (92, 2, "outranked"),
        (111, 1, "rating_blocked"),
        (121, 1, "rating_blocked"),
    ]


def test_firm_exposure_links_entities_through_unreported_entity(run, tables):
    tables["entity_legacy"].append(
        {"entity_id": 5, "version_id": 2, "cdi": "C3", "afm": "T1"}
    )
    assert run("firm_exposure", tables) == [(1, 3, 2, Decimal("-99.999"), 4, 10)]


def test_statement_reconciliation_compares_latest_versions(run, tables):
    assert [
        row for row in run("statement_reconciliation", tables) if row[1] != "equal"
    ] == [
        ("s21", "different", 1, 2, -196, None),
        ("s31", "different", 1, 1, Decimal("295.5"), -5),
        ("s71", "only_current", None, 1, None, None),
    ]


def test_scenario_reconciliation_counts_rows_only_up_to_cutover(run, tables):
    copy_scenario(tables, "legacy", of=20, approval_id=999)
    copy_scenario(tables, "legacy", of=30)
    assert run(
        "scenario_reconciliation", tables, "entity_id", "legacy_rows", "current_rows"
    ) == [(2, 2, 1), (12, 0, 1)]


def test_identity_reconciliation_reports_presence_spelling_and_code_mismatches(
    run, tables
):
    codes = [("2", 1, "c2 ", "T2"), ("3", 1, "D3", "T3"), ("3", 2, "C3", "T3")]
    tables["entity_current"] += [
        dict(zip(["entity_id", "version_id", "cdi", "afm"], row)) for row in codes
    ]
    actual = run("identity_reconciliation", tables, "entity_id", "version_id", "status")
    assert actual == [
        (2, 1, "spelling"),
        (3, 1, "different"),
        (3, 2, "only_current"),
        (11, 1, "only_legacy"),
    ]


def test_cutover_impact_reports_changes_to_both_legacy_ratings(run, tables):
    assert run("cutover_impact", tables) == [
        (2, "with_financials", "with_financials", 200, 4, None, 4, True),
        (12, "placeholder", "with_financials", None, 11, None, 11, True),
    ]


def test_ranking_lookahead_detects_top_candidates_changed_by_later_loads(run, tables):
    assert run("ranking_lookahead", tables) == [(3, 32, 31), (4, 41, None)]


def test_latest_statement_year_uses_latest_listed_statement_regardless_of_load_time(
    run, tables
):
    assert run("latest_statement_year", tables) == [
        *[
            (1, 12, 2023),
            (2, 21, 2022),
            (3, 32, 2022),
            (4, 41, 2023),
            (5, 0, None),
            (6, 61, 2023),
        ],
        *[(7, 0, None), (8, 81, 2023), (9, 91, 2019), (11, 111, 2023), (12, 121, 2022)],
    ]


def test_rating_spell_ends_only_when_grade_level_changes(run):
    assert [row[1:] for row in run("rating_spells", HISTORY) if row[0] == 1] == [
        (datetime(2021, 1, 1), datetime(2021, 1, 11), 3, 2, "first"),
        (datetime(2021, 1, 11), datetime(2022, 6, 1), 5, 1, "downgrade"),
        (datetime(2022, 6, 1), None, 2, 1, "upgrade"),
    ]


def test_monthly_rating_stock_counts_ratings_older_than_365_days_as_stale(run):
    stock = run("monthly_rating_stock", HISTORY)
    assert stock[0] == (date(2021, 1, 31), 5, 2, 0, 1.0)
    assert (date(2022, 1, 31), 5, 2, 1, 1.0) in stock
    assert [row[1:] for row in stock if row[0] == date(2022, 5, 31)] == [
        (3, 1, 0, 1 / 3),
        (5, 2, 2, 2 / 3),
    ]


def test_migration_matrix_compares_year_ends_and_carries_ratings_forward(run):
    assert run("rating_migration_matrix", HISTORY) == [
        *[(2021, 5, 2, 1, 0.5), (2021, 5, 5, 1, 0.5)],
        *[(2022, 2, 2, 1, 1.0), (2022, 3, 3, 1, 1.0), (2022, 5, 5, 1, 1.0)],
    ]


def test_downgrade_survival_removes_censored_entity_from_risk_set(run):
    assert run("downgrade_survival", HISTORY) == [
        (3, 10, 3, 1, pytest.approx(2 / 3)),
        (3, 30, 1, 1, 0.0),
    ]


def test_approval_history_previous_level_skips_nulls(run):
    actual = run(
        "approval_history",
        HISTORY,
        "entity_id",
        "approval_no",
        "grade_level",
        "previous_level",
    )
    assert actual == [
        *[(1, 1, 3, None), (1, 2, None, 3), (1, 3, 3, 3), (1, 4, 5, 3), (1, 5, 2, 5)],
        *[(2, 1, 3, None), (2, 2, 5, 3), (3, 1, 3, None)],
    ]


def test_financials_history_uses_context_of_each_approval_regardless_of_identity(
    run, tables
):
    columns = (
        "entity_id",
        "approved_at",
        "generation",
        "statement_rank",
        "statement_key",
        "sales",
    )
    assert [
        (entity, *rest)
        for entity, _, *rest in run("rating_financials_history", tables, *columns)
    ] == [
        *[
            (1, "current", 1, "s11", 1),
            (1, "current", 1, "s12", Decimal("1234.567")),
            (1, "current", 1, "s11", 1),
        ],
        *[
            (2, "legacy", 1, "s21", 200),
            (3, "current", 2, "s31", 300.5),
            (4, "current", None, None, None),
        ],
        *[
            (5, "current", None, None, None),
            (6, "current", 1, "s61", 8),
            (7, "current", None, None, None),
        ],
        *[
            (8, "current", 1, "s81b", 82),
            (9, "current", 1, "s91", 91),
            (11, "current", 1, "s111", 10),
        ],
        (12, "legacy", 1, "s121", 11),
    ]


def test_snapshot_changes_detects_entities_regraded_or_removed_by_later_rating(
    run, tables
):
    copy_scenario(
        tables, "current", of=30, approval_id=11, approved_at=datetime(2024, 5, 1)
    )
    copy_scenario(
        tables, "current", of=20, approved_at=datetime(2024, 5, 1), context="###"
    )
    assert run("snapshot_changes", tables) == [
        (1, "added", None, "4", None, Decimal("-99.999")),
        (2, "removed", "B2", None, None, None),
        (3, "regraded", "1", "4", 0, 0),
        *(
            (entity, "added", None, "", None, assets)
            for entity, assets in [(4, None), (8, 163), (9, 91), (11, None)]
        ),
    ]


def test_statement_restatements_ignores_reloads_with_unchanged_amounts(run, tables):
    tables["statement_current"].append(
        {**tables["statement_current"][0], "loaded_at": datetime(2024, 1, 1)}
    )
    assert run(
        "statement_restatements",
        tables,
        "version_id",
        "previous_loaded_at",
        "sales_change",
    ) == [
        (2, datetime(2024, 2, 1), Decimal("1232.567")),
        (3, datetime(2024, 7, 1), Decimal("-1231.567")),
    ]


def test_rerating_is_triggered_by_restatement_or_newer_year_but_not_reverted_restatement(
    run, tables
):
    statement = next(
        row for row in tables["statement_current"] if row["statement_key"] == "s91"
    )
    for month, sales in ((8, Decimal(5)), (9, statement["sales"])):
        tables["statement_current"].append(
            {**statement, "loaded_at": datetime(2024, month, 1), "sales": sales}
        )
    assert run("rerating_triggers", tables) == [
        (
            1,
            "s12",
            "current",
            2023,
            True,
            Decimal("-1231.567"),
            Decimal("102.999"),
            None,
        ),
        (3, "s31", "current", 2021, False, None, None, 2022),
    ]


def test_annual_financials_uses_latest_restatement_and_returns_null_turnover_without_assets(
    run, tables
):
    columns = (
        "entity_id",
        "fiscal_year",
        "sales",
        "prior_sales",
        "sales_growth",
        "turnover",
    )
    assert run("annual_financials", tables, *columns)[:5] == [
        *[
            (1, 2022, 1, None, None, 1),
            (1, 2023, 3, 1, 2, 1),
            (2, 2022, 4, None, None, 1),
        ],
        *[
            (3, 2021, 300.5, None, None, None),
            (3, 2022, 6, 300.5, pytest.approx(-294.5 / 300.5), 1),
        ],
    ]


def test_orphan_counts_exclude_nulls_and_deduplicate_keys(run, tables):
    tables["statement_legacy"] += [{"statement_key": "s99", "entity_id": 99}] * 2
    assert run("orphan_references", tables) == [
        *[
            ("amount_header", 15, 0, 0, 0),
            ("header_amount", 18, 2, 1, 1),
            ("rating_grade", 5, 0, 1, 1),
        ],
        *[
            ("scenario_entity", 15, 0, 0, 0),
            ("scenario_rating", 15, 0, 10, 10),
            ("statement_entity", 18, 0, 2, 1),
        ],
    ]


def test_duplicate_key_conflicts_ignores_exact_duplicates_and_null_keys(run, tables):
    grades = [(10, "k2"), (10, "k3"), (20, "k2"), (None, "k1"), (None, "k2")]
    tables["entity_rating"] += [
        {"approval_id": approval_id, "grade_key": key} for approval_id, key in grades
    ]
    tables["statement_amount_legacy"].append({"statement_key": "s11", "version_id": 1})
    actual = run("duplicate_key_conflicts", tables)
    assert actual == [
        ("entity_rating", "10", 3, 2),
        ("statement_amount_legacy", "s11/1", 2, 2),
    ]


def test_cleared_latest_flag_causes_missing_or_outdated_backdated_rating(run):
    flags = ["t", "f", "f", "f", "f", "f", "t", None]
    scenarios = [
        {**row, "is_latest_approved": flag}
        for row, flag in zip(HISTORY["scenario_current"], flags)
    ]
    assert run("backdated_rating_gaps", {**HISTORY, "scenario_current": scenarios}) == [
        (1, "outdated", datetime(2022, 6, 1), "2", datetime(2021, 1, 1), "3"),
        (3, "vanished", datetime(2022, 5, 12), "3", None, None),
    ]


def test_pinned_version_drift_detects_newer_and_older_reported_versions(run, tables):
    assert run(
        "pinned_version_drift",
        tables,
        "statement_key",
        "reported_version",
        "pinned_version",
        "drift",
    ) == [
        *[("s12", 2, 1, "newer"), ("s21", 1, 2, "older")],
        *((key, 1, 1, "same") for key in ("s31", "s81a", "s81b", "s91")),
    ]


def test_load_lag_uses_first_load_of_each_approval(run):
    loads = [(1, "01-10"), (2, "01-13"), (2, "06-01"), (3, "02-19")]
    defaults = {"approval_status": "2", "approved_at": datetime(2021, 1, 10, 23)}
    rows = [
        {**defaults, "entity_id": n, "loaded_at": datetime.fromisoformat(f"2021-{day}")}
        for n, day in loads
    ]
    assert run("load_lag_profile", {"scenario_current": rows}) == [
        (date(2021, 1, 1), 3, 1, 3, 40, 40)
    ]


def test_grade_distribution_subtotals_count_distinct_entities(run, tables):
    totals = {row[:3]: row[3:] for row in run("grade_distribution", tables)}
    assert len(totals) == 6 + 4 + 5 + 1
    assert totals["all", None, None] == (8, 3, Decimal("1908.067"), Decimal("73.001"))
    assert totals["grade", "", None] == (5, 3, 173, 173)
    assert totals["year", None, 2023] == (2, 0, Decimal("1316.567"), Decimal("-17.999"))
    assert (
        totals["year", None, None]
        == totals["grade_year", "", None]
        == (3, 3, None, None)
    )


def test_non_positive_assets_are_ranked_within_grade_but_excluded_from_concentration(
    run, tables
):
    assert run(
        "largest_entities_by_grade", tables, "grade", "size_rank", "cdi", "assets"
    ) == [
        *[("", 1, "C9", 91), ("", 2, "C8", 82)],
        *[("1", 1, "C3", 0), ("4", 1, "C1v2", Decimal("-99.999"))],
    ]
    assert run("asset_concentration", tables) == [
        (8, 2, 82, 173, 1),
        (9, 1, 91, 91, pytest.approx(91 / 173)),
    ]


def test_migration_projection_compounds_annual_transition_probabilities(run):
    # One of the three annual transitions from level 5 goes to level 2. All other levels are absorbing states.
    year_two = {
        row[1:3]: row[3]
        for row in run("migration_projection", HISTORY)
        if row[0] == 2 and row[3]
    }
    assert year_two == pytest.approx(
        {(level, level): 1 for level in range(1, 11)} | {(5, 5): 4 / 9, (5, 2): 5 / 9}
    )


def test_review_due_on_run_day_is_overdue(run, tables):
    assert run("review_backlog", tables) == [
        *[("", "not_due", 7, date(2025, 1, 15)), ("", "up_to_90", 1, date(2024, 5, 1))],
        *[
            ("1", "not_due", 1, date(2024, 7, 2)),
            ("4", "not_due", 1, date(2025, 1, 15)),
        ],
        ("B2", "up_to_90", 1, date(2024, 7, 1)),
    ]


def test_statement_staleness_excludes_undated_statements_from_age(run, tables):
    actual = run("statement_staleness", tables)
    assert actual == [
        ("current", 1, 3, 1, 0, 32),
        ("current", 2, 1, 0, 1, 648),
        ("legacy", 1, 1, 0, 0, 283),
    ]


def test_audit_sample_is_reproducible_and_includes_single_entity_grades(run):
    tables = make_approval_tables(
        *((entity, "2021-01-01", "3" if entity else "4") for entity in range(22))
    )
    for row in tables["scenario_current"]:
        row["is_latest_approved"] = "t"
    first, second, *_ = sorted(
        range(1, 22),
        key=lambda entity: hashlib.sha256(b"20240630:%d" % entity).digest(),
    )
    actual = run(
        "audit_sample", tables, "grade", "draw_no", "entity_id", "grade_entities"
    )
    assert actual == [("3", 1, first, 21), ("3", 2, second, 21), ("4", 1, 0, 1)]


def test_statement_outliers_detects_unit_error(run):
    # The log2 ratios are 0, 1, 2, 3 and 12, so the median is 2 and the median absolute deviation (MAD) is 1.
    base = {
        "version_id": 1,
        "fiscal_year": 2020,
        "statement_date_key": 20201231,
        "loaded_at": datetime(2021, 1, 1),
    }
    rows = [
        {
            **base,
            "statement_key": f"s{n}",
            "entity_id": str(n),
            "sales": Decimal(2**n),
            "assets": Decimal(1),
        }
        for n in (0, 1, 2, 3, 12)
    ]
    ((*outlier, score),) = run("statement_outliers", {"statement_current": rows})
    assert outlier == [12, 2020, 4096, 1] and math.isclose(score, 6.745)


@pytest.mark.parametrize(
    "name",
    [
        "scenario_quarantine",
        "identity_history",
        "entity_master_upsert",
        "statement_store_merge",
    ],
)
def test_publishing_fails_when_warehouse_column_is_missing(
    spark, tables, tmp_path, name
):
    entity_path = f"{write_warehouse(tmp_path, tables)}/entity_legacy.parquet"
    pq.write_table(pq.read_table(entity_path).drop_columns("afm"), entity_path)
    with pytest.raises(WarehouseError, match="afm"):
        discover_queries()[name](spark, str(tmp_path))
