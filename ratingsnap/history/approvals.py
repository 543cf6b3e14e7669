"""Build the full approval history of each entity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ratingsnap.functions.grades import grade_level
from ratingsnap.operators.asof import asof_join
from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.ordered import (
    WindowApplier,
    following,
    apply_per_key,
    previous,
    total_after,
    total_before,
)
from ratingsnap.operators.reduce import aggregate, greatest_per_key
from ratingsnap.plans import scenarios, statements
from ratingsnap.plans.scenarios import RATING_KEY
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import materialize_as_table

APPROVAL_KEY = ("entity_id", "approved_at")

# Columns that link an approval to statements, in tie-breaking order.
STATEMENT_LINK_COLUMNS = ("loaded_at", "context")


def label_approvals(scenarios_df: DataFrame, grades_df: DataFrame) -> DataFrame:
    """Filter scenarios to valid approvals, regardless of the latest flag, and add ``grade_label``."""
    approved_df = scenarios.approved(scenarios_df).filter("entity_id IS NOT NULL")
    return skew_join(approved_df, grades_df, ["approval_id"], "left")


def deduplicate_approvals(
    labelled_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep one approval per entity and ``approved_at`` and add ``grade_level``. Ties break as in the report."""
    deduplicated_df = greatest_per_key(
        labelled_df, APPROVAL_KEY, ["approval_id", "grade_label", *extra_columns]
    )
    return deduplicated_df.selectExpr(
        "*", f"{grade_level('grade_label')} AS grade_level"
    )


def get_approvals(warehouse: Warehouse, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated approvals. Extra columns are shuffled only if requested, since ``context`` is large."""
    return deduplicate_approvals(_get_labelled_approvals(warehouse), extra_columns)


def get_approvals_with_grade_level(warehouse: Warehouse) -> DataFrame:
    """Return the approvals that have a numeric grade level."""
    return (
        get_approvals(warehouse)
        .filter("grade_level IS NOT NULL")
        .selectExpr(*APPROVAL_KEY, "grade_level")
    )


def sequence_approvals(warehouse: Warehouse) -> DataFrame:
    """Return approvals with a 1-based ``approval_no`` per entity and the last non-null ``previous_level``."""

    def number_approvals(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        window_columns = {
            "previous_level": previous("grade_level"),
            "earlier": total_before("1"),
        }
        windowed_df = apply_window(
            deduplicate_approvals(df, STATEMENT_LINK_COLUMNS),
            ["entity_id"],
            "approved_at",
            **window_columns,
        )
        return windowed_df.selectExpr(
            "* EXCEPT (earlier)", "CAST(earlier + 1 AS INT) AS approval_no"
        )

    return apply_per_key(
        _get_labelled_approvals(warehouse),
        _find_hot_entities(warehouse, "scenario_current"),
        number_approvals,
    )


def build_grade_spells(warehouse: Warehouse) -> DataFrame:
    """Collapse each entity's approvals into spells: contiguous validity periods with the same grade level."""

    def find_spell_starts(df: DataFrame, apply_window: WindowApplier) -> DataFrame:
        graded_df = deduplicate_approvals(df).filter("grade_level IS NOT NULL")
        window_columns = {
            "previous_level": previous("grade_level"),
            "later": total_after("1"),
        }
        starts_df = apply_window(
            graded_df, ["entity_id"], "approved_at", **window_columns
        ).filter("NOT grade_level <=> previous_level")
        return apply_window(
            starts_df,
            ["entity_id"],
            "approved_at",
            successor=following("struct(approved_at, later)"),
        )

    return apply_per_key(
        _get_labelled_approvals(warehouse),
        _find_hot_entities(warehouse, "scenario_current"),
        find_spell_starts,
    ).selectExpr(
        "entity_id",
        "approved_at AS valid_from",
        "successor.approved_at AS valid_to",
        "grade_level",
        "later - coalesce(successor.later, -1) AS approvals",
        """CASE WHEN previous_level IS NULL THEN 'first' WHEN grade_level > previous_level THEN 'downgrade'
                ELSE 'upgrade' END AS entered_by""",
    )


def with_financials(warehouse: Warehouse, cutover: datetime = CUTOVER) -> DataFrame:
    """Join each approval to the financials of its top-ranked candidate statement with a version visible at the time.

    An entity can have very many approvals and very many versions of one statement, so versions are
    looked up with an as-of join instead of the regular join used in the report.
    """
    approvals_df = materialize_as_table(
        scenarios.route_by_cutover(
            get_approvals(warehouse, STATEMENT_LINK_COLUMNS), cutover
        )
    )
    listed_df = statements.listed_statements(approvals_df)
    versions_df = statements.statement_versions(warehouse).selectExpr(
        "*",
        "loaded_at AS seen_at",
        "struct(version_id, statement_key, fiscal_year, sales, assets) AS figures",
    )
    hot_keys = _find_hot_entities(
        warehouse, "scenario_current", "statement_legacy", "statement_current"
    )
    asof_df = asof_join(
        listed_df,
        versions_df,
        [*statements.ENTITY_STATEMENT_KEY, "generation"],
        "seen_at",
        "figures",
        hot_keys,
    )
    candidates_df = statements.with_rank(
        statements.candidates(asof_df, warehouse)
    ).filter("figures IS NOT NULL")
    top_ranked_df = aggregate(
        candidates_df, RATING_KEY, "min(struct(statement_rank, figures)) AS best"
    )
    return approvals_df.join(top_ranked_df, list(RATING_KEY), "left").selectExpr(
        *APPROVAL_KEY,
        "grade_label",
        "grade_level",
        "generation",
        "best.statement_rank",
        *(
            f"best.figures.{field}"
            for field in ("statement_key", "fiscal_year", "sales", "assets")
        ),
    )


def _get_labelled_approvals(warehouse: Warehouse) -> DataFrame:
    return label_approvals(
        warehouse["scenario_current"], scenarios.final_grades(warehouse)
    )


def _find_hot_entities(warehouse: Warehouse, *tables: str) -> HotKeys:
    return HotKeys.of(["entity_id"], *(warehouse[table] for table in tables))
