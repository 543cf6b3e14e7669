"""The rating report: each entity's latest rating with the point-in-time financials visible to that rating.

Three branches start from the selected ratings and run in parallel::

    ratings ─┬─ grade, identity and generation checks ── facts ──────┐
             └─ listed statements ─┬─ dates ──────────── candidates ─┼─ verdicts ─┐
                                   └─ visible versions ─ figures ────┴────────────┴─ lines

Ratings and figures are each used more than once, but always with the same columns and filters
upstream of their shuffle, so Spark reuses the exchange and computes them once without caching.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans import identity, scenarios, statements
from ratingsnap.plans.scenarios import FINANCIAL_ONLY, RATING_KEY, Models
from ratingsnap.settings import CUTOVER, FINANCIAL_MODEL
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import materialize_as_table

REPORT_COLUMNS = (
    "entity_id",
    "statement_key",
    "kind",
    "cdi",
    "afm",
    "grade",
    "approved_at",
    "review_date",
    "model_id",
    "fiscal_year",
    "sales",
    "assets",
)

_OUTCOME = f"""CASE
    WHEN legacy_codes IS NULL THEN 'no_identity'
    WHEN NOT model_id <=> {literal(FINANCIAL_MODEL)} THEN 'other_model'
    WHEN candidates IS NULL THEN 'no_candidates'
    WHEN obstacle IS NOT NULL OR chosen IS NULL THEN 'placeholder'
    ELSE 'with_financials' END"""


def build_report(
    warehouse: Warehouse,
    report_date: date,
    *,
    cutover: datetime = CUTOVER,
    models: Models = FINANCIAL_ONLY,
    batch: ReportBatch | None = None,
) -> DataFrame:
    """Build the typed report for one date, with :data:`REPORT_COLUMNS`.

    ``kind`` is ``with_financials`` (one row per key under which the statement is stored),
    ``placeholder`` (no listed statement was available) or ``other_model`` (rated without statements).
    If the date is in ``batch``, it shares one pass over the warehouse with the batch's other dates.
    """
    if batch is not None and report_date in batch.report_dates:
        return reported(batch.lines(warehouse, report_date, cutover, models))
    return reported(ReportPlan.for_date(warehouse, report_date, cutover, models).lines)


def build_reports(
    warehouse: Warehouse,
    report_dates: Sequence[date],
    *,
    cutover: datetime = CUTOVER,
    models: Models = FINANCIAL_ONLY,
) -> DataFrame:
    """Build the reports for several dates in a single pass over the warehouse, adding a ``report_date`` column."""
    ratings = scenarios.ratings_in_force(warehouse, report_dates, cutover, models)
    plan = ReportPlan(
        ratings, warehouse, cutover, pinned_only=_needs_statements(models)
    )
    return reported(plan.lines, "explode(report_dates) AS report_date")


def entity_outcomes(
    warehouse: Warehouse,
    report_date: date,
    *,
    cutover: datetime = CUTOVER,
    models: Models = None,
) -> DataFrame:
    """Return one row per selected entity, reported or not, with its ``outcome`` and number of ``report_rows``."""
    ratings = scenarios.latest_ratings(warehouse, report_date, cutover, models)
    lines = ReportPlan(ratings, warehouse, cutover, pinned_only=False).lines
    return aggregate(
        lines,
        ["entity_id", "approval_id", "model_id", "outcome"],
        "count(kind) AS report_rows",
    )


@dataclass(frozen=True)
class ReportPlan:
    """The steps that transform selected ratings into report lines, each exposed as a lazy DataFrame.

    ``cutover`` is the timestamp used to route the ratings. It restricts each generation's lookup to its
    side of the cutover; None searches both in full. ``pinned_only`` skips the identity lookup for ratings
    with a blank context, which is cheaper and equivalent when only ratings that list statements are reported.
    """

    ratings: DataFrame
    warehouse: Warehouse
    cutover: datetime | None
    pinned_only: bool = True

    @classmethod
    def for_date(
        cls,
        warehouse: Warehouse,
        report_date: date,
        cutover: datetime = CUTOVER,
        models: Models = FINANCIAL_ONLY,
    ) -> ReportPlan:
        """Build the plan for each entity's latest rating as of the report date."""
        ratings = scenarios.latest_ratings(warehouse, report_date, cutover, models)
        return cls(ratings, warehouse, cutover, pinned_only=_needs_statements(models))

    @cached_property
    def facts(self) -> DataFrame:
        """One row per rating, with all attributes that do not depend on statements.

        Financials are reported only if the rating's own generation contains both the scenario and the entity
        version. Those records supply ``own_review_date`` and ``own_codes``; ``obstacle`` indicates which is missing.
        """
        identified_ratings = identity.with_identity(
            self.ratings, self.warehouse, pinned_only=self.pinned_only
        )
        ratings_with_copies = scenarios.with_generation_copies(
            identified_ratings, self.warehouse, self.cutover
        )
        return scenarios.with_grade(
            ratings_with_copies, scenarios.final_grades(self.warehouse)
        ).selectExpr(
            "*",
            "IF(generation = 'legacy', legacy_codes, current_codes) AS own_codes",
            """CASE WHEN own_copies IS NULL THEN 'no_scenario_copy'
                    WHEN generation = 'current' AND current_codes IS NULL THEN 'no_entity_copy' END AS obstacle""",
        )

    @cached_property
    def listed(self) -> DataFrame:
        """One row per rating and statement listed in its context."""
        return statements.listed_statements(self.ratings)

    @cached_property
    def narrowed(self) -> Warehouse:
        """The warehouse pruned to the listed statements; a few false positives may remain."""
        return statements.prune_unlisted_statements(self.listed, self.warehouse)

    @cached_property
    def candidates(self) -> DataFrame:
        """The listed statements that exist, with their ranking dates."""
        return statements.candidates(self.listed, self.narrowed)

    @cached_property
    def figures(self) -> DataFrame:
        """The latest visible version of every listed statement, per statement key."""
        return statements.newest_versions(
            statements.visible_versions(self.listed, self.narrowed)
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per rating; see :func:`decide`."""
        return decide(self.facts, self.candidates, self.figures)

    @cached_property
    def lines(self) -> DataFrame:
        """One or more rows per rating; see :func:`report_lines`."""
        return report_lines(self.ratings, self.verdicts, self.figures)


class ReportBatch:
    """Report dates that read the same warehouse snapshot and can therefore share one pass over it.

    Only rating selection depends on the date. The first report requested computes the lines for every
    rating selected on any of the dates, and materializes them in ``spark.checkpoint.dir`` for reuse.
    """

    def __init__(self, report_dates: Iterable[date]):
        self.report_dates = sorted(set(report_dates))
        self._stored: dict[tuple, DataFrame] = {}

    def lines(
        self, warehouse: Warehouse, report_date: date, cutover: datetime, models: Models
    ) -> DataFrame:
        """Return the report lines for one date in the batch."""
        cache_key = cutover, None if models is None else frozenset(models)
        if cache_key not in self._stored:
            self._stored[cache_key] = self._store_lines(warehouse, cutover, models)
        return self._stored[cache_key].filter(
            f"array_contains(report_dates, {literal(report_date)})"
        )

    def _store_lines(
        self, warehouse: Warehouse, cutover: datetime, models: Models
    ) -> DataFrame:
        plans = {
            day: ReportPlan.for_date(warehouse, day, cutover, models)
            for day in self.report_dates
        }
        ratings_by_date = union_by_name(
            *(
                plan.ratings.selectExpr("*", f"{literal(day)} AS day")
                for day, plan in plans.items()
            )
        )
        base_plan = plans[self.report_dates[0]]
        ratings = materialize_as_table(
            aggregate(
                ratings_by_date,
                base_plan.ratings.columns,
                "collect_list(day) AS report_dates",
            )
        )
        return materialize_as_table(
            reported(replace(base_plan, ratings=ratings).lines, "report_dates")
        )


def decide(facts: DataFrame, candidates: DataFrame, financials: DataFrame) -> DataFrame:
    """Add each rating's number of ``candidates``, its ``outcome`` and the ``chosen`` statement.

    Implements the ranked fallback: the highest-ranked candidate with a visible version is selected.
    """
    combined = union_by_name(
        candidates.selectExpr(
            *RATING_KEY, "statement_id", f"{statements.PRECEDENCE} AS precedence"
        ),
        financials.selectExpr(*RATING_KEY, "statement_id", "loaded_at"),
    )
    statement_availability = aggregate(
        combined,
        [*RATING_KEY, "statement_id"],
        "max(precedence) AS precedence",
        "max(loaded_at) AS visible_load",
    )
    selections = aggregate(
        statement_availability.filter("precedence IS NOT NULL"),
        RATING_KEY,
        "count(*) AS candidates",
        "max(precedence) FILTER (WHERE visible_load IS NOT NULL) AS chosen",
    )
    return facts.join(selections, list(RATING_KEY), "left").selectExpr(
        "*", f"{_OUTCOME} AS outcome"
    )


def report_lines(
    ratings: DataFrame, outcomes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Join each rating to the financials of its selected statement, or emit one line without financials.

    Lines keep all columns of ``outcomes``. Their ``kind`` is null if the entity is excluded from the report.
    """
    has_financials = "outcome = 'with_financials'"
    line_attributes = outcomes.selectExpr(
        "*",
        "IF(outcome IN ('no_identity', 'no_candidates'), NULL, outcome) AS kind",
        f"IF({has_financials}, chosen.statement_id, NULL) AS statement_id",
        f"IF({has_financials}, own_codes, legacy_codes).cdi AS cdi",
        f"IF({has_financials}, own_codes, legacy_codes).afm AS afm",
        f"IF({has_financials}, own_review_date, CAST(next_review_at AS DATE)) AS review_date",
    )
    # Adding a row of null financials per rating allows an inner join, so Spark can split a hot entity's financials.
    padded_financials = union_by_name(
        financials.drop("loaded_at"), ratings.selectExpr(*RATING_KEY)
    )
    return skew_join(
        padded_financials,
        line_attributes,
        [*RATING_KEY, "statement_id"],
        nulls_match=True,
    )


def reported(lines: DataFrame, *leading_exprs: str) -> DataFrame:
    """Filter to reportable lines and select ``leading_exprs`` followed by the report columns."""
    return lines.filter("kind IS NOT NULL").selectExpr(*leading_exprs, *REPORT_COLUMNS)


def _needs_statements(models: Models) -> bool:
    """Return whether only ratings that list statements, and therefore pin an entity version, can be reported."""
    return models is not None and set(models) <= {FINANCIAL_MODEL}
