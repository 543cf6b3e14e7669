"""Report row provenance: trace the statement fallback and find tie-breaks that affect the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingsnap.functions.grades import grade_bucket
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans import scenarios, statements
from ratingsnap.plans.report import REPORT_COLUMNS, ReportPlan, decide, report_lines
from ratingsnap.plans.scenarios import RATING_KEY
from ratingsnap.plans.statements import ENTITY_STATEMENT_KEY, STATEMENT_VERSION_KEY
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import materialize, materialize_as_table

_HEADER_TABLES = {"legacy": "statement_legacy", "current": "statement_current"}

_RESULT = """CASE
    WHEN statement_rank IS NULL THEN 'unknown_statement'
    WHEN filed_rows = 0 THEN 'not_filed'
    WHEN (first_loaded_at <= loaded_at) IS NOT TRUE THEN 'not_loaded_in_time'
    WHEN visible_load IS NULL THEN 'no_amounts'
    WHEN outcome != 'with_financials' THEN 'rating_blocked'
    WHEN statement_id = chosen.statement_id THEN 'reported'
    ELSE 'outranked' END"""


def fallback_trace(plan: ReportPlan) -> DataFrame:
    """Return one row per rating and listed statement. Its ``result`` is the first of these that applies:

    * ``unknown_statement``: the statement is missing from the legacy headers, so it is not a candidate
    * ``not_filed``: the rating's generation has no row for this statement and entity
    * ``not_loaded_in_time``: no such row was loaded at or before the rating's load time
    * ``no_amounts``: no visible legacy header has an amount row
    * ``rating_blocked``: it is available, but the rating has no identity or no matching scenario in its generation
    * ``reported`` or ``outranked``
    """
    matched_headers = (
        skew_join(
            plan.warehouse[table],
            plan.listed.filter(f"generation = '{generation}'"),
            ENTITY_STATEMENT_KEY,
        )
        for generation, table in _HEADER_TABLES.items()
    )
    attempt_key = [*RATING_KEY, "statement_id"]
    attempt_details = union_by_name(
        plan.listed.selectExpr(*attempt_key),
        statements.with_rank(plan.candidates).selectExpr(
            *attempt_key, "statement_rank"
        ),
        plan.figures.selectExpr(*attempt_key, "loaded_at AS visible_load"),
        *(
            headers.selectExpr(*attempt_key, "true AS is_filed", "loaded_at")
            for headers in matched_headers
        ),
    )
    attempts = aggregate(
        attempt_details,
        attempt_key,
        "max(statement_rank) AS statement_rank",
        "count(is_filed) AS filed_rows",
        "min(loaded_at) AS first_loaded_at",
        "max(visible_load) AS visible_load",
    )
    return skew_join(attempts, plan.verdicts, RATING_KEY, nulls_match=True).selectExpr(
        "entity_id",
        "generation",
        "statement_id",
        "statement_rank",
        "first_loaded_at",
        f"{_RESULT} AS result",
    )


def decisive_ties(plan: ReportPlan) -> DataFrame:
    """Return one row per reported entity and ``tie`` type where a tie-break chooses between conflicting rows.

    * ``scenario``: eligible scenarios with the same approval time that produce different report rows, or
      duplicates of a scenario in its generation with different review dates
    * ``grade``: different reported grades for the same approval
    * ``identity``: different codes for the same entity version in their source table
    * ``statement``: available statements with the same date
    * ``version``: different financials for the same statement key and load time
    """
    warehouse = plan.warehouse
    reported = materialize(
        plan.verdicts.filter("outcome IN ('with_financials', 'placeholder')")
    )
    with_financials = reported.filter("outcome = 'with_financials'")
    entity_codes = union_by_name(
        warehouse["entity_legacy"].selectExpr("'legacy' AS supplier", "*"),
        warehouse["entity_current"].selectExpr("'current' AS supplier", "*"),
    )
    identity_keys = reported.selectExpr(
        "entity_id",
        "entity_version AS version_id",
        "IF(outcome = 'placeholder', 'legacy', generation) AS supplier",
    )
    ties = {
        "scenario": _scenario_ties(reported, plan),
        "grade": _filter_tied_rows(
            reported,
            scenarios.labelled_grades(warehouse),
            ["approval_id"],
            grade_bucket("grade_label"),
        ),
        "identity": _filter_tied_rows(
            identity_keys,
            entity_codes,
            ["supplier", "entity_id", "version_id"],
            "struct(cdi, afm)",
        ),
    }
    return union_by_name(
        *(
            df.selectExpr("entity_id", f"'{tie_type}' AS tie")
            for tie_type, df in ties.items()
        ),
        _financial_ties(with_financials, warehouse),
    )


def _filter_tied_rows(
    selected: DataFrame, candidates: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return the selected rows whose key has more than one distinct ``value_expr`` value in ``candidates``."""
    conflicts = aggregate(
        candidates, keys, f"min({value_expr}) != max({value_expr}) AS is_contested"
    ).filter("is_contested")
    return skew_join(selected, conflicts, keys, "semi")


def _scenario_ties(reported: DataFrame, plan: ReportPlan) -> DataFrame:
    """Build and compare the report rows of every scenario that ties with a selected scenario."""
    warehouse = plan.warehouse
    tie_key = ["entity_id", "approved_at"]
    scenario_struct = f"struct({', '.join(scenarios.SCENARIO_ORDER)})"
    eligible = scenarios.eligible(warehouse["scenario_current"]).select(
        "entity_id", *scenarios.SCENARIO_ORDER
    )
    tied_ratings = _filter_tied_rows(
        reported, eligible, tie_key, scenario_struct
    ).select(*RATING_KEY)
    tied_scenarios = materialize_as_table(
        skew_join(eligible, tied_ratings, tie_key).distinct()
    )
    # From here on approved_at is only a key, so replacing it with the struct makes each scenario a separate rating.
    facts = ReportPlan(tied_scenarios, warehouse, plan.cutover).facts
    rekeyed = materialize_as_table(
        facts.selectExpr("* EXCEPT (approved_at)", f"{scenario_struct} AS approved_at")
    )
    tie_plan = ReportPlan(rekeyed, warehouse, plan.cutover)
    lines = report_lines(
        rekeyed,
        decide(rekeyed, tie_plan.candidates, tie_plan.figures),
        tie_plan.figures,
    )

    hash_columns = ", ".join(
        column for column in REPORT_COLUMNS if column != "approved_at"
    )
    digest_expr = f"sum(IF(kind IS NULL, 0, CAST(xxhash64(to_json(struct({hash_columns}))) AS DECIMAL(28)))) AS digest"
    digests = materialize_as_table(
        aggregate(lines, [*RATING_KEY, "outcome"], digest_expr)
    )
    outcomes = union_by_name(
        reported, digests.select("entity_id", "generation", "outcome", "approved_at.*")
    )
    all_eligible = scenarios.eligible(scenarios.both_generations(warehouse))
    review_date_expr = "struct(date(next_review_at))"
    ties = (
        _filter_tied_rows(reported, digests, ["entity_id"], "digest"),
        _filter_tied_rows(
            outcomes.filter("outcome = 'with_financials'"),
            all_eligible,
            [*RATING_KEY, "context"],
            review_date_expr,
        ),
    )
    return union_by_name(*(df.select("entity_id") for df in ties)).distinct()


def _financial_ties(reported: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Find ``statement`` and ``version`` ties among the visible rows of all candidates with the selected date."""
    listed = statements.listed_statements(
        reported, [*RATING_KEY, "loaded_at AS seen_at", "chosen"]
    )
    candidates = statements.candidates(listed, warehouse).filter(
        "statement_date_key <=> chosen.statement_date_key"
    )
    # A version's minimum and maximum amounts are enough to detect conflicting values.
    min_max_expr = (
        "inline(array(min(struct(sales, assets)), max(struct(sales, assets))))"
    )
    amount_bounds = aggregate(
        warehouse["statement_amount_legacy"], STATEMENT_VERSION_KEY, min_max_expr
    )
    legacy, current = (
        statements.visible_rows(
            candidates.drop("statement_date_key"), warehouse[table], generation
        )
        for generation, table in _HEADER_TABLES.items()
    )
    visible = union_by_name(
        skew_join(legacy, amount_bounds, STATEMENT_VERSION_KEY), current
    )

    group_keys = ["entity_id", "is_chosen", "statement_key"]
    financials = "struct(fiscal_year, sales, assets)"
    flagged = visible.selectExpr("*", "statement_id = chosen.statement_id AS is_chosen")
    loads = aggregate(
        flagged,
        [*group_keys, "loaded_at"],
        f"min({financials}) != max({financials}) AS is_contested",
    )
    latest_loads = aggregate(
        loads, group_keys, "max_by(is_contested, loaded_at) AS is_contested"
    )
    tie_types = "array(IF(any(NOT is_chosen), 'statement', NULL), IF(any(is_chosen AND is_contested), 'version', NULL))"
    return aggregate(
        latest_loads, ["entity_id"], f"explode(array_compact({tie_types})) AS tie"
    )
