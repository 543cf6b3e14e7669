"""Reconcile a legacy export with the report during a parallel run and classify each differing line.

Legacy files format amounts with :func:`ratingsnap.functions.formats.format_amount_legacy` and use different quoting
rules, so some lines differ only in formatting. Other differences come from later loads or different tie-breaking.
"""

from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame

from ratingsnap.delivery.render import render_report
from ratingsnap.functions.formats import (
    format_amount_legacy,
    format_amount_plain,
    format_amount_two_decimals,
)
from ratingsnap.functions.literals import literal_list
from ratingsnap.operators.ordered import along_order, total_before
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans.report import build_reports
from ratingsnap.quality.old_history import typed_lines
from ratingsnap.settings import CUTOVER
from ratingsnap.sources.report_files import FIELDS, csv_record
from ratingsnap.sources.warehouse import Warehouse
from ratingsnap.workspace import materialize_as_table

# Reasons that indicate a formatting-only difference.
FORMAT_REASONS = ("quoting", "amount_rule")

_AMOUNTS = {"salesrevenues": "sales", "totalassets": "assets"}
# Legacy lines are ordered by line ID; an entity's report lines are ordered by statement key.
_FILE_ORDER = ["record.line_id", "record.statement_key"]


def format_amounts(statements: DataFrame) -> DataFrame:
    """Return each distinct amount in the source database, legacy export and report formats."""
    amounts = (
        statements.selectExpr("explode(array(sales, assets)) AS amount")
        .filter("amount IS NOT NULL")
        .distinct()
    )
    return (
        amounts.selectExpr("amount", f"{format_amount_plain('amount')} AS source_text")
        .selectExpr(
            "*",
            f"{format_amount_legacy('source_text')} AS compat_text",
            f"{format_amount_two_decimals('amount')} AS exact_text",
        )
        .selectExpr("*", "NOT compat_text <=> exact_text AS differs")
    )


def reconcile(
    old_lines: DataFrame, warehouse: Warehouse, cutover: datetime = CUTOVER
) -> DataFrame:
    """Compare the lines of each ``report_date`` with that date's report, rendered as of their latest ``run_day``."""
    run_days = dict(aggregate(old_lines, ["report_date"], "max(run_day)").collect())
    reports = build_reports(
        warehouse, list(run_days) or [cutover.date()], cutover=cutover
    )
    return find_differences(
        old_lines, reports if run_days else reports.limit(0), run_days
    )


def find_differences(
    old_lines: DataFrame, reports: DataFrame, run_days: dict[date, date]
) -> DataFrame:
    """Return one row per differing ``old_line``, ``new_line`` or pair, with its keys and ``reasons``.

    Identical lines within a date are matched one-to-one, earliest first, and dropped. An unmatched old line stays
    unpaired if it is invalid or a duplicate (``repeated``). The rest are paired in file order within their entity,
    or marked ``only_old`` or ``only_new``. Each pair lists the field groups that differ, or ``quoting`` if none do.
    """
    unmatched = materialize_as_table(
        _unmatched_lines(
            union_by_name(_old_records(old_lines), _new_records(reports, run_days))
        )
    )
    unpaired = unmatched.filter("alone IS NOT NULL").selectExpr(
        "report_date", "entity_id", "record AS old", "alone"
    )
    return union_by_name(
        _pair_records(unmatched.filter("alone IS NULL")), unpaired
    ).selectExpr(
        "report_date",
        "old.line_id",
        "entity_id",
        "new.statement_key",
        "old.line AS old_line",
        "new.line AS new_line",
        f"""CASE WHEN new IS NULL THEN coalesce(alone, 'only_old') WHEN old IS NULL THEN 'only_new'
                 ELSE coalesce(nullif({_differing_groups()}, ''), 'quoting') END AS reasons""",
    )


def with_review_flag(differences: DataFrame) -> DataFrame:
    """Add ``needs_review`` to the output of :func:`find_differences`. It is true unless only formatting differs."""
    return differences.selectExpr(
        "*", f"reasons NOT IN ({literal_list(FORMAT_REASONS)}) AS needs_review"
    )


def _old_records(lines: DataFrame) -> DataFrame:
    entity_expr = "IF(fault IS NULL, entity_id, NULL) AS entity_id"
    return typed_lines(lines).selectExpr(
        "true AS is_old",
        "report_date",
        entity_expr,
        "line_id",
        "line",
        "fields",
        "fault",
    )


def _new_records(reports: DataFrame, run_days: dict[date, date]) -> DataFrame:
    run_day = (
        f"map({literal_list(chain.from_iterable(run_days.items()))})[report_date]"
        if run_days
        else "NULL"
    )
    as_of_run_day = reports.selectExpr(
        "* EXCEPT (review_date)",
        f"IF(review_date > {run_day}, review_date, NULL) AS review_date",
    )
    legacy_amounts = (
        f"{format_amount_legacy(format_amount_plain(amount))} AS {field}"
        for field, amount in _AMOUNTS.items()
    )
    return render_report(
        as_of_run_day, date.min, "report_date", *_AMOUNTS.values()
    ).selectExpr(
        "false AS is_old",
        "report_date",
        "entity_id",
        "statement_key",
        f"{csv_record()} AS line",
        f"struct({', '.join(FIELDS)}) AS fields",
        f"struct({', '.join(legacy_amounts)}) AS by_old_rule",
    )


def _unmatched_lines(lines: DataFrame) -> DataFrame:
    """Return a ``record`` per line occurrence found on only one side. ``alone`` holds any reason not to pair it."""
    hashed = lines.selectExpr(
        "report_date",
        "coalesce(unhex(sha2(line, 256)), X'') AS digest",
        "is_old",
        "entity_id",
        "fault",
        "struct(line_id, statement_key, line, fields, by_old_rule) AS record",
    )
    numbered = along_order(
        hashed, ["report_date", "digest", "is_old"], _FILE_ORDER, copy=total_before("1")
    )
    agg_exprs = (
        "count(*) AS sides",
        "max(struct(is_old, entity_id, fault, record)) AS only",
    )
    unmatched = aggregate(
        numbered, ["report_date", "digest", "copy"], *agg_exprs
    ).filter("sides = 1")
    unpaired_reason = """CASE WHEN fault IS NOT NULL THEN fault WHEN is_old AND copy > 0 THEN 'repeated'
                    WHEN entity_id IS NULL THEN 'only_old' END AS alone"""
    return unmatched.select("report_date", "copy", "only.*").selectExpr(
        "* EXCEPT (copy, fault)", unpaired_reason
    )


def _pair_records(lines: DataFrame) -> DataFrame:
    """Pair the n-th ``old`` record with the n-th ``new`` record for each report date and entity."""
    numbered = along_order(
        lines,
        ["report_date", "entity_id", "is_old"],
        _FILE_ORDER,
        place=total_before("1"),
    )
    agg_exprs = (
        "max(IF(is_old, record, NULL)) AS old",
        "max(IF(is_old, NULL, record)) AS new",
    )
    return aggregate(numbered, ["report_date", "entity_id", "place"], *agg_exprs)


def _differing_groups() -> str:
    def any_field_differs(*fields: str) -> str:
        return " OR ".join(
            f"old.fields.{field} != new.fields.{field}" for field in fields
        )

    def any_amount_differs(format_only: bool) -> str:
        predicates = (
            f"{any_field_differs(field)} AND (old.fields.{field} <=> new.by_old_rule.{field})"
            for field in _AMOUNTS
        )
        return " OR ".join(f"{predicate} = {format_only}" for predicate in predicates)

    conditions = {
        "identity": any_field_differs("cdi", "afm", "entityid"),
        "rating": any_field_differs("grade", "ratingmodelname"),
        "approval_time": any_field_differs("approveddate"),
        "review_date": any_field_differs("nextreviewdate"),
        "figures": f"{any_field_differs('fiscalyear')} OR {any_amount_differs(format_only=False)}",
        "amount_rule": any_amount_differs(format_only=True),
    }
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in conditions.items()
    )
    return f"concat_ws(',', {reason_exprs})"
