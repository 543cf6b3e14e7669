"""Load legacy export lines into a typed history table and quarantine those that fail to parse.

Legacy files have the same columns as the report, but only quote values that contain a delimiter and use no escaping.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.functions.literals import literal
from ratingsnap.operators.ordered import apply_blockwise_windows, total_before
from ratingsnap.operators.reduce import union_by_name
from ratingsnap.sources.report_files import FIELDS, HEADER, RECORD_END
from ratingsnap.sources.stored_table import StoredTable

# A quoted field ends at the next quote that is followed by a delimiter.
_OLD_FIELD = r"""r'(?s)\G(?:".*?"|(?!")[^;]*);'"""
_INTEGER = "-?[0-9]+"
_AMOUNT = _INTEGER + "([.][0-9]{1,3})?"
_YEAR = "(?!0000)[0-9]{4}"
_TIMESTAMP = _YEAR + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"

# Maps each export field to (column name, SQL type, regex that the text must match).
_COLUMNS = {
    "cdi": ("cdi", "STRING", None),
    "afm": ("afm", "STRING", None),
    "grade": ("grade", "STRING", None),
    "approveddate": ("approved_at", "TIMESTAMP_NTZ", _TIMESTAMP),
    "nextreviewdate": ("review_date", "DATE", "[0-9]{2}-[0-9]{2}-" + _YEAR),
    "ratingmodelname": ("model_id", "STRING", None),
    "fiscalyear": ("fiscal_year", "INT", _INTEGER),
    "salesrevenues": ("sales", "DECIMAL(21,3)", _AMOUNT),
    "totalassets": ("assets", "DECIMAL(21,3)", _AMOUNT),
    "entityid": ("entity_id", "BIGINT", _INTEGER),
}


def read_old_export(
    spark: SparkSession, path: str, report_date: date, run_day: date
) -> DataFrame:
    """Read a legacy export's lines, numbered in file order and tagged with ``report_date`` and ``run_day``."""
    lines = spark.read.text(path, lineSep=RECORD_END).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start) AS piece",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    return apply_blockwise_windows(
        lines, [], "piece", ["place"], line_id=total_before("1")
    ).selectExpr(
        "line_id",
        f"{literal(report_date)} AS report_date",
        f"{literal(run_day)} AS run_day",
        "line",
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each non-header ``line`` into the report's fields. All are null unless it has ten well-formed fields."""
    data_lines = lines.filter(f"NOT line <=> '{HEADER}'")
    tokenized = data_lines.selectExpr(
        "*", f"regexp_extract_all(line || ';', {_OLD_FIELD}, 0) AS parts"
    )
    is_well_formed = (
        f"size(parts) = {len(FIELDS)} AND array_join(parts, '') = line || ';'"
    )
    unquoted = """IF(startswith(part, '"'), substr(part, 2, length(part) - 3), left(part, length(part) - 1))"""
    parsed = tokenized.selectExpr(
        *lines.columns,
        f"IF({is_well_formed}, transform(parts, part -> {unquoted}), NULL) AS parts",
    )
    return parsed.selectExpr(
        *lines.columns, *(f"parts[{i}] AS {field}" for i, field in enumerate(FIELDS))
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into its ``line_id``, ``report_date``, raw ``fields``, typed values and ``fault``.

    ``fault`` is ``bad_shape`` unless the line has ten well-formed fields, and ``bad_value`` if a field does not match
    its pattern or cannot be cast to its type. Values are not trimmed or repaired, and empty fields become null.
    """
    value_exprs = {
        field: _value(field, sql_type, pattern)
        for field, (_, sql_type, pattern) in _COLUMNS.items()
    }
    has_invalid_value = " OR ".join(
        f"{field} != '' AND {expr} IS NULL" for field, expr in value_exprs.items()
    )
    return split_lines(lines).selectExpr(
        "line_id",
        "report_date",
        "line",
        f"struct({', '.join(FIELDS)}) AS fields",
        *(
            f"{value_exprs[field]} AS {column}"
            for field, (column, _, _) in _COLUMNS.items()
        ),
        f"CASE WHEN entityid IS NULL THEN 'bad_shape' WHEN {has_invalid_value} THEN 'bad_value' END AS fault",
    )


def import_lines(
    lines: DataFrame, history: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Replace both tables' partitions for the report dates in ``lines``, and return the union of the full tables."""
    parsed = typed_lines(lines)
    report_dates = lines.select("report_date").distinct()
    valid_rows = parsed.filter("fault IS NULL").drop("line", "fields", "fault")
    invalid_rows = parsed.filter("fault IS NOT NULL").select(
        "line_id", "report_date", "line", "fault"
    )
    for table, rows in ((history, valid_rows), (quarantine, invalid_rows)):
        table.upsert(
            rows, ["report_date"], cleared=report_dates, partition_by=["report_date"]
        )
    return union_by_name(history.read(), quarantine.read().drop("line"))


def _value(field: str, sql_type: str, pattern: str | None) -> str:
    if pattern is None:
        return f"nullif({field}, '')"
    cast_input = (
        f"array_join(reverse(split({field}, '-')), '-')"
        if sql_type == "DATE"
        else field
    )
    return rf"IF({field} RLIKE r'\A{pattern}\z', try_cast({cast_input} AS {sql_type}), NULL)"
