"""Read and write the report archive, which has one directory of CSV files per report date.

Files are UTF-8 without a byte order mark. Each file starts with the header and uses CRLF record
terminators. Reading the files in name order yields the records in report order.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.operators.ordered import apply_blockwise_windows, total_before
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.sources.dated_archive import DatedArchive, dated_folder
from ratingsnap.sources.files import Folder

# Report columns in output order, followed by the field delimiter and record terminator.
FIELDS = (
    "cdi",
    "afm",
    "grade",
    "approveddate",
    "nextreviewdate",
    "ratingmodelname",
    "fiscalyear",
    "salesrevenues",
    "totalassets",
    "entityid",
)
SEPARATOR = ";"
RECORD_END = "\r\n"

HEADER = SEPARATOR.join(FIELDS)

_MAX_CONCURRENT_RENAMES = 32


def csv_record(fields: Sequence[str] = FIELDS) -> str:
    """Return a SQL expression for a CSV record, quoting only values that contain a delimiter, quote or line break."""
    field_exprs = (
        rf"""IF({field} RLIKE r'[{SEPARATOR}"\r\n]', concat('"', replace({field}, '"', '""'), '"'), {field})"""
        for field in fields
    )
    return f"concat_ws('{SEPARATOR}', {', '.join(field_exprs)})"


def write_report(
    report_df: DataFrame, order_by: Sequence[str], archive_dir: str, report_date: date
) -> None:
    """Write the :data:`FIELDS` columns as the report for ``report_date``, replacing any existing one."""
    spark = report_df.sparkSession
    with DatedArchive(spark, archive_dir).new_edition(report_date) as staging_dir:
        writer = _file_lines(report_df, order_by).write.option("maxRecordsPerFile", 0)
        writer.text(staging_dir, compression="none", lineSep=RECORD_END)
        _rename_part_files(Folder(spark, staging_dir), report_date)


def read_archive(
    spark: SparkSession, archive_dir: str, report_date: date | None = None
) -> DataFrame:
    """Read the data rows for one date or all dates, returning ``report_date`` and the :data:`FIELDS` as strings."""
    schema = ", ".join(f"{column} STRING" for column in (*FIELDS, "report_date"))
    # Splitting on LF preserves line breaks inside values, but leaves a trailing CR on the last field.
    reader = spark.read.schema(schema).options(
        basePath=archive_dir,
        sep=SEPARATOR,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
    )
    df = reader.csv(
        archive_dir if report_date is None else dated_folder(archive_dir, report_date)
    )
    return df.selectExpr(
        "CAST(regexp_replace(report_date, '(....)(..)(..)', '$1-$2-$3') AS DATE) AS report_date",
        *(f"coalesce({field}, '') AS {field}" for field in FIELDS[:-1]),
        rf"trim(TRAILING '\r' FROM {FIELDS[-1]}) AS {FIELDS[-1]}",
    )


def read_records(spark: SparkSession, archive_dir: str, report_date: date) -> DataFrame:
    """Read one date's records verbatim as ``line_no`` and ``line``. The header is line 0."""
    fragments_df = spark.read.text(
        dated_folder(archive_dir, report_date), lineSep=RECORD_END
    ).selectExpr(
        "_metadata.file_name AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    # A CRLF terminates a record only after an even number of quotes.
    # Each window partition is one file, so its size is limited to the output of one write task.
    running_window = "OVER (PARTITION BY file ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    numbered_df = fragments_df.selectExpr(
        "*",
        f"""sum(regexp_count(value, '"')) {running_window.format("CURRENT ROW")} % 2 = 0 AS ends_record""",
    ).selectExpr(
        "*",
        f"count_if(ends_record) {running_window.format('1 PRECEDING')} AS record_no",
    )
    line_expr = r"array_join(sort_array(collect_list(struct(place, value))).value, '\r\n') AS line"
    records_df = apply_blockwise_windows(
        aggregate(numbered_df, ["file", "record_no"], line_expr),
        keys=[],
        block="file",
        order_by=["record_no"],
        records_before=total_before("1"),
        rows_before=total_before("IF(record_no > 0, 1, 0)"),
    )
    return records_df.filter("record_no > 0 OR records_before = 0").selectExpr(
        "IF(record_no > 0, rows_before + 1, 0) AS line_no", "line"
    )


def _rename_part_files(folder: Folder, report_date: date) -> None:
    parts = sorted(
        (name for name in folder.names() if name.startswith("part-")),
        key=lambda name: (len(name), name),
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename,
                parts,
                (
                    f"{report_date:%Y%m%d}-{index:07d}.csv"
                    for index in range(len(parts))
                ),
            )
        )


def _file_lines(report_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the records into range partitions, one per output file, and prepend the header to each partition.

    Records are built in SQL because Spark's CSV writer also rewrites line breaks inside values when
    the line separator is CRLF.
    """
    records_df = report_df.selectExpr(*order_by, f"{csv_record()} AS record")
    # This sentinel row sorts first and emits only the header, so an empty report still has one.
    sentinel_df = report_df.sparkSession.sql("SELECT CAST(NULL AS STRING) AS record")
    # The lower 33 bits of this ID are the zero-based row index within the partition.
    is_first_row = f"(monotonically_increasing_id() & {2**33 - 1}) = 0"
    line_expr = rf"concat_ws('\r\n', IF({is_first_row}, '{HEADER}', NULL), record)"
    return (
        union_by_name(records_df, sentinel_df).orderBy(*order_by).selectExpr(line_expr)
    )
