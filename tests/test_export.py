"""Test the export job's byte-exact output and failure handling."""

import csv
import io
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratingsnap.delivery.export import STATUS_FILE, export_report, parse_date
from ratingsnap.delivery.queries import dated_snapshot
from ratingsnap.sources import report_files
from ratingsnap.sources.dated_archive import SNAPSHOTS_SUFFIX, DatedArchive
from ratingsnap.sources.report_files import FIELDS, HEADER
from ratingsnap.sources.warehouse import WarehouseError
from tests.support.golden import EXPECTED_LINES, build_golden_tables
from tests.support.tables import (
    frame,
    count_input_rows,
    collect_sorted_rows,
    write_table,
    write_warehouse,
)

DAY = date(2024, 6, 30)

# Synthetic codes that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    "",
    " a ",
    "#x",
    "a;b",
    'a"b',
    '"',
    '";"',
    "a\rb",
    "a\nb",
    "a\r\nb",
    "\r\n\r\n",
    "a\\",
    '\\"',
    "Κé😀",
    HEADER,
]


def read_exported_files(archive: Path, report_date: str = "20240630") -> list[bytes]:
    return [
        path.read_bytes()
        for path in sorted(archive.glob(f"report_date={report_date}/*.csv"))
    ]


def read_statuses(archive: Path) -> list[str]:
    return (archive / STATUS_FILE).read_text().splitlines()


def test_rerun_overwrites_only_its_partition_and_empty_report_has_header(
    spark, golden_source, tmp_path
):
    export_report(spark, "2016/12/31", golden_source, str(tmp_path))
    other_partition_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("report_date=20161231/*")
    }
    export_report(spark, "20240630", golden_source, str(tmp_path))
    first_export = read_exported_files(tmp_path)
    assert b"15-01-2025" not in first_export[0]

    export_report(spark, DAY, golden_source, str(tmp_path), run_day=date(2024, 7, 1))
    assert read_exported_files(tmp_path) == [
        "".join(f"{line}\r\n" for line in EXPECTED_LINES).encode()
    ]
    assert read_exported_files(tmp_path, "20161231") == [f"{HEADER}\r\n".encode()]
    assert other_partition_mtimes == {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("report_date=20161231/*")
    }
    assert read_statuses(tmp_path) == ["0|SUCCESS"] * 3
    assert (
        report_files.read_archive(spark, str(tmp_path)).count()
        == len(EXPECTED_LINES) - 1
    )
    assert sorted(path.name for path in tmp_path.rglob("*.csv")) == [
        "20161231-0000000.csv",
        "20240630-0000000.csv",
    ]
    superseded_files = Path(f"{tmp_path}{SNAPSHOTS_SUFFIX}").glob(
        "superseded-20240630-*/*.csv"
    )
    assert [path.read_bytes() for path in superseded_files] == first_export


def test_multiple_runs_scan_statements_once_and_each_publish_a_report(
    spread_spark, tmp_path
):
    tables = build_golden_tables()
    archive = tmp_path / "archive"
    num_unreferenced = 20_000
    statements = tables["statement_current"]
    statements += [
        {**statements[0], "statement_id": 1000 + i} for i in range(num_unreferenced)
    ]
    source = write_warehouse(tmp_path / "warehouse", tables)

    assert (
        count_input_rows(
            spread_spark, lambda: dated_snapshot(spread_spark, source, str(archive))
        )
        < 2 * num_unreferenced
    )
    assert read_statuses(archive) == ["0|SUCCESS"] * 4
    assert collect_sorted_rows(
        report_files.read_records(spread_spark, str(archive), DAY)
    ) == list(enumerate(EXPECTED_LINES))
    assert read_exported_files(archive, "20161231") == [f"{HEADER}\r\n".encode()]
    assert (
        len(list(Path(f"{archive}{SNAPSHOTS_SUFFIX}").glob("superseded-20231231-*")))
        == 1
    )


@pytest.mark.parametrize("killed", [False, True])
def test_failed_partition_swap_preserves_previous_report(
    spark, tmp_path, monkeypatch, killed
):
    def write_single_row_report(value: str) -> None:
        rendered_df = frame(
            spark,
            ", ".join(f"{field} STRING" for field in FIELDS),
            [[value] * len(FIELDS)],
        )
        report_files.write_report(
            rendered_df, ["entityid"], str(tmp_path / "archive"), DAY
        )

    def fail_on_draft_rename(
        folder, name, new_name, into=None, original_rename=report_files.Folder.rename
    ):
        if name.startswith("draft-"):
            raise OSError("made-up failure")
        original_rename(folder, name, new_name, into)

    write_single_row_report("oldest")
    write_single_row_report("first")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(report_files.Folder, "rename", fail_on_draft_rename)
        if killed:
            patch.setattr(DatedArchive, "recover", lambda archive: None)
        write_single_row_report("second")
    if killed:
        # The next export recovers the partition, even if it targets a different date and then fails.
        assert read_exported_files(tmp_path / "archive") == []
        with pytest.raises(WarehouseError):
            export_report(
                spark, "2016-12-31", str(tmp_path / "absent"), str(tmp_path / "archive")
            )
    assert collect_sorted_rows(
        report_files.read_archive(spark, str(tmp_path / "archive")).select("cdi")
    ) == [("first",)]


def test_edge_case_values_round_trip_in_order_across_multiple_files(
    spread_spark, tmp_path
):
    codes = [*EDGE_CASE_STRINGS, "x" * 100_000] * 3
    rows = [(code, codes[-i], code, *[""] * 6, str(i)) for i, code in enumerate(codes)]
    rendered_df = frame(
        spread_spark, ", ".join(f"{field} STRING" for field in FIELDS), reversed(rows)
    )
    report_files.write_report(
        rendered_df.selectExpr("*", "int(entityid) AS place"),
        ["place"],
        str(tmp_path),
        DAY,
    )

    def to_reference_csv(records) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerows(records)
        return buffer.getvalue()

    header = f"{HEADER}\r\n".encode()
    files = read_exported_files(tmp_path)
    assert len(files) > 1 and all(content.startswith(header) for content in files)
    assert (
        b"".join(content.removeprefix(header) for content in files)
        == to_reference_csv(rows).encode()
    )
    assert collect_sorted_rows(
        report_files.read_archive(spread_spark, str(tmp_path))
    ) == sorted((DAY, *row) for row in rows)

    spread_spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    lines = [to_reference_csv([row]).removesuffix("\r\n") for row in [FIELDS, *rows]]
    assert collect_sorted_rows(
        report_files.read_records(spread_spark, str(tmp_path), DAY)
    ) == list(enumerate(lines))


def test_failed_export_records_status_raises_and_preserves_previous_report(
    spark, golden_source, tmp_path
):
    archive = tmp_path / "archive"
    export_report(spark, DAY, golden_source, str(archive))
    first_export = read_exported_files(archive)
    (archive / STATUS_FILE).write_text("seen by the scheduler\n")

    with pytest.raises(ValueError, match="30/06/2024"):
        export_report(spark, "30/06/2024", golden_source, str(archive))

    for table, rows in build_golden_tables().items():
        if table != "entity_rating":
            write_table(tmp_path / "incomplete" / f"{table}.parquet", table, rows)
    with pytest.raises(WarehouseError, match="entity_rating is missing"):
        export_report(spark, DAY, str(tmp_path / "incomplete"), str(archive))

    invalid_source = write_warehouse(tmp_path / "spoiled", build_golden_tables())
    statements = pq.read_table(f"{invalid_source}/statement_current.parquet")
    pq.write_table(
        statements.drop_columns("assets"), f"{invalid_source}/statement_current.parquet"
    )
    with pytest.raises(
        WarehouseError, match="statement_current lacks the columns assets"
    ):
        export_report(spark, DAY, invalid_source, str(archive))

    wrong_type_table = statements.drop_columns("assets").append_column(
        "assets", statements["loaded_at"].is_null()
    )
    pq.write_table(wrong_type_table, f"{invalid_source}/statement_current.parquet")
    with pytest.raises(Exception, match="assets"):
        export_report(spark, DAY, invalid_source, str(archive))

    assert read_exported_files(archive) == first_export
    assert read_statuses(archive) == ["seen by the scheduler", *["1|FAILURE"] * 4]


@pytest.mark.parametrize(
    "text", ["", "2024-02-30", "2024-06/30", "240630", "2024-6-30", "2024-06-30; DROP"]
)
def test_parse_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)
