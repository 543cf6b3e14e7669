"""Test report evidence archiving on the synthetic golden warehouse."""

from datetime import date, datetime

import pytest

from ratingsnap import Warehouse, build_report
from ratingsnap.cli import main
from ratingsnap.delivery import evidence
from ratingsnap.settings import REPORT_DATE
from ratingsnap.sources.schemas import TABLES
from tests.support.golden import build_golden_tables
from tests.support.tables import collect_sorted_rows, write_warehouse


def test_evidence_is_unaffected_by_source_changes_until_its_date_is_rerun(
    spark, golden_source, tmp_path
):
    archive = tmp_path / "archive"
    source = Warehouse.from_parquet(spark, golden_source)
    main(
        ["evidence", "2024-06-30", "--source", golden_source, "--output", str(archive)]
    )
    tables = build_golden_tables()
    for row in tables["scenario_current"]:
        row["is_latest_approved"] = "t" if row["entity_id"] == 2 else "f"
    tables["statement_legacy"] += [
        {**row, "loaded_at": datetime(2025, 1, 1)} for row in tables["statement_legacy"]
    ]
    updated_source = Warehouse.from_parquet(
        spark, write_warehouse(tmp_path / "changed", tables)
    )
    evidence.archive_evidence(spark, updated_source, date(2023, 12, 31), str(archive))

    snapshot = Warehouse.from_parquet(
        spark, str(archive / "report_date=20240630"), check=True
    )
    assert collect_sorted_rows(
        build_report(snapshot, REPORT_DATE)
    ) == collect_sorted_rows(build_report(source, REPORT_DATE))
    for table in TABLES:
        assert (
            spark.read.parquet(f"{archive}/report_date=20240630/{table}.parquet").dtypes
            == source.raw(table).dtypes
        )
    counts = {
        (table, key): count
        for table, key, count in evidence.build_inventory(snapshot).collect()
    }
    # Version 3 of s12 was loaded too late to be visible, but it still affects the ranking.
    assert (counts["statement_legacy", "s12"], counts["statement_current", "s12"]) == (
        3,
        2,
    )
    assert counts["entity_current", " 0001"] == 1
    assert not {
        ("scenario_current", "10"),
        ("entity_rating", "10"),
        ("statement_current", "s71"),
    } & set(counts)

    other_partition_mtimes = {
        path: path.stat().st_mtime_ns
        for path in archive.glob("report_date=20231231/*/*")
    }
    new_snapshot = evidence.archive_evidence(
        spark, updated_source, REPORT_DATE, str(archive)
    )
    assert (
        collect_sorted_rows(new_snapshot["statement_legacy"].select("statement_key"))
        == [("s21",)] * 4
    )
    assert other_partition_mtimes == {
        path: path.stat().st_mtime_ns
        for path in archive.glob("report_date=20231231/*/*")
    }


def test_evidence_is_not_published_on_report_mismatch(
    spark, golden_source, tmp_path, monkeypatch
):
    def drop_referenced_rows(*tables, original_fn=evidence._rows_referred_to):
        return {table: df.limit(0) for table, df in original_fn(*tables).items()}

    monkeypatch.setattr(evidence, "_rows_referred_to", drop_referenced_rows)
    warehouse = Warehouse.from_parquet(spark, golden_source)
    with pytest.raises(evidence.EvidenceMismatchError):
        evidence.archive_evidence(spark, warehouse, REPORT_DATE, f"{tmp_path}/archive")
    assert not list(tmp_path.glob("archive/*"))
