"""Tests for legacy export parsing and reconciliation. All export lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from ratingsnap import StoredTable, Warehouse
from ratingsnap.quality import old_export, old_history
from ratingsnap.settings import REPORT_DATE, RUN_DAY
from ratingsnap.sources.report_files import HEADER
from tests.support.golden import EXPECTED_LINES
from tests.support.tables import frame, collect_sorted_rows

REPORT_ROW = {
    "report_date DATE": REPORT_DATE,
    "statement_key STRING": "s",
    "kind STRING": "with_financials",
    "cdi STRING": "C",
    "afm STRING": "T",
    "grade STRING": "4",
    "approved_at TIMESTAMP_NTZ": datetime(2024, 2, 1),
    "review_date DATE": date(2024, 7, 1),
    "model_id STRING": "FA_FIN",
    "fiscal_year INT": 2023,
    "sales DECIMAL(21,3)": Decimal("1.5"),
    "assets DECIMAL(21,3)": None,
}
OLD_LINE = dict(
    zip(HEADER.split(";"), "C;T;4;2024-02-01 00:00:00;;FA_FIN;2023;1.50;".split(";"))
)
NO_FIGURES = {
    "approveddate": "2024-02-01 00:00:00.000000",
    "fiscalyear": "",
    "salesrevenues": "",
}

# Entity ID -> (overrides for OLD_LINE, overrides for REPORT_ROW, expected findings).
CASES = {
    1: ([{}], [{}], []),
    2: ([{"cdi": '"a;b"', "afm": '"c;d"'}], [{"cdi": "a;b", "afm": "c;d"}], []),
    3: (
        [{"cdi": 'a"b', "afm": '"c;"d"'}],
        [{"cdi": 'a"b', "afm": 'c;"d'}],
        [("quoting", False)],
    ),
    4: ([{"afm": "a\nb"}], [{"afm": "a\nb"}], [("quoting", False)]),
    5: ([{"cdi": "a\r\nb"}], [{"cdi": "a\r\nb"}], [("identity", True)]),
    6: (
        [{"salesrevenues": "123"}],
        [{"sales": Decimal(1234)}],
        [("amount_rule", False)],
    ),
    7: (
        [{"totalassets": "-0.00"}],
        [{"assets": Decimal("-0.001")}],
        [("amount_rule", False)],
    ),
    8: ([{"nextreviewdate": "01-07-2024"}], [{}], [("review_date", True)]),
    9: ([{"nextreviewdate": "02-07-2024"}], [{}], [("review_date", True)]),
    10: ([{"grade": "5", "cdi": "D"}], [{}], [("identity,rating", True)]),
    11: ([{"approveddate": "2023-02-01 00:00:00"}], [{}], [("approval_time", True)]),
    12: ([{"salesrevenues": "1.51"}], [{}], [("figures", True)]),
    13: ([NO_FIGURES], [{}], [("approval_time,figures", True)]),
    14: ([{}, {}, {}], [{}], [("repeated", True)] * 2),
    15: ([], [{}], [("only_new", True)]),
    16: (
        [{"salesrevenues": "5.00"}, {"salesrevenues": "100"}],
        [{"sales": Decimal(1000), "statement_key": "t"}, {"sales": Decimal(50)}],
        [("amount_rule", False)] * 2,
    ),
    17: ([{}], [{"review_date": date(2025, 3, 17)}], [("review_date", True)]),
    18: (
        [{"nextreviewdate": "01-06-2024"}],
        [{"review_date": date(2024, 6, 1)}],
        [("review_date", True)],
    ),
    19: ([{"ratingmodelname": '"FA_FIN"'}], [{}], [("quoting", False)]),
    20: (
        [{"fiscalyear": "2022"}, {}, {"fiscalyear": "2022"}],
        [{}],
        [("only_old", True), ("repeated", True)],
    ),
    21: (
        [{"salesrevenues": "123"}],
        [{"sales": Decimal(1234), "assets": Decimal(0)}],
        [("figures,amount_rule", True)],
    ),
}


def test_classifies_differences_by_reason(spread_spark, tmp_path):
    lines = [
        ";".join([*{**OLD_LINE, **overrides}.values(), str(entity_id)])
        for entity_id in CASES
        for overrides in CASES[entity_id][0]
    ]
    (tmp_path / "old.csv").write_bytes(
        "".join(f"{line}\r\n" for line in [HEADER, *lines]).encode()
    )
    rows = [
        (
            entity_id,
            *(
                overrides.get(column.split()[0], value)
                for column, value in REPORT_ROW.items()
            ),
        )
        for entity_id in CASES
        for overrides in CASES[entity_id][1]
    ]
    report_df = frame(spread_spark, ", ".join(["entity_id BIGINT", *REPORT_ROW]), rows)

    old_lines_df = old_history.read_old_export(
        spread_spark, str(tmp_path), REPORT_DATE, RUN_DAY
    )
    diff_df = old_export.with_review_flag(
        old_export.find_differences(old_lines_df, report_df, {REPORT_DATE: RUN_DAY})
    )
    malformed_row, *diff_rows = collect_sorted_rows(
        diff_df.select("entity_id", "line_id", "old_line", "reasons", "needs_review")
    )
    assert malformed_row == (None, 5, "a", "bad_shape", True)
    expected = [
        (entity_id, *finding) for entity_id in CASES for finding in CASES[entity_id][2]
    ]
    assert [
        (entity_id, reasons, needs_review)
        for entity_id, _, _, reasons, needs_review in diff_rows
    ] == expected


def test_reconcile_renders_each_report_date_as_of_its_latest_run_day(
    spark, golden_source
):
    # The review of entity 3 is due on 2 July, but these lines leave the review date blank.
    line = EXPECTED_LINES[3].replace("02-07-2024", "")
    may_report_date = date(2024, 5, 31)
    due_date = date(2024, 7, 2)
    rows = [
        (1, may_report_date, RUN_DAY, line),
        (2, REPORT_DATE, RUN_DAY, line),
        (3, REPORT_DATE, due_date, HEADER),
    ]
    old_lines_df = frame(
        spark, "line_id BIGINT, report_date DATE, run_day DATE, line STRING", rows
    )
    diff_df = old_export.reconcile(
        old_lines_df, Warehouse.from_parquet(spark, golden_source)
    ).filter("entity_id = 3")
    assert collect_sorted_rows(diff_df) == [
        (may_report_date, 1, 3, "s31", line, EXPECTED_LINES[3], "review_date")
    ]


def test_import_parses_valid_lines_quarantines_invalid_and_overwrites_only_imported_dates(
    spark, tmp_path
):
    history, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("history", "quarantine")
    )
    may_report_date = date(2024, 5, 31)
    valid_line = '"a;"b";"T";;2024-03-31 03:30:00.5;29-02-2024;FA_FIN;-7;001.5;;12'
    lines = [
        HEADER,
        valid_line,
        valid_line.replace("29-02", "30-02"),
        f"{valid_line}.0",
        f"{valid_line};",
        valid_line.replace('"T"', '"T'),
        None,
    ]

    def import_rows(rows) -> list[tuple]:
        input_df = frame(spark, "line_id BIGINT, report_date DATE, line STRING", rows)
        return collect_sorted_rows(
            old_history.import_lines(input_df, history, quarantine)
        )

    stored_rows = import_rows(
        [
            *((line_id, may_report_date, line) for line_id, line in enumerate(lines)),
            (9, REPORT_DATE, valid_line),
        ]
    )
    dst_gap_timestamp = datetime(2024, 3, 31, 3, 30, 0, 500000)
    expected_values = (
        'a;"b',
        "T",
        None,
        dst_gap_timestamp,
        date(2024, 2, 29),
        "FA_FIN",
        -7,
        1.5,
        None,
        12,
    )
    expected_errors = enumerate(
        ["bad_value", "bad_value", "bad_shape", "bad_shape", "bad_shape"], 2
    )
    assert stored_rows[:-1] == [
        (1, may_report_date, *expected_values, None),
        *(
            (line_id, may_report_date, *[None] * 10, error)
            for line_id, error in expected_errors
        ),
    ]
    assert (
        collect_sorted_rows(quarantine.read().select("line_id", "line"))
        == list(enumerate(lines))[2:]
    )
    assert import_rows([(20, may_report_date, valid_line)]) == [
        stored_rows[-1],
        (20, may_report_date, *expected_values, None),
    ]
