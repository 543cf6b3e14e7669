"""A synthetic golden warehouse and its expected CSV. Each of the twelve entities covers one path in the report logic.

 1  latest approval as of the report date; pinned entity version; a row loaded at the rating's timestamp is visible
 2  exactly at the cutover uses legacy; a version without amounts is skipped; a review due on the run day is blank
 3  one second after the cutover uses current; falls back to an older statement; grade 10 is rendered as 1
 4  the last second of the report date is included; no visible statement; a code that needs quoting
 5  a blank context references no statements
 6  the pinned entity version does not exist
 7  a statement that exists only in the current table is not a candidate
 8  a later, soft-deleted scenario is ignored; two statement keys produce two rows; unknown grade key
 9  a statement with a null date ranks first
10  a different model, with the entity version resolved by load time
11  missing from the current entity table
12  missing from the legacy scenario table
"""

import csv
from datetime import datetime
from decimal import Decimal

SCENARIOS = """\
approval_id,entity_id,context,approved_at,next_review_at,model_id,is_deleted
10,1,1:1#1;1#0#11:1;,2024-01-10,2025-01-15,FA_FIN,false
11,1,1:1#1;2#0#11:1;12:1;,2024-03-05 10:20:30.120,2025-01-15,FA_FIN,false
12,1,1:1#1;1#0#11:1;,2024-07-01,2025-01-15,FA_FIN,false
20,2,2:1#2;1#0#21:2;,2023-10-10,2024-07-01,FA_FIN,false
30,3,3:1#3;1#0#31:1;32:1;,2023-10-10 00:00:01,2024-07-02,FA_FIN,false
40,4,4:1#4;1#0#41:1;,2024-06-30 23:59:59,2025-01-15,FA_FIN,false
50,5,###,2024-02-01,2025-01-15,FA_FIN,false
60,6,6:1#6;9#0#61:1;,2024-02-01,2025-01-15,FA_FIN,false
70,7,7:1#7;1#0#71:1;,2024-02-01,2025-01-15,FA_FIN,false
80,8,8:1#8;1#0#81:1;,2024-02-01,2025-01-15,FA_FIN,false
81,8,8:1#8;1#0#81:1;,2024-04-01,2025-01-15,FA_FIN,true
90,9,9:1#9;1#0#91:1;92:1;,2024-02-01,2025-01-15,FA_FIN,false
100,10,NULL,2024-02-01,2025-01-15,OTHER,false
110,11,11:1#11;1#0#111:1;,2024-02-01,2025-01-15,FA_FIN,false
120,12,12:1#12;1#0#121:1;,2023-05-01,2024-05-01,FA_FIN,false
"""

GRADES = """\
approval_id,grade_key
10,k2
11,k1
20,k2
30,k3
80,k9
"""

SCALE = """\
grade_key,grade_label
k1,4+
k2,B2
k3,10
"""

EXTRA_ENTITY_VERSIONS = """\
entity_id,version_id,loaded_at,cdi,afm
1,2,2022-01-01,C1v2,T1
4,1,2020-01-01,C;4,NULL
10,2,2024-07-01,C10v2,T10
10,3,2024-07-02,C10v3,T10
"""

# The first column lists the tables that contain the row: L = legacy header, A = legacy amounts, C = current.
STATEMENTS = """\
held,statement_key,version_id,entity_id,financial_id,statement_id,statement_date_key,fiscal_year,loaded_at,sales,assets
LAC,s11,1,1,1,11,20221231,2022,2023-03-01,1.000,1.000
LAC,s12,1,1,1,12,20231231,2023,2024-02-01,2.000,2.000
LAC,s12,2,1,1,12,20231231,2023,2024-07-01,1234.567,-99.999
LAC,s12,3,1,1,12,20231231,2023,2024-07-02,3.000,3.000
LA,s21,1,2,2,21,20221231,2022,2023-03-01,200.000,NULL
LC,s21,2,2,2,21,20221231,2022,2023-04-01,4.000,4.000
LA,s31,1,3,3,31,20211231,2021,2022-03-01,5.000,5.000
C,s31,1,3,3,31,20211231,2021,2022-03-01,300.500,0.000
LAC,s32,1,3,3,32,20221231,2022,2024-08-01,6.000,6.000
LAC,s41,1,4,4,41,20231231,2023,2024-08-01,7.000,7.000
LAC,s61,1,6,6,61,20231231,2023,2024-01-01,8.000,8.000
C,s71,1,7,7,71,20231231,2023,2024-01-01,9.000,9.000
LAC,s81a,1,8,8,81,20231231,2023,2024-01-01,81.000,81.000
LAC,s81b,1,8,8,81,20231231,2023,2024-01-01,82.000,82.000
LAC,s91,1,9,9,91,NULL,2019,2024-01-01,91.000,91.000
LAC,s92,1,9,9,92,20231231,2023,2024-01-01,92.000,92.000
LAC,s111,1,11,11,111,20231231,2023,2024-01-01,10.000,10.000
LAC,s121,1,12,12,121,20221231,2022,2023-03-01,11.000,11.000
"""

EXPECTED_LINES = """\
cdi;afm;grade;approveddate;nextreviewdate;ratingmodelname;fiscalyear;salesrevenues;totalassets;entityid
C1v2;T1;4;2024-03-05 10:20:30.12;15-01-2025;FA_FIN;2023;1234.56;-99.99;1
C2;T2;B2;2023-10-10 00:00:00;;FA_FIN;2022;200.00;;2
C3;T3;1;2023-10-10 00:00:01;02-07-2024;FA_FIN;2021;300.50;0.00;3
C8;T8;;2024-02-01 00:00:00;15-01-2025;FA_FIN;2023;81.00;81.00;8
C8;T8;;2024-02-01 00:00:00;15-01-2025;FA_FIN;2023;82.00;82.00;8
C9;T9;;2024-02-01 00:00:00;15-01-2025;FA_FIN;2019;91.00;91.00;9
"C;4";;;2024-06-30 23:59:59.000000;15-01-2025;FA_FIN;;;;4
C11;T11;;2024-02-01 00:00:00.000000;15-01-2025;FA_FIN;;;;11
C12;T12;;2023-05-01 00:00:00.000000;;FA_FIN;;;;12
""".splitlines()

OTHER_MODEL_LINE = "C10v2;T10;;01-02-2024;15-01-2025;OTHER;;;;10"


def build_golden_tables() -> dict[str, list[dict]]:
    """Return the rows of all nine tables, keyed by table name."""
    scenarios = [
        {**row, "loaded_at": datetime(2024, 7, 1), "approval_status": "2"}
        for row in _rows(SCENARIOS)
    ]
    entities = _rows(EXTRA_ENTITY_VERSIONS) + [
        {
            "entity_id": n,
            "version_id": 1,
            "loaded_at": datetime(2020, 1, 1),
            "cdi": f"C{n}",
            "afm": f"T{n}",
        }
        for n in range(1, 13)
        if n != 4
    ]
    statements = _rows(STATEMENTS)
    return {
        "scenario_current": [
            {**row, "is_latest_approved": "t", "is_primary": " YES"}
            for row in scenarios
        ],
        "scenario_legacy": [
            {**row, "is_latest_approved": True, "is_primary": True}
            for row in scenarios
            if row["entity_id"] != 12
        ],
        "entity_rating": _rows(GRADES),
        "rating_scale": _rows(SCALE),
        "entity_legacy": entities,
        "entity_current": [
            _with_string_entity_id(row) for row in entities if row["entity_id"] != 11
        ],
        "statement_legacy": [row for row in statements if "L" in row["held"]],
        "statement_amount_legacy": [row for row in statements if "A" in row["held"]],
        "statement_current": [
            _with_string_entity_id(row) for row in statements if "C" in row["held"]
        ],
    }


def _with_string_entity_id(row: dict) -> dict:
    return {**row, "entity_id": f" {row['entity_id']:04d}"}


def _rows(csv_text: str) -> list[dict]:
    return [
        {name: _value(name, cell) for name, cell in row.items()}
        for row in csv.DictReader(csv_text.splitlines())
    ]


def _value(column: str, cell: str):
    if cell in ("NULL", "true", "false"):
        return {"true": True, "false": False}.get(cell)
    if column.endswith("_at"):
        return datetime.fromisoformat(cell)
    if column in ("sales", "assets"):
        return Decimal(cell)
    return int(cell) if cell.isdecimal() and column != "grade_label" else cell
