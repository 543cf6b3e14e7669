"""Generate a random, adversarial test warehouse full of ties, nulls, duplicates and malformed values.

Values are drawn from low-cardinality domains so that every tie-break and boundary is exercised many times.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from ratingsnap.settings import CUTOVER

MICROSECOND = timedelta(microseconds=1)
ENTITY_IDS = [*range(-1, 70), 2**63 - 1, -(2**63)]
GRADE_LABELS = [
    "1",
    "2+",
    "2",
    "3-",
    "4",
    "5+",
    "6",
    "07",
    "8-",
    "9",
    "10",
    "11",
    "B2",
    " 5",
    "",
    None,
    "٣b",
    "²x",
    "W;held",
]
CODES = [
    "A",
    "a",
    " A ",
    "b;c",
    'q"q',
    "x\ny",
    "x\r\ny",
    "#1",
    "back\\",
    "é",
    "É",
    "",
    " ",
    "T0000000000",
    "😀",
    "�",
]
AMOUNTS = "0 -0.001 0.004 7 50 12.5 -12 1234 1234.567 -99.999 389557688897169.152 389557688897169.153".split()
BOUNDARY_TIMESTAMPS = [
    datetime(2016, 12, 31, 23, 59, 59, 999999) + MICROSECOND,
    datetime(2018, 3, 25, 3, 30),
    datetime(2019, 3, 10, 2, 30, 0, 120000),
    datetime(2020, 7, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    CUTOVER,
    CUTOVER + MICROSECOND,
    datetime(2023, 12, 31, 12),
    datetime(2024, 3, 31, 3, 30),
    datetime(2024, 4, 1),
    datetime(2024, 7, 1) - MICROSECOND,
    datetime(2024, 7, 1),
    datetime(2024, 11, 5),
]
DELAYS = [
    timedelta(hours=hours) + offset
    for hours in (0, 72, 144, 168)
    for offset in (timedelta(0), MICROSECOND)
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables and the old exports, keyed by table name."""
    gen = _AdversarialDataGenerator(seed)
    scenarios = [row for entity_id in ENTITY_IDS for row in gen.scenarios(entity_id)]
    entities = [row for entity_id in ENTITY_IDS for row in gen.entities(entity_id)]
    statements = [row for entity_id in ENTITY_IDS for row in gen.statements(entity_id)]
    grades = [
        {
            "approval_id": row["approval_id"],
            "grade_key": f"G{gen.randrange(len(GRADE_LABELS) + 1)}",
        }
        for row in scenarios
    ]
    return {
        "scenario_current": gen.spoil(map(gen.with_text_flags, scenarios)),
        "scenario_legacy": gen.spoil(scenarios),
        "entity_rating": gen.spoil(grades[::2]),
        "rating_scale": [
            {"grade_key": f"G{n}", "grade_label": label}
            for n, label in enumerate(GRADE_LABELS)
        ],
        "entity_legacy": gen.spoil(entities),
        "entity_current": gen.spoil(map(gen.with_text_id, entities)),
        "statement_legacy": gen.spoil(statements),
        "statement_amount_legacy": gen.spoil(statements[::2]),
        "statement_current": gen.spoil(map(gen.with_text_id, statements)),
        "old_export": [gen.old_line(line_id) for line_id in range(1500)],
    }


class _AdversarialDataGenerator(random.Random):
    def moment(self) -> datetime:
        if self.random() < 0.5:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return datetime(
            self.randint(2017, 2023), self.choice([1, 6, 8, 12]), self.choice([1, 30])
        )

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.88 else self.choice(alternatives)

    def context(self, entity_id: int) -> str | None:
        ids = [
            self.mostly(str(n), f" 0{n} ", f"+{n}", "1", "9")
            for n in self.sample(range(5), self.randint(1, 4))
        ]
        statement_refs = "".join(
            f"{n}:{self.mostly(self.randint(1, 3), '', 'v', '1:2', ' 2 ')};"
            for n in ids
        )
        suffix = self.mostly(
            "", "junk", ":4", ":4;:5;", "x:1", ":1;2:1", "2147483648:1", "2\n:1"
        )
        prefix = f"{self.mostly(entity_id % 40, 'F1', ' 01', 0)}:1#{entity_id};{self.mostly(self.randint(1, 2), 0, 9, 'v')}"
        return self.mostly(
            f"{prefix}#0#{statement_refs}{suffix}",
            None,
            "",
            "###",
            "###",
            "n/a",
            prefix,
            "1#2:1",
        )

    def scenarios(self, entity_id: int):
        for _ in range(self.randint(1, 9)):
            approved_at = self.moment()
            row = {
                "approval_id": self.randrange(3000),
                "entity_id": entity_id,
                "context": self.context(entity_id),
                "approved_at": approved_at,
            }
            for _ in range(self.randint(1, 3)):
                yield {
                    **row,
                    **self.mostly(
                        {},
                        {"context": self.context(entity_id)},
                        {"approval_id": self.randrange(3000)},
                    ),
                    "loaded_at": self.mostly(
                        approved_at + self.choice(DELAYS), self.moment()
                    ),
                    "next_review_at": self.moment()
                    + timedelta(days=self.choice([0, 1, 365])),
                    "model_id": self.mostly(
                        "FA_FIN", "fa_fin", "EXPERT", "SLOTTING", None
                    ),
                    "approval_status": self.mostly("2", "2", "1", " 2"),
                    "is_deleted": self.mostly(False, False, True),
                    "is_latest_approved": self.random() < 0.6,
                    "is_primary": self.mostly(True, True, False),
                }

    def code(self) -> str:
        return self.choice(CODES) if self.random() < 0.1 else f"C{self.randrange(2500)}"

    def entities(self, entity_id: int):
        codes = {"cdi": self.code(), "afm": self.code()}
        for version_id in (self.choice([0, 1]), 1, 2, self.choice([2, 3])):
            codes = self.choice(
                [codes, {**codes, "cdi": self.code()}, {**codes, "afm": self.code()}]
            )
            yield {
                "entity_id": entity_id,
                "version_id": version_id,
                "loaded_at": self.moment(),
                **codes,
            }

    def amount(self) -> Decimal | None:
        typical = Decimal(self.randrange(10**5, 10**7)).scaleb(-3)
        return self.choice(
            [
                typical,
                typical,
                typical,
                self.mostly(Decimal(self.choice(AMOUNTS)), None),
            ]
        )

    def statements(self, entity_id: int):
        for stmt_id in self.sample(range(5), 4):
            row = {
                "entity_id": self.mostly(entity_id, entity_id, self.choice(ENTITY_IDS)),
                "financial_id": self.mostly(entity_id % 40, entity_id % 40, 0),
                "statement_id": stmt_id,
                "statement_date_key": self.mostly(
                    20201231 + 10000 * self.randrange(3), None, None, 0, 20230230
                ),
                "sales": self.amount(),
                "assets": self.amount(),
            }
            base_time = self.moment()
            for _ in range(self.randint(1, 5)):
                row = {
                    **row,
                    **self.choice(
                        [{}, {"sales": self.amount()}, {"assets": self.amount()}]
                    ),
                }
                yield {
                    **row,
                    "statement_key": self.mostly(
                        f"S{entity_id}-{stmt_id}",
                        f"s{entity_id}-{stmt_id}",
                        f"k{stmt_id}",
                    ),
                    "version_id": self.randint(1, 3),
                    "fiscal_year": self.mostly(
                        2018 + stmt_id, 2019, -(2**31), 2**31 - 1
                    ),
                    "loaded_at": self.choice([base_time, base_time, self.moment()])
                    + self.choice(DELAYS),
                }

    def old_line(self, line_id: int) -> dict:
        bad_timestamps = [
            "2019-02-29 00:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01 10:00",
            "0000-01-01 00:00:00",
            "",
        ]
        fields = [
            *(
                self.mostly("C", *CODES, '"a;b"', '"a"', '""', '"', '"a', '"a"b"')
                for _ in range(3)
            ),
            self.mostly(str(self.moment()), *bad_timestamps),
            self.mostly("29-02-2020", "29-02-2019", "1-2-2020", ""),
            "FA_FIN",
            self.mostly("2018", "-0", "2147483648", " 1", ""),
            *(
                self.mostly(
                    self.choice(AMOUNTS), "1,5", "1e3", "1.2345", "5.", "9" * 19, ""
                )
                for _ in range(2)
            ),
            self.mostly(
                str(self.choice(ENTITY_IDS)), "7.0", "7\n", "7;", '"7"', "9" * 19, ""
            ),
        ]
        day = self.choice(BOUNDARY_TIMESTAMPS[:3]).date()
        return {
            "line_id": line_id,
            "report_date": day,
            "run_day": day,
            "line": self.mostly(";".join(fields), "", None),
        }

    def with_text_flags(self, row: dict) -> dict:
        literals = {
            True: ["true", "T", " yes ", "On", "1", "y"],
            False: ["false", "F", " no", "OFF", "0", "", "t\t"],
        }
        return {
            **row,
            **{
                flag: self.choice(literals[row[flag]])
                for flag in ("is_latest_approved", "is_primary")
            },
        }

    def with_text_id(self, row: dict) -> dict:
        entity_id = row["entity_id"]
        edge_cases = [
            f" {entity_id:+05d} ",
            f"{entity_id:025d}",
            f"{entity_id}.0",
            f"{entity_id}\n",
            "n/a",
            "9" * 19,
        ]
        return {**row, "entity_id": self.mostly(str(entity_id), *edge_cases)}

    def spoil(self, rows) -> list[dict]:
        """Randomly drop, duplicate and shuffle rows, and replace single values with null or another row's value."""
        rows, corrupted_rows = list(rows), []
        for row in rows:
            for _ in range(self.mostly(1, 0, 2, 3)):
                column = self.choice([name for name in row if name != "statement_key"])
                corrupted_rows.append(
                    {
                        **row,
                        **self.mostly(
                            {}, {column: None}, {column: self.choice(rows)[column]}
                        ),
                    }
                )
        self.shuffle(corrupted_rows)
        return corrupted_rows
