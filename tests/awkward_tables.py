"""Generate a small synthetic dataset that covers the edge cases the schemas allow.

Tables are skewed with a third of their rows on one key, rows are heavily duplicated, timestamps tie
and fall on rule boundaries, and every nullable column contains some nulls.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources.datasets import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "data1",
    "vel'oq",
    'say "hi", ok',
    "two\nlines",
    "é",
    "é",
]
EDGE_CASE_STRINGS += ["\U0001f695", "￮", "back\\slash", "NULL", "x" * 3_000]
INVALID_TIMESTAMPS = [
    "",
    " ",
    "n/a",
    "2021-02-30 10:00:00",
    "2021-07-01 24:00:00",
    "01.07.2021",
    "10:00:00",
]
INVALID_TIMESTAMPS += [
    "0000-00-00 00:00:00",
    "2021-07-01 10:00:00 sharp",
    "2021-07-01x",
    "2021-07-01\n",
]
EXTREME_TIMESTAMPS = ["1969-12-31 23:59:59.5", "1970-01-01", "2099-12-31 23:59:59"]
COUNTRIES = ["IN"] * 6 + [
    "ID",
    "HK",
    "PK",
    "PH",
    "MY",
    "DE2",
    "SG",
    "FR",
    "in",
    "IN ",
    "",
    None,
]
CSV_LINES = [
    "id,id_passenger,date_created,date_close",
    "",
    "   ",
    "\t",
    "1,2,3,4",
    ",,,",
    '"",""," ",""""',
    '"a,b","c""d", e ,f\\',
    "1,2,3",
    "1,2,3,4,5",
    "1;2;3;4",
    '1,2,"3,4',
    '1,2"x,3,4',
    '"1" ,2,3,4',
    '1,2,3,"' + 'long ""text"" ' * 2_000 + '"',
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=300)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    staged_rows = rng.with_copies([rng.staged_row() for _ in range(1_500)])
    target_rows = [
        (id_, day, text, country, amount)
        for id_, country, day, _, amount, text in staged_rows
    ]
    target_rows = rng.sample(target_rows, 1_200) + [
        rng.target_row() for _ in range(300)
    ]
    return {
        "bookings": rng.with_copies(rng.bookings()),
        "passengers": rng.with_copies([rng.registration() for _ in range(150)], heap=5),
        "booking_lines": [
            ("day/a.csv", line_number, line)
            for line_number, line in enumerate(CSV_LINES, start=1)
        ],
        "huge_table": staged_rows,
        "huge_table_parallel": rng.with_copies(target_rows),
        "huge_table_changes": [rng.change(change_id) for change_id in range(600)],
        "load_runs": [rng.load_run(run_id) for run_id in range(300)],
        "load_overrides": [
            (
                1,
                "country_load",
                date(2025, 3, 10),
                date(2025, 1, 1),
                None,
                None,
                ["HK"],
            ),
            (
                2,
                "country_load",
                date(2025, 3, 10),
                None,
                date.max,
                None,
                ["", None, "IN"],
            ),
            (3, "country_load", None, None, None, None, None),
            (
                4,
                "reversed",
                date(2025, 3, 10),
                date(2025, 3, 9),
                date(2025, 3, 1),
                None,
                None,
            ),
            (5, "nowhere", date(2025, 3, 10), None, None, date(2025, 1, 1), []),
            (6, "stale", date(2025, 3, 9), date(2025, 1, 1), None, None, ["IN"]),
        ],
        "session_src": rng.with_copies([rng.login() for _ in range(300)], heap=50),
        "session_tgt": rng.with_copies(
            [(*rng.login(), rng.load_day()) for _ in range(400)]
        ),
        "example_table": [(-3, "", None), (41, "a", datetime(2025, 1, 1))],
        "check_specs": [
            (1, "RCountCheck", "huge_table", [("amount", "lt", "0")], None, None, None),
            (
                2,
                "RCountCheck",
                "huge_table",
                [("amount", "lt", "many")],
                None,
                None,
                False,
            ),
            (
                3,
                "RCountCheck",
                "huge_table",
                [("Amount", "lt", "0")],
                None,
                None,
                False,
            ),
            (4, "RCountCheck", "huge_table", [(None, "eq", "0")], None, None, False),
            (5, "RCountCheck", "huge_table", [None], None, None, False),
            (6, "RCountCheck", "bookings", None, None, None, False),
            (
                7,
                "DuplicateCheck",
                "session_tgt",
                None,
                ["id", "id"],
                (None, 0.0),
                False,
            ),
            (8, "DuplicateCheck", "session_tgt", None, [None], None, True),
            (9, "DuplicateCheck", None, None, ["id"], None, True),
            (
                10,
                "RcountCheck",
                "session_tgt",
                [("data", "gt", "￮")],
                ["none"],
                (1.0, 2.0),
                True,
            ),
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def skewed(self, hot_key, other_key):
        return self.maybe(hot_key if self.random() < 1 / 3 else other_key)

    def with_copies(self, rows: list[tuple], heap: int = 200) -> list[tuple]:
        non_null_row = next(row for row in rows if None not in row)
        rows = rows + self.sample(rows, len(rows) // 10) + [non_null_row] * heap
        self.shuffle(rows)
        return rows

    def time_text(self, timestamp: datetime) -> str | None:
        variant_weights = {
            str(timestamp): 70,
            f"{timestamp}.{self.randrange(10**7):07d}": 8,
            f" {timestamp.isoformat()}Z ": 4,
            f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30": 4,
            f"{timestamp - timedelta(hours=9, minutes=30)}-09:30": 4,
            str(timestamp.date()): 1,
            self.choice(EXTREME_TIMESTAMPS): 1,
            self.choice(INVALID_TIMESTAMPS): 3,
            None: 1,
        }
        return self.choices(list(variant_weights), list(variant_weights.values()))[0]

    def passenger(self) -> str | None:
        return self.skewed(
            "hot", self.choice(["", " p1", *(f"p{n}" for n in range(40))])
        )

    def ride_moment(self) -> datetime:
        return datetime(2021, 7, 15, 23, 50) - timedelta(
            days=self.choice(range(0, 180, 4))
        )

    def bookings(self) -> list[tuple]:
        gap_seconds = [0, 0, 1, 59, 60, 61, 120, 299, 300]
        bursts = [("hot", 500, gap_seconds[:7]), ("p1", 80, gap_seconds)]
        bursts += [
            (self.passenger(), 4, [*gap_seconds, 301, 600, 1_801, 86_400])
            for _ in range(300)
        ]
        rows = []
        for passenger_id, num_bookings, gap_choices in bursts:
            created_at = self.ride_moment()
            for _ in range(num_bookings):
                created_at += timedelta(seconds=self.choice(gap_choices))
                closed_at = created_at + timedelta(
                    seconds=self.choice([-5, 0, 20, 900, 90_000])
                )
                delivery_date = created_at.date() + timedelta(
                    days=self.choice([0] * 12 + [1, 8, 9, 35])
                )
                booking_id = self.skewed(
                    "same", self.choice(["", *[str(self.randrange(900))] * 30])
                )
                timestamps = self.time_text(created_at), self.time_text(closed_at)
                rows.append((booking_id, passenger_id, *timestamps, delivery_date))
        return rows

    def registration(self) -> tuple:
        registered_at = self.choice(
            [self.ride_moment(), datetime(2021, 4, 17), datetime(2021, 4, 16, 23)]
        )
        country = self.choice(["DE", "DE", "de", " DE", "", "NA", "OTHER", "é", None])
        delivery_date = registered_at.date() + timedelta(
            days=self.choice([-20, 0, 0, 8, 9])
        )
        return self.passenger(), self.time_text(registered_at), country, delivery_date

    def load_day(self) -> date | None:
        age_choices = [
            self.randrange(12),
            self.randrange(33, 39),
            self.randrange(105),
            375,
            -300,
        ]
        (age_days,) = self.choices(age_choices, [8, 3, 8, 1, 1])
        return self.maybe(date(2025, 3, 10) - timedelta(days=age_days))

    def record_id(self) -> int | None:
        return self.skewed(
            7, self.choice([2**63 - 1, -(2**63), *[self.randrange(-300, 900)] * 60])
        )

    def amount(self) -> int | None:
        return self.maybe(self.choice([2**31 - 1, 500, self.randrange(-200, 2_000)]))

    def text(self) -> str | None:
        return self.maybe(self.choice(EDGE_CASE_STRINGS))

    def target_row(self) -> tuple:
        return (
            self.record_id(),
            self.load_day(),
            self.text(),
            self.choice(COUNTRIES),
            self.amount(),
        )

    def staged_row(self) -> tuple:
        record_id, day, text, country, amount = self.target_row()
        delay = timedelta(
            days=self.choice([-1, 0, 0, 1, 8, 9]), microseconds=self.randrange(2)
        )
        arrived_at = datetime.fromisoformat(f"{day or '2025-03-09'} 16:00") + delay
        return record_id, country, day, self.maybe(arrived_at), amount, text

    def change(self, change_id: int) -> tuple:
        record_id, day, text, country, amount = self.target_row()
        operation = self.choices(["upsert", "delete", "UPSERT", None], [14, 4, 1, 1])[0]
        changed_at = self.maybe(
            datetime(2025, 3, 1) + timedelta(hours=self.randrange(240))
        )
        values = self.choice(
            [(country, day, amount, text), ("IN", date(2025, 3, 1), None, "a")]
        )
        return change_id, record_id, operation, changed_at, *values

    def load_run(self, run_id: int) -> tuple:
        state = self.choice(
            ["success", "failed", "skipped", "queued", "running", "Success", None]
        )
        day = self.load_day()
        if day in (None, date(2025, 2, 3), date(2025, 3, 2)):
            day = date(2025, 2, 1)
        return run_id, day, self.choice(COUNTRIES) or "US", state

    def login(self) -> tuple:
        base_id = self.randrange(400)
        expires_at = datetime(2025, 3, 10) + timedelta(
            days=self.choice([-68, -1, 0, 1])
        )
        token = self.choice(["t"] * 9 + ["T"]) + str(base_id + self.randrange(2))
        record_id, token = self.choice(
            [(base_id, token), (base_id, token), (1_000 + base_id, "shared")]
        )
        return (
            self.maybe(record_id),
            self.text(),
            self.maybe(expires_at),
            self.maybe(token),
        )
