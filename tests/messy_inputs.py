"""Generate a small dataset with far more malformed cells, ties, gaps and duplicates than real sheets have.

All data here, including the deliberately corrupted cells and files, is synthetic test data.
"""

import csv
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = date(2025, 12, 8)
SKEWED_STORE_ID = 7

COLUMNS = {
    "slot_entries": "entry_id store_id date weekday week_num time order_counts cups revenues remark entered_at",
    "stored_targets": "row_id store_id date week_num time target_cups target_rev",
    "sheet_files": "file_id store_id file_name uploaded_at content",
    "daily_archive": "row_id store_id date weekday week_num target_cups target_rev actual_cups actual_rev achieved_pct",
    "forecast_archive": (
        "row_id store_id date week_num time actual baseline_pred lr_pred rf_pred is_holiday train_weeks"
    ),
    "external_factors": "row_id store_id date weather nearby_event school_holiday special_day note",
    "holidays": "date holiday",
    "weekly_archive": "row_id store_id week_num actual_cups actual_rev avg_cups_per_hour peak_hour",
}

BLANKS = [None, "", " ", "\t", "\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}\n"]
EDGE_CASE_DATES = [
    *BLANKS,
    *[
        "2025/11/31",
        "2026/02/29",
        "2025/13/01",
        "2025/0/5",
        "2025//12/01",
        "2025/12-01",
        "2025/012/01",
        "#REF!",
    ],
    *[
        "1899/12/31",
        "2100/01/01",
        "2025/12/01T09:30",
        "2025/12/01  9:30",
        "2025/12/01 9",
        "２０２５/12/01",
        "2025/12",
    ],
]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *[
        "1,200",
        "$85",
        "12d",
        "1f",
        "NaN",
        "inf",
        "Infinity",
        "0x10",
        "１２",
        "-",
        ".",
        "1e",
        "1 2",
        "1e12",
        "1e999",
    ],
    *[
        "12.7",
        "-12.7",
        "5.",
        ".5",
        "-.5",
        "+7",
        "1e3",
        "2.5E-1",
        "-0",
        "007",
        "0000000000000040",
        " 33\t",
        "25\n",
    ],
]
EDGE_CASE_SLOTS = [
    *BLANKS,
    *[
        "9:00",
        "11:30",
        "11:00:00",
        " 12:00 ",
        "12:00\n",
        "12：00",
        "99:00",
        "123:00",
        "11",
        "1",
        "-0.5",
        "打烊後",
        "🧋",
    ],
    *["0", "-0", "0.5", ".4375", "0.4583333333", "0.999", "5e-1", "～"],
]
EDGE_CASE_LABELS = [
    *BLANKS,
    "W02 ",
    "w2",
    "週一",
    'a,"b"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "#note",
    "null",
    '"',
]
SLOTS = ["10:00", "11:00", "12:00", "13:00", "22:00", "23:00"]
HEADERS = [
    ["Date", "Weekday", "Week_num", "Time", "order_counts", "cups", "revenues"],
    ["", "date", "time", "cups", "revenue", "\N{IDEOGRAPHIC SPACE}", ""],
    ["Time", "revenues", "Date", "cups", "revenue", "date", "weekday", "memo,\n2"],
    ["Week_num", " ", "Date", "Time", "cups", "revenues"],
    ["Date", "Time", "Cups", " revenues"],
    [" ", ""],
]


def write_messy_inputs(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables and return the directory path."""
    generator = _SheetGenerator(Random(seed))
    for name in COLUMNS:
        write_table(data_dir, name, getattr(generator, name)())
    return str(data_dir)


def write_empty_inputs(data_dir: Path) -> str:
    """Write all input tables with no rows and return the directory path."""
    for name in COLUMNS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write one input table as Parquet. Row values must follow the table's column order."""
    schema = pa.schema(
        [(column, _column_type(name, column)) for column in COLUMNS[name].split()]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, data_dir / f"{name}.parquet")


def _column_type(table: str, column: str) -> pa.DataType:
    if column.endswith("_id"):
        return pa.int64()
    if column.endswith("_at"):
        return pa.timestamp("us")
    return pa.date32() if (table, column) == ("holidays", "date") else pa.string()


class _SheetGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def slot_entries(self) -> list[tuple]:
        days_by_store = {
            SKEWED_STORE_ID: range(49),
            1: range(49),
            2: [day for day in range(49) if day % 7 >= 5],
            3: [day for day in range(49) if day // 7 not in (2, 5)],
            4: range(34),
            5: range(35),
            6: [40],
            -8: [-364, -357, 0, 7, 21],
            2**62: range(28, 52),
        }
        rows = [
            (9, blank, None, None, None, None, None, None, None, self._moment(0))
            for blank in BLANKS
        ]
        for store, days in days_by_store.items():
            for day in days:
                for slot in self._slots() * (4 if store == SKEWED_STORE_ID else 1):
                    metrics = [self._number(3), self._number(40), self._number(900)]
                    metrics = ["0"] * 3 if (store, day // 7) == (1, 3) else metrics
                    cells = (
                        self._date(day),
                        *self._labels(day),
                        slot,
                        *metrics,
                        self._maybe(None, EDGE_CASE_LABELS),
                    )
                    rows += [(store, *cells, self._moment(day))] * self._maybe(1, [2])
        return self._with_ids(rows)

    def stored_targets(self) -> list[tuple]:
        return self._with_ids(
            [
                (
                    store,
                    self._date(day),
                    self._labels(day)[1],
                    slot,
                    self._number(40),
                    self._number(700),
                )
                for store in (SKEWED_STORE_ID, 1, 2, 4, 10)
                for day in range(-7, 56)
                for slot in self._slots() + self._maybe([], [SLOTS[:2]])
            ]
        )

    def daily_archive(self) -> list[tuple]:
        percentages = [
            "100.0",
            "99.9",
            "80",
            "79.96",
            "0.0",
            "-0.04",
            "98.25",
            "98.75",
            "98.5%",
            "nan",
            "1e7",
            "",
        ]
        return self._with_ids(
            [
                (
                    store,
                    self._date(day),
                    *self._labels(day),
                    *[self._number(max_value) for max_value in (9, 9000, 900, 9000)],
                    pct,
                )
                for store in (1, 2, 3)
                for day in self.random.choices(range(42), k=12 * store)
                for pct in [self.random.choice(percentages)]
            ]
        )

    def weekly_archive(self) -> list[tuple]:
        return self._with_ids(
            [
                (
                    store,
                    label,
                    *[self._number(max_value) for max_value in (900, 9000, 40)],
                    self._maybe("12:00", EDGE_CASE_SLOTS),
                )
                for store in (1, 2, 3)
                for week in range(40)
                for label in [self._maybe(self._labels(7 * week)[1], BLANKS)]
            ]
        )

    def forecast_archive(self) -> list[tuple]:
        tags = [
            "#MAPE_AVG",
            "#MAPE_VALUE",
            "#MAPE_WEEK",
            "#MAPE_WEEK",
            " #MAPE_WEEK",
            "#mape_value",
            "#NOTE",
        ]
        rows = []
        for store in range(24):
            date_cells = self.random.choices(tags, k=9) + [
                self._date(day // 3) for day in range(3 * store)
            ]
            for date_cell in date_cells:
                scores = [
                    self._maybe(f"{self.random.random() * 9:.2f}", EDGE_CASE_NUMBERS)
                    for _ in range(8)
                ]
                rows.append((store, date_cell, *scores))
        return self._with_ids(rows)

    def external_factors(self) -> list[tuple]:
        weather_values = [
            "sunny",
            "sunny",
            "rain",
            "RAIN",
            " Cold\N{IDEOGRAPHIC SPACE}",
            "Éclair",
            "Unknown",
            None,
            " ",
        ]
        flags = ["1", "0", "Y", " y ", "N", "yes", None]
        texts = ["Fair", " Night market\n", *BLANKS]
        choice = self.random.choice
        rows = self._with_ids(
            [
                (
                    store,
                    self._date(day),
                    choice(weather_values),
                    choice(texts),
                    choice(flags),
                    choice(texts),
                    choice(texts),
                )
                for store in (SKEWED_STORE_ID, 1, 3, 11)
                for day in self.random.choices(range(56), k=80)
            ]
            + [(2**62, "2026/01/27", "hail", None, None, None, " long note " * 5000)]
        )
        return rows + rows[:20]

    def holidays(self) -> list[tuple]:
        names_by_day = {
            11: ["b", "B", None],
            15: [None],
            22: [""],
            23: ["New", "New"],
            24: ["元旦"],
            35: [" "],
            47: ["Sat"],
        }
        rows = [
            (FIRST_DAY + timedelta(day), name)
            for day, names in {**names_by_day, 50: ["Next"]}.items()
            for name in names
        ]
        return [*rows, (date(1800, 1, 1), "Long ago")]

    def sheet_files(self) -> list[tuple]:
        contents = [
            None,
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}",
            "\nDate,Time,cups,revenues\n2026/01/05,10:00,1,2",
        ]
        contents += [self._csv(self.random.choice(HEADERS)) for _ in range(60)]
        choice = self.random.choice
        timestamps = [self._moment(day) for day in range(4)]
        files = [
            (choice([1, 2]), choice("aAbcdefg") + ".csv", choice(timestamps), text)
            for text in contents
        ]
        return self._with_ids(files)

    def _csv(self, header: list[str]) -> str:
        records = [header]
        for _ in range(self.random.choice([0, 1, 8, 25])):
            day = self.random.randrange(28)
            key_cells = {
                "date": self._date(day),
                "time": self._maybe("10:00", EDGE_CASE_SLOTS),
            }
            record = [
                key_cells.get(
                    name.lower(), self._maybe(self._number(99), EDGE_CASE_LABELS, 0.3)
                )
                for name in header
            ]
            records.append(
                self._maybe(record, [[], record[:2], record[:-1], [*record, "surplus"]])
            )
        buffer = io.StringIO()
        newline = self.random.choice(["\n", "\r\n"])
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=newline, quoting=quoting).writerows(records)
        bom = self._maybe("", ["\N{ZERO WIDTH NO-BREAK SPACE}"], 0.3)
        return bom + buffer.getvalue().removesuffix(self._maybe("", [newline], 0.3))

    def _maybe(self, default, edge_cases, probability=0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def _date(self, day: int) -> str | None:
        d = FIRST_DAY + timedelta(day)
        alt_formats = [
            f"{d.year}/{d.month}/{d.day}",
            f"{d}",
            f"{d} 9:30",
            f"\t{d:%Y/%m/%d} 00:00:00\n",
        ]
        return self._maybe(
            self._maybe(f"{d:%Y/%m/%d}", alt_formats, 0.3), EDGE_CASE_DATES, 0.05
        )

    def _labels(self, day: int) -> tuple:
        d = FIRST_DAY + timedelta(day)
        return self._maybe(f"{d:%a}", EDGE_CASE_LABELS, 0.3), self._maybe(
            f"W{d:%V}", EDGE_CASE_LABELS, 0.3
        )

    def _slots(self) -> list[str | None]:
        return [
            self._maybe(slot, EDGE_CASE_SLOTS)
            for slot in self.random.sample(SLOTS, self._maybe(6, range(6), 0.4))
        ]

    def _number(self, max_value: int) -> str | None:
        return self._maybe(
            str(self.random.randint(-1, 8) * max_value // 8), EDGE_CASE_NUMBERS
        )

    def _moment(self, day: int) -> datetime:
        delay = self._maybe(0, [-3, 1, 2, 6, 7, 13, 20], 0.25)
        return datetime.combine(
            FIRST_DAY + timedelta(day + delay), time(self.random.choice([0, 12, 23]))
        )

    def _with_ids(self, rows: list[tuple]) -> list[tuple]:
        """Prepend a unique ID to each row. IDs are sparse, may be negative and are independent of row order."""
        ids = self.random.sample(range(-(2**61), 2**61), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]
