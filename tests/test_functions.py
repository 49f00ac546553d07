"""Test cell parsing, rounding and label formatting. The malformed cell values are synthetic."""

from datetime import date
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.functions import calendar, cells, labels, metrics, rounding
from tests import brute_force
from tests.messy_inputs import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, EDGE_CASE_SLOTS
from tests.support import settings


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def assert_cells_match_python(spark, texts):
    def parse_cell(cell):
        return F.struct(
            cells.to_date(cell),
            cells.to_number(cell),
            cells.to_amount(cell),
            cells.to_slot(cell),
        )

    reference_parsers = (
        brute_force.read_date,
        brute_force.read_number,
        brute_force.read_amount,
        brute_force.read_slot,
    )
    assert_function_outputs(
        spark,
        parse_cell,
        {text: tuple(parser(text) for parser in reference_parsers) for text in texts},
    )


def test_date_parsing(spark):
    valid_dates = [
        "2026/02/03",
        "2026/2/3",
        "2026-02-03",
        " 2026/02/03\t",
        "2026-2-3 9:30",
        "2026/02/03 00:00:00",
    ]
    cases = dict.fromkeys(valid_dates, date(2026, 2, 3)) | dict.fromkeys(
        EDGE_CASE_DATES
    )
    assert_function_outputs(
        spark,
        cells.to_date,
        cases | {"2024/2/29": date(2024, 2, 29), "1900/2/29": None},
    )


def test_amount_parsing(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "abc",
            "1,200",
            "12d",
            "NaN",
            "inf",
            "１２",
            "1e12",
            "1000000000000",
        ],
        0,
    )
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        "5.": 5,
        " +7 ": 7,
        "999999999999": 999999999999,
    }
    assert_function_outputs(spark, cells.to_amount, invalid_cases | valid_cases)
    assert_function_outputs(
        spark,
        lambda cell: cells.to_amount(cell, truncate=False),
        {"12.7": 12.7, "x": 0.0},
    )


def test_slot_and_hour_parsing(spark):
    day_fractions = {
        "0.5": "12:00",
        "0.4583333333": "11:00",
        "0.4375": "10:00",
        "0.5625": "14:00",
        "0": "00:00",
    }
    assert_function_outputs(
        spark,
        cells.to_slot,
        day_fractions | {" 11:00 ": "11:00", "9:00": "9:00", "1": "1", None: ""},
    )
    assert_function_outputs(
        spark,
        cells.slot_hour,
        {"9:00": 9, "11:30": 11, "99:": 99, "123:00": None, "12：00": None, "": None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_parsing_is_independent_of_ansi_mode(spark, ansi):
    spaces = [
        char
        for char in map(chr, range(0x3001))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    padded = [
        f"{space}{text}{space}"
        for space in spaces
        for text in ("12", "🧋", f"a{space * 5000}🧋")
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cells_match_python(
            spark, EDGE_CASE_DATES + EDGE_CASE_NUMBERS + EDGE_CASE_SLOTS + padded
        )


CELL_FRAGMENTS = [
    "2025",
    "0",
    "1",
    "02",
    "31",
    "/",
    "-",
    ".",
    "e",
    "+",
    ":",
    " ",
    "\n",
    "d",
    "５",
    "2025/1/",
    " 9:30",
]


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_fuzzed_cell_parsing_matches_python_reference(spark, rng):
    assert_cells_match_python(
        spark,
        [
            "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(1, 5)))
            for _ in range(3000)
        ],
    )


def test_one_decimal_rounding_matches_python_float_rounding(spark):
    rng = Random(5)
    values = [n / 2000 * 100 for n in range(-4000, 4000)] + [
        rng.uniform(-1e13, 1e13) for _ in range(2000)
    ]
    assert evaluate_column_function(spark, rounding.round_tenth, values, "double") == [
        round(value, 1) for value in values
    ]
    assert evaluate_column_function(
        spark, rounding.round_scaled_tenth, values, "double"
    ) == [round(v * 10) / 10 for v in values]


def test_rounds_half_to_even(spark):
    assert_function_outputs(
        spark, rounding.round_whole, {10.5: 10, 21.5: 22, -0.5: 0, -1.5: -2}, "double"
    )
    assert evaluate_column_function(
        spark, rounding.mean_of_tenths, [10.1, 10.2], "double"
    ) == [10.2]
    assert evaluate_column_function(
        spark, rounding.mean_of_tenths, [10.2, 10.3], "double"
    ) == [10.2]


def test_attainment_band_thresholds(spark):
    cases = {100.0: "met", 99.9: "near", 80.0: "near", 79.9: "missed", None: "missed"}
    assert_function_outputs(spark, metrics.band, cases, "double")


def test_amount_labels(spark):
    assert_function_outputs(
        spark, labels.money_label, {12345: "$12,345", -1234: "$-1,234", 0: "$0"}, "long"
    )
    thousands = {
        12500: "$12K",
        13500: "$14K",
        -400: "$0K",
        -1500: "$-2K",
        1234567: "$1235K",
    }
    assert_function_outputs(spark, labels.thousands_label, thousands, "long")
    percentages = {
        80.0: "80.0%",
        -0.04: "0.0%",
        98.25: "98.2%",
        1e7: "10000000.0%",
        None: "—",
    }
    assert_function_outputs(spark, labels.percent_label, percentages, "double")


def test_iso_weeks_across_year_boundary(spark):
    cases = {
        date(2025, 12, 28): "W52",
        date(2025, 12, 29): "W01",
        date(2027, 1, 3): "W53",
    }
    assert_function_outputs(spark, calendar.week_label, cases, "date")
    assert_function_outputs(
        spark, calendar.week_start, {date(2026, 1, 4): date(2025, 12, 29)}, "date"
    )


def test_next_week_starts_strictly_after_given_date():
    assert calendar.get_next_week_range(date(2026, 1, 25)) == (
        date(2026, 1, 26),
        date(2026, 2, 1),
    )
    assert calendar.get_next_week_range(date(2026, 1, 26)) == (
        date(2026, 2, 2),
        date(2026, 2, 8),
    )
