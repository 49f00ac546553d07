"""Naive single-machine reference implementations for testing Spark jobs that cannot be expressed in SQL."""

import csv
import io
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from slotwise.queries.forecasts_sql import FORECAST_FEATURES_SQL
from tests.support import run_sql

COLUMN_ALIASES = {
    "Date": "date",
    "Weekday": "weekday",
    "Week_num": "week_num",
    "Time": "time",
    "revenues": "revenue",
}


def read_date(cell: str | None) -> date | None:
    pattern = r"(\d{4})([/-])(\d\d?)\2(\d\d?)( \d\d?:\d\d(:\d\d)?)?"
    match = re.fullmatch(pattern, (cell or "").strip(), re.ASCII)
    try:
        return (
            date(*map(int, match.group(1, 3, 4)))
            if match and 1900 <= int(match[1]) <= 2099
            else None
        )
    except ValueError:
        return None


def read_number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and abs(float(text)) < 1e12
            else None
        )
    except ValueError:
        return None


def read_amount(cell: str | None) -> int:
    return int(read_number(cell) or 0)


def read_slot(cell: str | None) -> str:
    number = read_number(cell)
    return (
        f"{round(number * 24):02d}:00"
        if number is not None and 0 <= number < 1
        else (cell or "").strip()
    )


def load_files(data_dir: str) -> list[dict]:
    """Parse each uploaded file, adding ``sales`` rows, ``missing`` columns, and ``named`` and ``bad_dates`` counts."""
    files = pq.read_table(f"{data_dir}/sheet_files.parquet").to_pylist()
    return [file | _load_file(file) for file in files]


def current_file_sales(data_dir: str) -> list[tuple]:
    """Return the sales rows from the latest usable upload for each store and file name."""
    files = sorted(
        load_files(data_dir), key=lambda file: (file["uploaded_at"], file["file_id"])
    )
    latest_sales = {
        (file["store_id"], file["file_name"]): file["sales"]
        for file in files
        if file["sales"]
    }
    return [row for sales in latest_sales.values() for row in sales]


def daily_file_totals(sales: list[tuple]) -> list[tuple]:
    rows_by_store_day = defaultdict(list)
    for row in sales:
        rows_by_store_day[row[1:3]].append(row)
    return [
        (
            *store_day,
            len({row[0] for row in rows}),
            len(rows),
            sum(row[-2] for row in rows),
            sum(row[-1] for row in rows),
        )
        for store_day, rows in rows_by_store_day.items()
    ]


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def load_features(data_dir: str) -> pd.DataFrame:
    return (
        query_to_pandas(data_dir, FORECAST_FEATURES_SQL)
        .set_index("entry_id")
        .sort_index()
    )


def predict_least_squares(
    train: pd.DataFrame, test: pd.DataFrame, features
) -> pd.Series:
    """Predict revenue with a minimum-norm least-squares fit computed directly on the training rows."""
    x = train[list(features)].astype(float)
    y = train["revenue"]
    coefficients = np.linalg.lstsq(x - x.mean(), y - y.mean(), rcond=1e-9)[0]
    return (test[list(features)] - x.mean()) @ coefficients + y.mean()


def predict_seasonal_mean(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    hour_key = ["store_id", "weekday_num", "hour"]
    hour_means = test[hour_key].join(
        train.groupby(hour_key)["revenue"].mean(), on=hour_key
    )["revenue"]
    return hour_means.fillna(
        test["store_id"].map(train.groupby("store_id")["revenue"].mean())
    )


def predict_regression_tree(x: np.ndarray, y: np.ndarray, point: np.ndarray) -> float:
    """Predict one point with a full-depth regression tree, using an exhaustive split search."""
    splits = [
        (
            y[left_mask].var() * left_mask.sum()
            + y[~left_mask].var() * (~left_mask).sum(),
            feature,
            (low + high) / 2,
        )
        for feature, values in enumerate(map(np.unique, x.T))
        for low, high in zip(values, values[1:])
        for left_mask in [x[:, feature] <= low]
    ]
    if not splits:
        return y.mean()
    _, feature, threshold = min(
        splits, key=lambda split: (round(split[0], 7), *split[1:])
    )
    branch_mask = (x[:, feature] <= threshold) == (point[feature] <= threshold)
    return predict_regression_tree(x[branch_mask], y[branch_mask], point)


def _load_file(file: dict) -> dict:
    text = (file["content"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    header, *records = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    named_columns = [
        (position, COLUMN_ALIASES.get(name, name))
        for position, name in enumerate(header)
        if name.strip()
    ]
    missing_columns = [
        name
        for name in ("date", "time", "cups", "revenue")
        if name not in dict(named_columns).values()
    ]
    sales, bad_dates = [], 0
    for record in [] if missing_columns else records:
        padded = record + [""] * len(header)
        cells = defaultdict(
            str, {name: padded[position] for position, name in reversed(named_columns)}
        )
        if not padded[named_columns[0][0]].strip() or not cells["date"].strip():
            continue
        if day := read_date(cells["date"]):
            time_fields = (
                day,
                day - timedelta(day.weekday()),
                cells["weekday"],
                cells["week_num"],
                read_slot(cells["time"]),
            )
            amounts = [
                read_amount(cells[name]) for name in ("order_counts", "cups", "revenue")
            ]
            sales.append((file["file_id"], file["store_id"], *time_fields, *amounts))
        else:
            bad_dates += 1
    return {
        "named": len(named_columns),
        "missing": missing_columns,
        "sales": sales,
        "bad_dates": bad_dates,
    }
