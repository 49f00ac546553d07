"""Schema definitions for the input tables and all stored tables."""

ENTRIES = (
    "entry_id bigint, store_id bigint, date string, weekday string, week_num string, time string, "
    "order_counts string, cups string, revenues string, remark string, entered_at timestamp_ntz"
)
# is_streamed flags rows ingested by a stream, which a later batch load of the sheet must not drop.
REJECTED_ENTRIES = f"{ENTRIES}, reason string, is_streamed boolean"
SHEET_FILES = "file_id bigint, store_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
_REPORT_FIELDS = (
    "date string, week_num string, time string, actual string, baseline_pred string, lr_pred string, "
    "rf_pred string, is_holiday string, train_weeks string"
)
_DAILY_FIELDS = (
    "date string, weekday string, week_num string, target_cups string, target_rev string, actual_cups string, "
    "actual_rev string, achieved_pct string"
)
_WEEKLY_FIELDS = "week_num string, actual_cups string, actual_rev string, avg_cups_per_hour string, peak_hour string"
_TARGET_FIELDS = (
    "date string, week_num string, time string, target_cups string, target_rev string"
)
_FACTOR_FIELDS = "date string, weather string, nearby_event string, school_holiday string, special_day string, note string"
HOLIDAYS = "date date, holiday string"

# Input tables whose cells are raw strings. The first column defines the row order within each store.
TEXT_SHEETS = {
    "slot_entries": ENTRIES,
    "stored_targets": f"row_id bigint, store_id bigint, {_TARGET_FIELDS}",
    "daily_archive": f"row_id bigint, store_id bigint, {_DAILY_FIELDS}",
    "weekly_archive": f"row_id bigint, store_id bigint, {_WEEKLY_FIELDS}",
    "forecast_archive": f"row_id bigint, store_id bigint, {_REPORT_FIELDS}",
    "external_factors": f"row_id bigint, store_id bigint, {_FACTOR_FIELDS}",
}

_SALES_ROW = (
    "date date, week_start date, weekday string, week_num string, time string, "
    "order_counts bigint, cups bigint, revenue bigint"
)
SALES_EXTRACT = f"entry_id bigint, store_id bigint, {_SALES_ROW}"
SALES = f"{SALES_EXTRACT}, entered_at timestamp_ntz"
STORED_SALES = f"{SALES}, is_streamed boolean"
RUN_DAYS = "as_of date"

FILE_SALES = f"file_id bigint, store_id bigint, {_SALES_ROW}"
FILE_VERSIONS = "file_id bigint, store_id bigint, file_name string, uploaded_at timestamp_ntz, weeks array<date>"
REJECTED_FILES = f"{SHEET_FILES}, status string, missing_columns string"
REJECTED_RECORDS = "file_id bigint, store_id bigint, record_no int, record string"

_TARGET_ROW = (
    "store_id bigint, date date, week_start date, week_num string, time string, "
    "target_cups bigint, target_rev bigint"
)
# row_id is set on rows imported from a target sheet; changed_in_run is set on rows written by an incremental run.
TARGETS = f"{_TARGET_ROW}, row_id bigint, changed_in_run int"
DAY_TARGETS = (
    "store_id bigint, date date, week_start date, target_cups bigint, target_rev bigint"
)

DAILY_SUMMARY = (
    "store_id bigint, date date, week_start date, weekday string, week_num string, target_cups bigint, "
    "target_rev bigint, actual_cups bigint, actual_rev bigint, achieved_pct double"
)
WEEKLY_SUMMARY = (
    "store_id bigint, week_start date, week_num string, actual_cups bigint, actual_rev bigint, "
    "avg_cups_per_hour double, peak_hour string"
)

TARGET_NOTICES = (
    "store_id bigint, date date, week_start date, target_rev bigint, entry_id bigint, time string, "
    "reached_at timestamp_ntz, running_rev bigint, entries bigint"
)

_SCORES = "baseline_mape double, lr_mape double, rf_mape double"
BACKTEST_PREDICTIONS = (
    "entry_id bigint, store_id bigint, date date, week_start date, time string, actual bigint, "
    "baseline double, lr double, rf double, is_holiday int, train_weeks int"
)
WEEKLY_SCORES = f"store_id bigint, week_start date, week_num string, train_weeks int, test_rows bigint, {_SCORES}"
OVERALL_SCORES = f"store_id bigint, folds int, {_SCORES}"
CANDIDATE_PREDICTIONS = (
    "entry_id bigint, store_id bigint, date date, week_start date, time string, actual bigint, "
    "train_weeks int, baseline double, boosted double, trend double"
)
CANDIDATE_SCORES = (
    "store_id bigint, week_start date, week_num string, train_weeks int, test_rows bigint, "
    "baseline_mape double, boosted_mape double, trend_mape double"
)
MODEL_RANKING = (
    "store_id bigint, model string, folds int, mape double, gain double, model_rank int"
)
FORECAST_REPORT = f"store_id bigint, line_no bigint, {_REPORT_FIELDS}"
HOLDOUT_SCORES = (
    f"store_id bigint, test_week date, test_rows bigint, small_test boolean, {_SCORES}, "
    "rf_split_mape double, improvement_rf double, improvement_split double, best_mape double"
)
FEATURE_IMPORTANCE = "feature string, importance double, importance_rank int"

SEASONAL_MEAN_MODEL = (
    "store_id bigint, weekday_num int, hour int, baseline double, last_date date"
)
LINEAR_MODEL = "train_rows bigint, coefficients array<double>"
FOREST_MODEL = (
    "weekday_num int, hour int, is_weekend int, is_holiday int, prediction double"
)
NEXT_WEEK_FORECAST = "store_id bigint, date date, hour int, is_holiday int, baseline_pred double, lr_pred double, rf_pred double"

DAILY_SHEET = f"store_id bigint, line_no int, {_DAILY_FIELDS}"
WEEKLY_SHEET = f"store_id bigint, line_no int, {_WEEKLY_FIELDS}"
TARGET_SHEET = f"store_id bigint, line_no bigint, {_TARGET_FIELDS}"
