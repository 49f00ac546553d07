"""Datasets for the dashboard's weekly, daily and model views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import forecast_report, reports
from slotwise.operators.cleaning import clean_daily_summaries
from slotwise.operators.summaries import daily_actuals_vs_targets
from slotwise.queries.loading import clean_targets, read_sales
from slotwise.queries.summaries import daily_summary
from slotwise.sources.inputs import Inputs


def week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals, attainment, daily averages and week-over-week change."""
    return reports.week_report(
        daily_actuals_vs_targets(
            read_sales(spark, data_dir), clean_targets(spark, data_dir)
        )
    )


def week_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted KPIs per store and week from the archived daily summaries."""
    return reports.week_kpi_cards(
        clean_daily_summaries(Inputs(spark, data_dir).daily_archive)
    )


def week_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chart data for archived weeks: labels, actuals, targets and attainment bands."""
    inputs = Inputs(spark, data_dir)
    return reports.week_day_report(
        clean_daily_summaries(inputs.daily_archive), inputs.holidays
    )


def weekly_trend(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Return each store's weekly revenue trend, with labels in thousands and the selected week flagged."""
    return reports.weekly_trend(read_sales(spark, data_dir), week)


def slot_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-by-day heatmap of cups per store and week in long format, one row per cell."""
    return reports.slot_heatmap(
        read_sales(spark, data_dir), Inputs(spark, data_dir).holidays
    )


def latest_week_heatmap(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Pivot cups into slot rows and weekday columns for ``week``, defaulting to each store's latest week."""
    return reports.heatmap_matrix(read_sales(spark, data_dir), week)


def day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actuals versus targets, with the holiday name and peak slot."""
    holidays = Inputs(spark, data_dir).holidays
    return reports.day_report(
        read_sales(spark, data_dir), clean_targets(spark, data_dir), holidays
    )


def latest_day_profile(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return hourly revenue, cups and a peak flag for ``day``, defaulting to each store's latest day."""
    return reports.day_profile(read_sales(spark, data_dir), day)


def recent_days_preview(
    spark: SparkSession, data_dir: str, days: int = reports.PREVIEW_DAYS
) -> DataFrame:
    """Return each store's most recent daily summaries for review after a refresh."""
    return reports.recent_days(daily_summary(spark, data_dir), days)


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's distinct dates, weeks and slots as ordered report filter options."""
    return reports.report_choices(read_sales(spark, data_dir))


def backtest_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse slot-level forecasts from the archived forecast reports."""
    return forecast_report.detail_section(Inputs(spark, data_dir).forecast_archive)


def backtest_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly MAPE per model from the archived forecast reports."""
    return forecast_report.score_trend(
        forecast_report.weekly_section(Inputs(spark, data_dir).forecast_archive)
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived report's overall MAPE per model and the random forest's gain over the baseline."""
    return forecast_report.model_report(
        forecast_report.split_report(Inputs(spark, data_dir).forecast_archive)
    )


def daily_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily actual revenue with each model's forecast from the archived forecast reports."""
    holidays = Inputs(spark, data_dir).holidays
    return forecast_report.daily_forecast_comparison(
        backtest_report_import(spark, data_dir), holidays
    )


def model_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly attainment using each model's archived forecast as the target."""
    return forecast_report.model_attainment(backtest_report_import(spark, data_dir))
