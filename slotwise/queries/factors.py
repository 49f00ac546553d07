"""Queries for holiday, weather and event effects, and the targets adjusted for them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import factors, joint_factors
from slotwise.queries.defaults import resolve_run_date
from slotwise.queries.loading import read_sales
from slotwise.sources.inputs import Inputs


def fill_external_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each store's daily external factors and populate the weekend, holiday and long weekend flags."""
    inputs = Inputs(spark, data_dir)
    return factors.fill_external_factors(inputs.external_factors, inputs.holidays)


def factor_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain-wide ratio of actual to target revenue for each holiday and weather level."""
    return factors.factor_coefficients(
        factors.condition_totals(*_read_sales_and_conditions(spark, data_dir))
    )


def joint_factor_fit(
    spark: SparkSession, data_dir: str, passes: int = joint_factors.FIT_ITERATIONS
) -> DataFrame:
    """Fit holiday, weather and event multipliers jointly to avoid double-counting effects."""
    return joint_factors.fit_joint_factors(
        factors.condition_totals(*_read_sales_and_conditions(spark, data_dir)), passes
    )


def adjusted_targets(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return next week's hourly revenue targets, adjusted for holidays and forecast weather."""
    return factors.adjusted_targets(
        *_read_sales_and_conditions(spark, data_dir), resolve_run_date(as_of)
    )


def adjusted_target_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of adjusted and unadjusted targets in a weekly backtest."""
    return factors.adjusted_target_accuracy(
        *_read_sales_and_conditions(spark, data_dir)
    )


def _read_sales_and_conditions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return read_sales(spark, data_dir), inputs.holidays, inputs.external_factors
