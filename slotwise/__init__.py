"""Hourly sales targets, attainment reports and revenue forecasts for a chain of stores, on PySpark."""

__version__ = "0.1.0"
