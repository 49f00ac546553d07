"""Command-line interface: one command per entry point in ``slotwise.queries``, plus ``import_csv`` and ``stream``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from slotwise.plans.importing import import_csv_sheets
from slotwise.plans.refresh import current_targets
from slotwise.queries import (
    backtests,
    dashboard,
    factors,
    forecasts,
    loading,
    quality,
    refresh,
    reports,
    summaries,
    targets,
)
from slotwise.queries.defaults import resolve_run_date
from slotwise.session import create_session
from slotwise.sources.inputs import Inputs
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.notices import start_target_notices
from slotwise.streaming.refresh import start_refresh
from slotwise.streaming.runner import arriving_entries, arriving_sheet_files
from slotwise.streaming.sales import start_sales_load
from slotwise.streaming.sheet_files import start_file_load
from slotwise.streaming.summaries import start_daily_summary, start_weekly_summary
from slotwise.streaming.targets import start_target_upsert

STREAM_NAMES = (
    "refresh",
    "sales",
    "daily_summary",
    "weekly_summary",
    "targets",
    "target_notices",
    "sheet_files",
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, excluding ``read_*`` helpers."""
    return {
        name: function
        for module in (
            refresh,
            dashboard,
            loading,
            quality,
            targets,
            summaries,
            reports,
            factors,
            backtests,
            forecasts,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith(("_", "read_"))
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each entry point's keyword parameters become its command's options."""
    parser = argparse.ArgumentParser(
        prog="slotwise", description="Hourly sales targets, reports and forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparser = subparsers.add_parser(
        "import_csv", help="Build an input folder from sheets exported as CSV."
    )
    subparser.add_argument("csv_dir")
    subparser.add_argument("data_dir")
    subparser.set_defaults(run=import_csv_sheets)

    subparser = subparsers.add_parser(
        "stream", help="Keep a table current while Parquet files land in a folder."
    )
    subparser.add_argument("table", choices=STREAM_NAMES)
    subparser.add_argument("landing_dir")
    subparser.add_argument(
        "--data-dir", help="the input folder whose target sheet to start from"
    )
    subparser.add_argument(
        "--every",
        help="a trigger interval such as '10 minutes'; default: drain and stop",
    )
    _add_option(subparser, "out_dir", str)
    _add_option(subparser, "as_of", date)
    subparser.set_defaults(run=_run_stream)

    for name, query in get_entry_points().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--where", help="keep the result's rows that meet this SQL condition"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.set_defaults(run=_run_query, query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The process exits with a non-zero code on failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotwise").setLevel(logging.INFO)
    handler = options.pop("run")
    handler(create_session(), **options)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object = None
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = (get_args(annotation) or [annotation])[0]
    parse = date.fromisoformat if value_type is date else value_type
    if name == "out_dir":
        parser.add_argument(
            flag, required=True, help="the folder that holds the stored tables"
        )
    elif name == "as_of":
        parser.add_argument(
            flag,
            type=parse,
            default=resolve_run_date(),
            help="the day of the run; default: %(default)s",
        )
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Sequence:
        parser.add_argument(flag, type=parse, nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )


def _run_query(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    where: str | None,
    save: str | None,
    **parameters: object,
) -> None:
    result = query(spark, **parameters).filter(where or "true")
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)


def _run_stream(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    data_dir: str | None,
    out_dir: str,
    as_of: date,
    every: str | None,
) -> None:
    warehouse = Warehouse(spark, out_dir)
    target_sheet = Inputs(spark, data_dir).stored_targets if data_dir else None
    stream = (arriving_sheet_files if table == "sheet_files" else arriving_entries)(
        spark, landing_dir
    )
    starters = {
        "refresh": lambda: start_refresh(stream, target_sheet, warehouse, as_of, every),
        "sales": lambda: start_sales_load(stream, warehouse, every),
        "daily_summary": lambda: start_daily_summary(
            stream, current_targets(target_sheet, warehouse), warehouse, every
        ),
        "weekly_summary": lambda: start_weekly_summary(stream, warehouse, every),
        "targets": lambda: start_target_upsert(
            stream, target_sheet, warehouse, as_of, every
        ),
        "target_notices": lambda: start_target_notices(
            stream, current_targets(target_sheet, warehouse), warehouse, every
        ),
        "sheet_files": lambda: start_file_load(stream, warehouse, every),
    }
    starters[table]().awaitTermination()
