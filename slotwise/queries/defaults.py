"""Default dates for the query entry points.

A scheduler can set them for all jobs in a run through environment variables containing space-separated
ISO dates. Otherwise they are derived from the current date.
"""

import os
from collections.abc import Sequence
from datetime import date, timedelta


def resolve_run_date(as_of: date | None = None) -> date:
    """Return ``as_of``, falling back to ``SLOTWISE_AS_OF``, then today."""
    return as_of or max(_parse_env_dates("SLOTWISE_AS_OF"), default=date.today())


def resolve_backfill_dates(run_days: Sequence[date]) -> list[date]:
    """Return sorted dates from ``run_days``, falling back to ``SLOTWISE_RUN_DAYS``, then the run date."""
    return sorted(
        run_days or _parse_env_dates("SLOTWISE_RUN_DAYS") or [resolve_run_date()]
    )


def resolve_extract_weeks(weeks: Sequence[date]) -> Sequence[date]:
    """Return the given Mondays, falling back to ``SLOTWISE_EXTRACT_WEEKS``, then the week before the run date."""
    return (
        weeks
        or _parse_env_dates("SLOTWISE_EXTRACT_WEEKS")
        or [resolve_run_date() - timedelta(resolve_run_date().weekday() + 7)]
    )


def _parse_env_dates(env_var: str) -> list[date]:
    return [date.fromisoformat(value) for value in os.environ.get(env_var, "").split()]
