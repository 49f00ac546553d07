"""Run job steps, concurrently where they are independent, and record their results."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from slotwise.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """The result of a job step: its ``status`` (``ok`` or ``failed``) and row counts by table."""

    name: str
    status: str
    rows: dict[str, int]


class JobFailedError(RuntimeError):
    """Raised when a step fails. Downstream steps are skipped, and ``steps`` lists the steps that ran."""

    def __init__(self, name: str, cause: Exception, steps: list[Step]):
        super().__init__(f"step '{name}' failed: {cause}")
        self.steps = steps


def record_step(steps: list[Step], result: Step) -> None:
    """Log a step result and append it to ``steps``."""
    steps.append(result)
    logger.log(
        logging.INFO if result.status == "ok" else logging.ERROR,
        "%s: %s, rows %s",
        *result,
    )


@contextmanager
def step(steps: list[Step], name: str, *written: StoredTable) -> Iterator[None]:
    """Record the status of the enclosed block and the row counts of its output tables."""
    try:
        yield
    except Exception as error:
        record_step(steps, Step(name, "failed", {}))
        raise JobFailedError(name, error, steps) from error
    record_step(
        steps, Step(name, "ok", {table.name: table.read().count() for table in written})
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
