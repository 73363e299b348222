"""Exceptions raised by OrderLake jobs."""

from collections.abc import Sequence

from pyspark.sql import Row


class OrderLakeError(Exception):
    """Base class for errors that abort a job."""


class CheckFailed(OrderLakeError):
    """A quality gate or data test failed; ``failures`` holds the failing rows of its report."""

    def __init__(self, check_name: str, failures: Sequence[Row]):
        self.failures = list(failures)
        details = "; ".join(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failures
        )
        super().__init__(f"{check_name} failed: {details}")


class SchemaDriftError(OrderLakeError):
    """A target table's column names differ from the expected schema."""


class ConcurrentWriteError(OrderLakeError):
    """Another writer modified the table after this writer read it."""
