"""Map row-level checks to outcomes, so that bad rows are routed instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    substr,
    substring_index,
    when,
)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | Column | None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null counts as false."""
    (label, condition), *remaining = conditions.items()
    outcome = when(condition, label)
    for label, condition in remaining:
        outcome = outcome.when(condition, label)
    return outcome.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, in order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def is_http_success(status_code: Column) -> Column:
    """Check whether an HTTP status is 2xx. A null status (no response) counts as a failure."""
    return coalesce(status_code.between(200, 299), lit(False))


def format_error(error: Exception) -> str:
    """Format an exception for the ``error`` column as its class name, a space and its message."""
    return f"{type(error).__name__} {error}".encode(errors="replace").decode()


def get_error_class(error: Column) -> Column:
    """Extract the class name, which is the first word of an error string."""
    return substring_index(error, " ", 1)


def get_error_message(error: Column) -> Column:
    """Extract the message that follows the class name in an error string."""
    return substr(error, length(get_error_class(error)) + 2)
