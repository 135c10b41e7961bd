"""Helpers to avoid repeated evaluation of Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it.

    Spark's common subexpression elimination does not apply across ``when`` branches or in lambdas.
    """
    return transform(array(value), func)[0]
