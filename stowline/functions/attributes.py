"""Work unit attributes, stored as an array of key-value entries that each step appends to.

The last entry for a key takes precedence, a null value means unset, and null keys are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
)

from stowline.functions.evaluation import evaluate_once

ENTRIES_TYPE = "array<struct<key: string, value: string>>"


def get_attribute(key: str, entries_col: str = "attributes") -> Column:
    """Return the value of the last entry with this key, or null if there is none."""
    entries = col(entries_col)
    position_from_end = array_position(reverse(entries["key"]), key).cast("int")
    return get(entries, array_size(entries) - position_from_end)["value"]


def deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry for each key, dropping it if its key or value is null."""

    def filter_latest(reversed_keys: Column) -> Column:
        def is_effective(entry: Column, index: Column) -> Column:
            last_index = array_size(reversed_keys) - array_position(
                reversed_keys, entry["key"]
            )
            return (index == last_index) & entry["value"].isNotNull()

        return F.filter(entries, is_effective)

    return evaluate_once(reverse(entries["key"]), filter_latest)


def build_entries(values: Mapping[str, Column | str | None]) -> Column:
    """Build an entry array from literals and columns."""
    entries = (
        struct(lit(key).alias("key"), lit(value).cast("string").alias("value"))
        for key, value in values.items()
    )
    return array(*entries).cast(ENTRIES_TYPE)


def update_entries(
    entries: Column | str, values: Mapping[str, Column | str | None]
) -> Column:
    """Append entries that set the given attributes. A null value unsets its attribute."""
    return concat(coalesce(entries, build_entries({})), build_entries(values))


def format_entries(effective_entries: Column | str) -> Column:
    """Format entries as ``key=value`` lines, sorted by key."""
    lines = transform(
        sort_array(effective_entries),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return concat_ws("\n", lines)
