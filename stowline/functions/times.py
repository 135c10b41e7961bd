"""Helpers for store timestamps in epoch nanoseconds. Days and hours are UTC in any session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    conv,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

NANOS_PER_SECOND = 1_000_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_HEX_BELOW_2_POW_63 = r"\A(?:[0-7][0-9a-fA-F]{15}|[0-9a-fA-F]{1,15})\z"
# Comparing six of a timestamp's sixteen hex digits gives a resolution of about 18 minutes.
_COMPARED_DIGITS = 6


def tstamp_nanos(tstamp: Column) -> Column:
    """Parse the store's hex timestamp into epoch nanoseconds, or null if it is invalid."""
    return conv(when(tstamp.rlike(_HEX_BELOW_2_POW_63), tstamp), 16, 10).cast("bigint")


def pushdown_since_filter(tstamp: Column, since_ns: int) -> Column:
    """Build a string predicate matching all timestamps from ``since_ns`` on, and a few older ones.

    Unlike a filter on the parsed value, it is pushed down, so scans skip the old parts of a log.
    Hex digits may be upper or lower case, so it excludes only ranges that are older either way.
    """
    predicate, digits = lit(True), f"{since_ns:x}"
    if len(digits) != 16:
        return predicate
    for index, digit in enumerate(digits[:_COMPARED_DIGITS]):
        prefix = digits[:index]
        predicate &= (tstamp < f"{prefix}0") | (tstamp >= prefix + digit.upper())
        if digit > "a":
            predicate &= (tstamp < f"{prefix}a") | (tstamp >= prefix + digit)
    return predicate


def nanos_to_timestamp(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return timestamp_micros(call_function("div", nanos, lit(1000)))


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = call_function(
        "div", _floor_micros(timestamp, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of the session time zone."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))
