"""Parse size strings such as ``4G`` or ``1TB``.

Units follow the ``split`` command. They are matched case-sensitively anywhere in the string, in
the order below, so ``1.5G`` is one gibibyte and ``4KiB`` is four bytes. Existing settings rely on
this behaviour; ``size_bytes`` helps to find the ones that are misinterpreted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    try_multiply,
    try_sum,
    when,
)

UNITS = {
    "KB": 1000,
    "MB": 1000**2,
    "GB": 1000**3,
    "TB": 1000**4,
    "PB": 1000**5,
    "EB": 1000**6,
    "B": 1,
    "K": 1024,
    "M": 1024**2,
    "G": 1024**3,
    "T": 1024**4,
    "P": 1024**5,
    "E": 1024**6,
}

_PLAIN_NUMBER = "[+-]?[0-9]+"
_DIGITS = "[0-9]+"


def parse_size(size: str | int) -> int:
    """Parse a size setting into bytes; 0 unless it is an integer or has digits and a unit."""
    text = str(size)
    if re.fullmatch(_PLAIN_NUMBER, text):
        return int(text)
    digits = re.search(_DIGITS, text)
    factor = next((factor for unit, factor in UNITS.items() if unit in text), 0)
    return int(digits.group()) * factor if digits else 0


def size_bytes(text: Column, *, as_joiner: bool = False) -> Column:
    """Parse a column of size strings into bytes, returning null on 64-bit overflow.

    Apart from plain integers, the splitter parses strings without digits or a unit as 0. The
    joiner (``as_joiner``) parses them as -1, and does not recognise the unit ``B``.
    """
    units = [unit for unit in UNITS if not (as_joiner and unit == "B")]
    factor = coalesce(*(when(text.contains(unit), UNITS[unit]) for unit in units))
    digits = regexp_extract(text, _DIGITS, 0)
    scaled = try_multiply(digits.try_cast("bigint"), factor)
    return (
        when(text.rlike(rf"\A{_PLAIN_NUMBER}\z"), text.try_cast("bigint"))
        .when((digits != "") & factor.isNotNull(), scaled)
        .otherwise(-1 if as_joiner else 0)
    )


def byte_count(content: Column | str) -> Column:
    """Return the content length in bytes, as a bigint like all other sizes."""
    return octet_length(content).cast("bigint")


def size_or_zero(size: Column | str) -> Column:
    """Replace null and negative declared sizes with 0, for use in totals."""
    return greatest(size, lit(0))


def total_bytes(size: Column) -> Column:
    """Sum sizes, treating null as 0. A 64-bit overflow fails the job regardless of ANSI mode."""
    total = try_sum(coalesce(size, lit(0)))
    return coalesce(total, raise_error("a total of bytes does not fit 64 bits"))
