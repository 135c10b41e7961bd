"""String normalisation and parsing helpers for listings and attributes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, translate, when

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_CONTROLS_AND_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, since they mean "not set" in settings and attributes."""
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def readable_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; null for signs, padding or any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def digests_equal(left: Column | str, right: Column | str) -> Column:
    """Compare two hex digests case-insensitively, returning null if either is null."""
    return lower(left) == lower(right)
