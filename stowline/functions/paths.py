"""Column expressions for path strings and arrays of path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_replace,
    replace,
    split,
    try_element_at,
    url_encode,
    when,
)

# Characters that RFC 3986 allows in a path and that form encoding would escape.
_URL_PATH_SAFE_CHARS = "~/:@!$&'()+,;="


def empty_segments() -> Column:
    """Return an empty array of path segments."""
    return array().cast("array<string>")


def segments(path: Column | str) -> Column:
    """Split a path into segments, dropping empty ones and ``.``. Null yields an empty array."""
    parts = split(coalesce(path, lit("")), "/")
    return array_remove(array_remove(parts, ""), ".")


def join_segments(*path_segments: Column | str) -> Column:
    """Join segments or arrays of segments into a path like ``/a/b``, skipping nulls."""
    return concat_ws("/", lit(""), *path_segments)


def folder_path(path_segments: Column | str) -> Column:
    """Build a folder path like ``/a/b/``, or ``/`` if there are no segments."""
    return join_segments(path_segments, lit(""))


def parent_segments(path_segments: Column | str) -> Column:
    """Return the segments of the parent folder."""
    return F.slice(path_segments, 1, greatest(array_size(path_segments) - 1, lit(0)))


def drop_leading_segments(path_segments: Column | str, count: Column | int) -> Column:
    """Drop the first ``count`` segments."""
    return F.slice(path_segments, count + 1, array_size(path_segments))


def last_segment(path_segments: Column | str) -> Column:
    """Return the last segment, or null if there is none."""
    return try_element_at(path_segments, lit(-1))


def strip_leading_slash(path: Column | str) -> Column:
    """Remove a single leading slash."""
    return regexp_replace(path, r"\A/", "")


def strip_trailing_slash(path: Column | str) -> Column:
    """Remove a single trailing slash."""
    return regexp_replace(path, r"/\z", "")


def ensure_trailing_slash(path: Column | str) -> Column:
    """Append a trailing slash unless the path already has one."""
    return concat(strip_trailing_slash(path), lit("/"))


def resolve_parent_segments(path_segments: Column) -> Column:
    """Resolve ``..`` segments, returning null if the path escapes its root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = when(array_size(acc) > 0, parent_segments(acc))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    return aggregate(path_segments, empty_segments(), apply_segment)


def remove_dot_segments(absolute_path: Column) -> Column:
    """Normalize per RFC 3986 section 5.2.4: empty segments are kept; ``..`` stops at the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return when(segment == "..", parent_segments(acc)).otherwise(
            array_append(acc, segment)
        )

    terminated_path = regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    path_segments = array_remove(split(strip_leading_slash(terminated_path), "/"), ".")
    return join_segments(aggregate(path_segments, empty_segments(), apply_segment))


def percent_encode(path: Column | str) -> Column:
    """Percent-encode a path as UTF-8, leaving characters allowed in URL paths unescaped."""
    encoded = replace(url_encode(path), lit("+"), lit("%20"))
    for character in _URL_PATH_SAFE_CHARS:
        encoded = replace(encoded, lit(f"%{ord(character):02X}"), lit(character))
    return encoded
