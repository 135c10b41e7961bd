"""Strict JSON parsing on top of Spark's variant type.

Spark's built-in readers are lenient: they ignore trailing text and coerce numbers to strings.
Policies and markings control who may read a file, so this module rejects such input.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from stowline.functions import deepjson
from stowline.functions.evaluation import evaluate_once

BANNER_FIELDS = ("label", "foreground", "background")

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'


def _parse_within_limits(text: Column) -> Column:
    # Wrap the text in an array, followed by its own hash as a sentinel.
    # The sentinel is parsed as the second element only if the value has no trailing content.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return evaluate_once(
        try_parse_json(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def _exceeds_parser_limits(text: Column) -> Column:
    """Check whether text that the parser rejected is nevertheless valid JSON."""
    return when(octet_length(text) > deepjson.PARSER_LIMIT, deepjson.is_valid(text))


def parse(text: Column | str) -> Column:
    """Parse text into a variant, or return null if it is not exactly one JSON value.

    Values deeper than 500 levels and oversized numbers are escaped; ``serialize`` restores them.
    """
    text = col(text) if isinstance(text, str) else text
    fallback = when(
        _exceeds_parser_limits(text), try_parse_json(deepjson.escape_oversized(text))
    )
    return coalesce(_parse_within_limits(text), fallback)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value, of any size and depth. False for null."""
    text = col(text) if isinstance(text, str) else text
    return _parse_within_limits(text).isNotNull() | _exceeds_parser_limits(
        text
    ).eqNullSafe(True)


def serialize(value: Column) -> Column:
    """Serialize a variant produced by ``parse`` back to JSON text."""
    return deepjson.unescape_oversized(to_json(value))


def is_object(value: Column | str) -> Column:
    """Check whether a variant is a JSON object."""
    return try_variant_get(value, "$", "struct<unused: int>").isNotNull()


def get_field(value: Column | str, path: str) -> Column:
    """Return the variant at a dotted path, or null if it is missing or JSON null."""
    field = try_variant_get(value, f"$.{path}", "variant")
    return when(~is_variant_null(field), field)


def get_field_type(value: Column | str, path: str) -> Column:
    """Return a field's SQL type, such as ``STRING``, or ``VOID`` if it is missing or JSON null."""
    field = try_variant_get(value, f"$.{path}", "variant")
    return coalesce(schema_of_variant(field), lit("VOID"))


def get_typed_field(value: Column | str, path: str, sql_type: str = "STRING") -> Column:
    """Return a ``STRING``, ``BIGINT`` or ``BOOLEAN`` field, or null on a type mismatch."""
    return when(
        get_field_type(value, path) == sql_type,
        try_variant_get(value, f"$.{path}", sql_type),
    )


def complete_banner(security: Column) -> Column:
    """Return the security struct if its label and both colours are set, otherwise null."""
    has_label, has_foreground, has_background = (
        security[field].isNotNull() for field in BANNER_FIELDS
    )
    return when(has_label & has_foreground & has_background, security)


def banner(value: Column) -> Column:
    """Convert a variant to a security struct; null unless its label and colours are all strings."""

    def extract_fields(document: Column) -> Column:
        return struct(
            *(get_typed_field(document, name).alias(name) for name in BANNER_FIELDS)
        )

    return evaluate_once(evaluate_once(value, extract_fields), complete_banner)


def canonicalize_object(text: Column | str) -> Column:
    """Return the canonical form of a JSON object, or null if the text is not an object."""
    return evaluate_once(
        parse(text), lambda value: when(is_object(value), to_json(value))
    )


def compact(json_text: Column | str) -> Column:
    """Strip whitespace between the tokens of valid JSON text, preserving numeric precision."""
    return regexp_replace(json_text, rf'\G((?:[^"\s]++|{_STRING_TOKEN})*+)\s+', "$1")


def drop_null_fields(compact_text: Column) -> Column:
    """Remove null fields at any depth from compact JSON text. Null array elements are kept."""

    def strip_nulls(text: Column) -> Column:
        without_nulls = regexp_replace(
            text, rf"{_STRING_TOKEN}:null,?|({_STRING_TOKEN})", "$1"
        )
        cleaned = regexp_replace(without_nulls, rf"({_STRING_TOKEN})|,(?=\}})", "$1")
        return when(text.contains(":null"), cleaned).otherwise(text)

    return evaluate_once(compact_text, strip_nulls)


def quoted(text: Column | str) -> Column:
    """Encode text as a JSON string literal. SQL null becomes JSON ``null``."""
    return btrim(to_json(array(text)), lit("[]"))


def build_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialized field values. SQL nulls are omitted."""
    pairs = (concat(lit(f"{json.dumps(name)}:"), text) for name, text in fields.items())
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def merge_objects(base: Column, extra: Column) -> Column:
    """Append the fields of ``extra`` to ``base``, which must be a non-empty compact JSON object."""
    suffix = regexp_replace(regexp_replace(extra, r'\A\{"', ',"'), r"\A\{", "")
    return concat(regexp_replace(base, r"\}\z", ""), suffix)
