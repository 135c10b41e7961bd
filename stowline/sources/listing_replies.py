"""Decode raw JSON folder listings into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from stowline.functions import jsontext
from stowline.functions.outcomes import first_matching_label, is_http_success
from stowline.functions.times import tstamp_nanos
from stowline.operators.events import is_folder

# The record schema. A record also requires an ``objectpolicy``, which may be any JSON value.
REQUIRED_FIELDS = {
    "oid": "STRING",
    "parentoid": "STRING",
    "name": "STRING",
    "action": "STRING",
    "tstamp": "STRING",
}
OPTIONAL_FIELDS = {"size": "BIGINT", "isfile": "BOOLEAN", "isdir": "BOOLEAN"}
RECORD_COLUMNS = (
    "oid parentoid name action time_ns size is_folder security_label".split()
)


def _matches_schema(record: Column) -> Column:
    is_valid = jsontext.get_field(record, "objectpolicy").isNotNull() & isnotnull(
        "time_ns"
    )
    for name in REQUIRED_FIELDS:
        is_valid &= isnotnull(name)
    for name in OPTIONAL_FIELDS:
        is_valid &= isnotnull(name) | jsontext.get_field(record, name).isNull()
    return is_valid


def with_record_columns(elements: DataFrame) -> DataFrame:
    """Validate each variant ``record``, adding ``fits`` and ``RECORD_COLUMNS`` (null if invalid)."""
    record = col("record")
    fields = {
        name: jsontext.get_typed_field(record, name, sql_type)
        for name, sql_type in {**REQUIRED_FIELDS, **OPTIONAL_FIELDS}.items()
    }
    derived_columns = {
        "time_ns": tstamp_nanos(col("tstamp")),
        "is_folder": is_folder(),
        "security_label": jsontext.banner(jsontext.get_field(record, "security"))[
            "label"
        ],
    }
    typed_df = elements.withColumns(fields).withColumns(derived_columns)
    typed_df = typed_df.withColumn("fits", _matches_schema(record))
    return typed_df.withColumns(
        {name: when(col("fits"), col(name)) for name in RECORD_COLUMNS}
    )


def _with_position(position: Column, record: Column) -> Column:
    return struct(position.alias("position"), record.alias("record"))


def decode_listings(responses: DataFrame) -> DataFrame:
    """Return one row per listed record, or one at ``position`` 0 for a failed call or bad body.

    Elements are decoded independently, so a malformed one does not affect the others. A row whose
    ``status`` is not ``ok`` has null record columns and keeps its text in ``raw``.
    """
    is_success = is_http_success(col("status_code"))
    record = col("record")
    position = col("position")
    elements = when(is_success, jsontext.parse("body").try_cast("array<variant>"))
    indexed = transform(
        elements, lambda element, index: _with_position(index + 1, element)
    )
    placeholder = array(_with_position(lit(0), lit(None).cast("variant")))
    status = first_matching_label(
        {"call_failed": ~is_success, "bad_body": position == 0, "ok": col("fits")},
        "bad_record",
    )
    exploded_df = (
        responses.withColumn("elements", indexed)
        .withColumn("body", when(isnull("elements"), col("body")))
        .select(
            "call_id", "status_code", "body", inline(coalesce("elements", placeholder))
        )
    )
    return with_record_columns(exploded_df).select(
        "call_id",
        position.cast("bigint").alias("position"),
        status.alias("status"),
        *RECORD_COLUMNS,
        when(~col("fits"), coalesce("body", jsontext.serialize(record))).alias("raw"),
    )
