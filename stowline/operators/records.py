"""Operators on the work units passed between the steps of a flow.

Each work unit has a ``uuid``, ``attributes``, a ``target`` and a ``route``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    when,
)

from stowline.functions import attributes
from stowline.functions.attributes import get_attribute
from stowline.functions.outcomes import get_error_class, get_error_message
from stowline.functions.sizes import total_bytes
from stowline.functions.text import readable_number
from stowline.functions.times import utc_day

NO_TARGET = "none"


def with_attributes(
    records: DataFrame, updates: Mapping[str, Column | str | None]
) -> DataFrame:
    """Set attributes to constants or expressions; a value of None removes the attribute.

    All expressions are evaluated against the original attributes.
    """
    return records.withColumn(
        "attributes", attributes.update_entries("attributes", updates)
    )


def explode_attributes(records: DataFrame) -> DataFrame:
    """Return one row per work unit and ``attribute``, with its ``value``."""
    entries = attributes.deduplicate_entries(col("attributes"))
    return records.select("uuid", inline(entries).alias("attribute", "value"))


def build_request_headers(
    records: DataFrame, key_pattern: str, configured_headers: Mapping[str, Column | str]
) -> DataFrame:
    """Build the request headers for each work unit.

    Combines the attributes whose key contains a match for ``key_pattern`` with the configured
    headers, which take precedence. A null configured header is sent as an empty string.
    """
    matching_attributes = F.filter(
        "attributes", lambda entry: entry["key"].rlike(key_pattern)
    )
    overrides = {
        name: coalesce(lit(value), lit(""))
        for name, value in configured_headers.items()
    }
    headers = records.withColumn(
        "attributes", attributes.update_entries(matching_attributes, overrides)
    )
    source = when(
        col("attribute").isin(list(configured_headers)), "configured"
    ).otherwise("attribute")
    return explode_attributes(headers).select(
        "uuid", col("attribute").alias("header"), "value", source.alias("source")
    )


def build_audit_entries(records: DataFrame) -> DataFrame:
    """Return each failed work unit with its error class, error message and all attributes."""
    attribute_count = coalesce(array_size("attributes"), lit(0)).cast("bigint")
    return (
        records.filter(col("route") == "failure")
        .withColumn("attributes", attributes.deduplicate_entries(col("attributes")))
        .select(
            "uuid",
            "target",
            get_error_class(col("error")).alias("error_class"),
            get_error_message(col("error")).alias("error_message"),
            attribute_count.alias("attribute_count"),
            attributes.format_entries("attributes").alias("attribute_dump"),
        )
        .distinct()
    )


def aggregate_daily_totals(records: DataFrame) -> DataFrame:
    """Aggregate file, piece and byte totals by UTC day, target and route."""
    is_piece = get_attribute("split.part") != ""
    work_units = records.select(
        "uuid",
        utc_day("logged_at").alias("day"),
        coalesce("target", lit(NO_TARGET)).alias("target"),
        "route",
        is_piece.alias("is_piece"),
        when(is_piece, get_attribute("split.originalfilename")).alias("split_file"),
        readable_number(get_attribute("file.size")).alias("size"),
    ).distinct()
    return work_units.groupBy("day", "target", "route").agg(
        count("*").alias("records"),
        count_if("is_piece").alias("pieces"),
        count_distinct("split_file").alias("split_files"),
        total_bytes(col("size")).alias("total_bytes"),
        count_if(isnull("size")).alias("unknown_sizes"),
    )
