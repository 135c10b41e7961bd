"""CSV reports with one line per processed file, partitioned by target and route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    replace,
    when,
)

from stowline.functions.attributes import get_attribute
from stowline.functions.paths import ensure_trailing_slash, strip_leading_slash
from stowline.sinks.outputs import Table

REPORTS = Table(
    "reports",
    """logdate timestamp, file string, size string, uuid string, splitpart string,
    originalfilename string, target string, route string""",
    partition_by=("target", "route"),
    format="csv",
    # RFC 4180 quoting. Preserves commas, quotes, line breaks and surrounding spaces in filenames.
    options={
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

# Sentinel part number for a file that went through the split step without being split.
NOT_SPLIT = "-1"


def format_report_path(folder: Column, filename: Column | str) -> Column:
    """Join a folder and filename into the path shown in reports."""
    normalized_folder = replace(ensure_trailing_slash(folder), lit("//"), lit("/"))
    return concat(normalized_folder, strip_leading_slash(filename))


def build_report_lines(
    work_units_df: DataFrame,
    file_path: Column,
    size: Column,
    split_part: Column | None = None,
    original_file: Column | None = None,
) -> DataFrame:
    """Build one report line per row. Requires ``uuid``, ``target`` and ``route`` columns.

    ``split_part`` is null if the file skipped the split step, and empty if that step left it whole.
    """
    part_number = lit(split_part).cast("string")
    is_unsplit = part_number == ""
    return work_units_df.select(
        current_timestamp().alias("logdate"),
        file_path.alias("file"),
        size.cast("string").alias("size"),
        "uuid",
        when(is_unsplit, NOT_SPLIT).otherwise(part_number).alias("splitpart"),
        when(is_unsplit, file_path)
        .when(~is_unsplit, original_file)
        .alias("originalfilename"),
        "target",
        "route",
    )


def build_work_unit_lines(records_df: DataFrame) -> DataFrame:
    """Build a report line for each distinct work unit that has a filename."""
    empty_string = lit("")
    base_dir = ensure_trailing_slash(
        coalesce(get_attribute("baseOutputDirectory"), empty_string)
    )
    folder = coalesce(
        get_attribute("absolute.path"), concat_ws("", base_dir, get_attribute("path"))
    )
    work_units_df = records_df.filter(get_attribute("filename").isNotNull()).select(
        "uuid",
        "target",
        "route",
        format_report_path(folder, get_attribute("filename")).alias("file"),
        get_attribute("file.size").alias("size"),
        get_attribute("split.part").alias("part"),
        get_attribute("split.originalfilename").alias("original"),
    )
    return build_report_lines(
        work_units_df.distinct(), *map(col, ("file", "size", "part", "original"))
    )
