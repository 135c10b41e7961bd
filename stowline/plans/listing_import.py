"""Build the catalog of another instance from its JSON listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    make_valid_utf8,
    try_validate_utf8,
    when,
)

from stowline.functions import jsontext
from stowline.operators.skew import first_per_key
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.routing import QUARANTINE
from stowline.sources.directory import list_tree
from stowline.sources.listing_files import (
    BAD_SYNTAX,
    SEGMENT_BYTES,
    TOO_LONG,
    read_array_elements,
)
from stowline.sources.listing_replies import RECORD_COLUMNS, with_record_columns
from stowline.workspace import materialize

LISTED_CATALOG = Table("listed_catalog")

_SEGMENT_KEY = ["location", "segment"]


def _parse_elements(elements: DataFrame) -> DataFrame:
    """Parse each array element independently, keeping the ``raw`` text only for invalid records."""
    text = col("content").cast("string")
    decoded = elements.withColumn("text", try_validate_utf8(text))
    records = with_record_columns(decoded.withColumn("record", jsontext.parse("text")))
    parse_error = when(isnull("record"), BAD_SYNTAX).when(~col("fits"), "bad_record")
    return records.select(
        *(*_SEGMENT_KEY, "index", "offset", *RECORD_COLUMNS),
        coalesce("problem", parse_error).alias("problem"),
        when(~col("fits"), make_valid_utf8(text)).alias("raw"),
    )


def _with_positions(elements: DataFrame) -> DataFrame:
    """Add each element's ``position`` in its file and that of the first syntax error (``breaks``).

    Both are derived from per-segment aggregates, so no task has to process all elements of a file.
    """
    is_syntax_error = ~col("problem").isin("bad_record", TOO_LONG)
    file_window = Window.partitionBy("location")
    segment_stats = (
        elements.groupBy(*_SEGMENT_KEY)
        .agg(
            count("*").alias("rows"),
            F.min(when(is_syntax_error, col("index"))).alias("broken"),
        )
        .withColumn(
            "before", F.sum("rows").over(file_window.orderBy("segment")) - col("rows")
        )
        .withColumn("breaks", F.min(col("before") + col("broken")).over(file_window))
    )
    position = col("before") + col("index")
    return elements.join(segment_stats, _SEGMENT_KEY).withColumn("position", position)


def import_listings(
    spark: SparkSession, input_dir: str, output: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write and return the latest record per object from the listing files under a directory.

    Timestamp ties are broken by the last ``listing`` and ``position``. Each file is imported up to
    its first syntax error, if any, and records from malformed files are marked ``salvaged``.
    Invalid records, each file's first syntax error, apparent records following it (``after_error``)
    and unreadable entries are quarantined with their position and byte offset.
    """
    files = list_tree(spark, input_dir)
    elements = read_array_elements(
        files.filter(isnull("problem")), input_dir, segment_bytes
    )
    elements = _with_positions(materialize(_parse_elements(elements), "elements"))
    is_after_error = (col("position") > col("breaks")).eqNullSafe(True)
    elements = elements.filter(~(is_after_error & isnotnull("problem"))).withColumns(
        {
            "listing": col("location"),
            "salvaged": isnotnull("breaks"),
            "problem": when(is_after_error, "after_error").otherwise(col("problem")),
        }
    )
    records = elements.filter(isnull("problem"))
    records = records.select(
        "oid", "listing", "position", "salvaged", *RECORD_COLUMNS[1:]
    )
    latest = first_per_key(
        records, ["oid"], [*map(desc, ("time_ns", "listing", "position"))]
    )
    rejected = elements.select(
        "listing", "position", "offset", "problem", "oid", "raw"
    ).unionByName(
        files.selectExpr("location as listing", "problem"), allowMissingColumns=True
    )
    catalog, _ = JobOutput(spark, output).append(
        (LISTED_CATALOG, latest), (QUARANTINE, rejected.filter(isnotnull("problem")))
    )
    return catalog
