"""Piece set completeness checks and cleanup for files on the flows' staging disks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    when,
)

from stowline.functions.identifiers import (
    MAX_PARTS,
    TERMINATOR,
    is_part_name,
    piece_number,
)
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import drop_leading_segments, segments, join_segments
from stowline.functions.text import null_if_empty
from stowline.operators.folders import explode_prefixes
from stowline.operators.skew import first_per_key

# All pieces of a file are staged in the same folder.
SET_KEY = ["base_dir", "path"]
FILE_KEY = [*SET_KEY, "filename"]


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each file, since the staging disk rejects later ones."""
    return first_per_key(deliveries, FILE_KEY, ["arrived_at", "entry_id"])


def get_piece_deliveries(staged_files: DataFrame) -> DataFrame:
    """Return piece and terminator deliveries with their ``length`` and a ``damaged`` flag.

    Content is validated here, before any shuffle, so steps that only count never shuffle it.
    """
    length = octet_length("content")
    is_intact = length == coalesce("file_size", length)
    pieces = staged_files.filter(is_part_name(col("filename")))
    return pieces.withColumns(
        {"length": length, "damaged": ~is_intact.eqNullSafe(True)}
    )


def classify_piece_sets(pieces: DataFrame) -> DataFrame:
    """Return one row per set of deduplicated pieces, with its ``status`` and supporting counts.

    The ``expected`` piece count comes from the terminator. ``completed_at`` is the latest arrival
    among the expected pieces and the terminator. Set size is bounded by the 26^3 piece names.
    """
    is_terminator = col("filename") == TERMINATOR
    total_parts = col("totalparts").cast("bigint")
    declared_count = when(
        is_terminator & total_parts.between(2, MAX_PARTS + 1), total_parts - 1
    )
    expected = col("expected")
    is_required = piece_number("filename") <= expected
    set_counts = (
        pieces.withColumn(
            "expected", F.max(declared_count).over(Window.partitionBy(*SET_KEY))
        )
        .groupBy(*SET_KEY, "expected")
        .agg(
            bool_or(is_terminator).alias("terminated"),
            count_if(~is_terminator).alias("present"),
            count_if(is_required).alias("arrived"),
            count_if(is_required & col("damaged")).alias("damaged"),
            F.min("arrived_at").alias("started_at"),
            F.max(when(is_required | is_terminator, col("arrived_at"))).alias(
                "completed_at"
            ),
        )
    )
    status = first_matching_label(
        {
            "no_terminator": ~col("terminated"),
            "bad_total": expected.isNull(),
            "missing": col("arrived") < expected,
            "damaged": col("damaged") > 0,
        },
        "complete",
    )
    return set_counts.select(
        *SET_KEY,
        status.alias("status"),
        "present",
        "expected",
        (expected - col("arrived")).alias("missing"),
        when(expected.isNotNull(), col("damaged")).alias("damaged"),
        when(expected.isNotNull(), col("present") - col("arrived")).alias("surplus"),
        "started_at",
        "completed_at",
    )


def with_cleanup_decisions(staged_files: DataFrame, temporary_root: str) -> DataFrame:
    """Deduplicate staged files and add ``folder``, a cleanup ``decision`` and ``freed_bytes``.

    Only loaded pieces under the temporary root are marked ``remove``. The root is compared segment
    by segment, so neither a similar prefix nor ``..`` can escape it.
    """
    root_segments = segments(lit(temporary_root))
    folder_segments = col("folder_names")
    is_under_root = (
        F.slice(folder_segments, 1, array_size(root_segments)) == root_segments
    ) & ~array_contains(folder_segments, "..")
    decision = first_matching_label(
        {
            "outside": ~is_under_root,
            "not_a_piece": null_if_empty("splitpart").isNull(),
            "remove": col("loaded"),
        },
        "waiting",
    )
    should_remove = col("decision") == "remove"
    freed_bytes = coalesce(when(should_remove, octet_length("content")), lit(0))
    return deduplicate_deliveries(
        staged_files.withColumn(
            "folder_names", concat(segments("base_dir"), segments("path"))
        )
        .withColumns({"folder": join_segments(folder_segments), "decision": decision})
        .withColumns(
            {
                "freed_bytes": freed_bytes.cast("bigint"),
                "content": when(~should_remove, col("content")),
            }
        )
    )


def find_emptied_folders(staged_files: DataFrame, temporary_root: str) -> DataFrame:
    """Return the folders under the temporary root whose subtrees have no files after cleanup."""
    root_segments = segments(lit(temporary_root))
    should_remove = col("decision") == "remove"
    folder_counts = (
        with_cleanup_decisions(staged_files, temporary_root)
        .filter(col("decision") != "outside")
        .groupBy(
            drop_leading_segments("folder_names", array_size(root_segments)).alias(
                "names"
            )
        )
        .agg(
            count_if(should_remove).alias("removed"),
            count_if(~should_remove).alias("left"),
        )
    )
    return (
        explode_prefixes(folder_counts, "names")
        .groupBy(join_segments(root_segments, "prefix").alias("folder"), "depth")
        .agg(F.sum("removed").alias("removed_files"), F.sum("left").alias("left"))
        .filter(col("left") == 0)
        .drop("left")
    )
