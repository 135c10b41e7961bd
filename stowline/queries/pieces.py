"""Large-file queries: byte-range planning, splitting, reassembly and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.operators import staging
from stowline.operators.buckets import routes_by_size
from stowline.operators.ranges import SplitSettings
from stowline.plans import pieces
from stowline.queries.deployment import SMALL_SPLIT_SETTINGS, new_output_dir
from stowline.sinks.outputs import JobOutput
from stowline.sinks.segments import check_blocks
from stowline.sources.tables import Tables
from stowline.targets import read_sizes

TEMPORARY_ROOT = "/srv/flow/temp"


def parse_size_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each instance's size settings into bytes, flagging splitter/joiner mismatches."""
    return read_sizes(Tables(spark, data_dir).store_targets)


def route_objects_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bucket objects that each instance's settings would send whole, split or reject."""
    tables = Tables(spark, data_dir)
    return routes_by_size(tables.bucket_objects, tables.store_targets)


def plan_object_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the byte ranges and piece names for fetching each bucket object in 4G pieces."""
    plan = pieces.plan_fetches(
        Tables(spark, data_dir).bucket_objects, new_output_dir(spark)
    )
    return plan.selectExpr(
        "object_id",
        "piece",
        "piece_name as suffix",
        "range_start",
        "range_length",
        "total_pieces",
    )


def split_file_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large source files into named, numbered pieces, with a terminator for each set."""
    files = Tables(spark, data_dir).source_files
    return pieces.split_files(
        files, new_output_dir(spark), SMALL_SPLIT_SETTINGS
    ).select(
        "file_id",
        "piece",
        "total_pieces",
        "piece_name",
        "piece_path",
        "original_filename",
        "file_owner",
        "size",
        "sha256",
    )


def piece_set_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pieces of each staged split file are present and intact."""
    deliveries = staging.get_piece_deliveries(Tables(spark, data_dir).staged_files)
    piece_sets = staging.classify_piece_sets(staging.deduplicate_deliveries(deliveries))
    return piece_sets.drop("started_at", "completed_at")


def join_file_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete piece sets into files on disk."""
    reassembled = pieces.reassemble_pieces(
        Tables(spark, data_dir).staged_files, new_output_dir(spark)
    )
    return reassembled.drop("completed_at", "location", "renamed", "blocks")


def join_files_by_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force the parallel reassembly used for very large files, then read back each block."""
    output = JobOutput(spark, new_output_dir(spark))
    reassembled = pieces.reassemble_pieces(
        Tables(spark, data_dir).staged_files, output.path, segmented_from=0
    )
    blocks = check_blocks(
        reassembled.select(*staging.SET_KEY, "location", "blocks"), output.files_path
    )
    return blocks.drop("location")


def split_join_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, store and reassemble every source file, then compare checksums."""
    settings = SplitSettings(piece_size=SMALL_SPLIT_SETTINGS.piece_size)
    return pieces.verify_round_trip(
        Tables(spark, data_dir).source_files, new_output_dir(spark), settings
    )


def remove_loaded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which temporary pieces can be deleted after loading, and the bytes freed."""
    staged = Tables(spark, data_dir).staged_files
    decisions = pieces.clear_loaded_pieces(
        staged, TEMPORARY_ROOT, new_output_dir(spark)
    )
    return decisions.select("entry_id", "folder", "decision", "freed_bytes")


def prune_empty_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temporary folders left empty after loaded pieces are deleted."""
    return staging.find_emptied_folders(
        Tables(spark, data_dir).staged_files, TEMPORARY_ROOT
    )
