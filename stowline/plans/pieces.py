"""Jobs that split files into pieces, reassemble them, and clean up staged pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)

from stowline.functions.identifiers import piece_number
from stowline.functions.paths import (
    parent_segments,
    folder_path,
    last_segment,
    segments,
    join_segments,
)
from stowline.functions.sizes import byte_count
from stowline.operators.buckets import listed_versions
from stowline.operators.ranges import (
    SplitSettings,
    plan_ranges,
    split_content,
    with_content,
)
from stowline.operators.staging import (
    SET_KEY,
    deduplicate_deliveries,
    classify_piece_sets,
    get_piece_deliveries,
    with_cleanup_decisions,
)
from stowline.sinks.files import (
    SEGMENTED_FROM,
    digest_joined,
    with_locations,
    write_joined,
)
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.routing import AUDIT, QUARANTINE
from stowline.workspace import materialize

RANGES = Table("ranges")
PIECES = Table("pieces")
UNSPLIT = Table("unsplit")
JOINED = Table("joined")
HELD_PIECES = Table("held_pieces")
STORED = Table("stored")
REMAINING = Table("remaining")
REMOVED = Table("removed")

_DEFAULT_SPLITTING = SplitSettings()


def plan_fetches(
    bucket_objects: DataFrame,
    output: str,
    split_settings: SplitSettings = _DEFAULT_SPLITTING,
) -> DataFrame:
    """Write and return the byte ranges of every listed version, preserving the listing's columns.

    Versions whose size is unparseable, is too large or requires too many pieces are quarantined.
    """
    length = col("file_size")
    versions = listed_versions(bucket_objects).withColumn(
        "reason", split_settings.refusal(length)
    )
    is_valid = isnull("reason")
    ranges = plan_ranges(versions, when(is_valid, length), split_settings.piece_bytes)
    table_name = when(is_valid, RANGES.name).otherwise(QUARANTINE.name)
    job_output = JobOutput(ranges.sparkSession, output)
    return (
        job_output.distribute(ranges, table_name, [RANGES, QUARANTINE])
        .filter(is_valid)
        .drop("reason")
    )


def split_files(
    files: DataFrame, output: str, split_settings: SplitSettings = _DEFAULT_SPLITTING
) -> DataFrame:
    """Split large files into pieces, preserving all file columns, and return the pieces.

    Small files are written unsplit to a separate table. Files that cannot be split are quarantined
    without their content.
    """
    length = byte_count("content")
    piece_path = concat("path", "filename")
    reason = coalesce(
        when(length.isNull(), "no_content"),
        split_settings.refusal(length),
        when((length > split_settings.piece_bytes) & piece_path.isNull(), "no_place"),
    )
    content = when(reason.isNull(), col("content"))
    validated = files.withColumns({"reason": reason, "content": content})
    pieces = split_content(
        validated.dropDuplicates(["file_id"]), split_settings.piece_bytes
    ).withColumns(
        {
            "piece_path": piece_path,
            "original_filename": concat_ws("", "absolute_path", "filename"),
            "size": length,
            "sha256": sha2("content", 256),
        }
    )
    table_name = (
        when(isnotnull("reason"), QUARANTINE.name)
        .when(col("piece") > 0, PIECES.name)
        .otherwise(UNSPLIT.name)
    )
    job_output = JobOutput(files.sparkSession, output)
    return job_output.distribute(
        pieces, table_name, [PIECES, UNSPLIT, QUARANTINE]
    ).filter("piece > 0")


def reassemble_sets(
    piece_sets: DataFrame,
    pieces: DataFrame,
    contents: DataFrame,
    root: str,
    existing_locations: DataFrame | None = None,
    segmented_from: int = SEGMENTED_FROM,
) -> DataFrame:
    """Reassemble complete piece sets into files under ``root``, by base directory and path.

    ``piece_sets`` comes from ``classify_piece_sets``, ``pieces`` holds the first delivery of each
    piece, and ``contents`` holds their content keyed by ``entry_id``. Files that could not be
    written have a non-null ``error``.
    """
    path_parts = segments("path")
    locations = with_locations(
        piece_sets,
        SET_KEY,
        join_segments(segments("base_dir"), path_parts),
        root,
        existing_locations,
    )
    plan = materialize(
        pieces.select(
            *SET_KEY, "entry_id", "length", piece_number("filename").alias("position")
        )
        .join(locations, SET_KEY)
        .filter(col("position") <= col("expected")),
        "joining",
    )
    written = write_joined(
        with_content(plan, contents, "entry_id"), plan, root, segmented_from
    )
    return written.join(plan.filter(col("position") == 1), "location").select(
        *SET_KEY,
        last_segment(path_parts).alias("filename"),
        folder_path(parent_segments(path_parts)).alias("joined_path"),
        col("expected").alias("pieces"),
        "size",
        "sha256",
        "completed_at",
        "location",
        "renamed",
        "error",
        "blocks",
    )


def with_reassembly_status(piece_sets: DataFrame) -> DataFrame:
    """Mark complete piece sets as ``no_name`` if their path has no segment to use as a filename."""
    has_no_name = (col("status") == "complete") & (array_size(segments("path")) == 0)
    return piece_sets.withColumn(
        "status", when(has_no_name, "no_name").otherwise(col("status"))
    )


def reassemble_pieces(
    staged: DataFrame, output: str, segmented_from: int = SEGMENTED_FROM
) -> DataFrame:
    """Reassemble every complete piece set under ``<output>/files`` and return the resulting files.

    Piece counts are checked before reassembly. Sets that are not complete or fail to write are
    quarantined, and their pieces are retained so that a later run can finish them. Files that had
    to be renamed are recorded in the audit table. A file of at least ``segmented_from`` bytes is
    written by multiple tasks and has ``blocks`` for ``check_blocks``.
    """
    job_output = JobOutput(staged.sparkSession, output)
    deliveries = get_piece_deliveries(staged)
    pieces = deduplicate_deliveries(deliveries.drop("content"))
    piece_sets = materialize(
        with_reassembly_status(classify_piece_sets(pieces)), "sets"
    )
    is_complete = col("status") == "complete"
    existing_locations = None
    if job_output.batches(JOINED):
        existing_locations = (
            job_output.read(JOINED).select(*SET_KEY, "location").distinct()
        )
    root = job_output.files_path
    written = reassemble_sets(
        piece_sets.filter(is_complete),
        pieces,
        deliveries,
        root,
        existing_locations,
        segmented_from,
    )
    errors = written.filter(isnotnull("error")).select(*SET_KEY, "error")
    failed_sets = piece_sets.join(errors, SET_KEY).withColumn(
        "status", lit("write_failed")
    )
    pending_sets = piece_sets.filter(~is_complete).unionByName(
        failed_sets, allowMissingColumns=True
    )
    reassembled, *_ = job_output.append(
        (JOINED, written.filter(isnull("error")).drop("error")),
        (AUDIT, written.filter("renamed")),
        (QUARANTINE, pending_sets),
        (
            HELD_PIECES,
            deliveries.drop("length", "damaged").join(
                pending_sets, SET_KEY, "left_semi"
            ),
        ),
    )
    return reassembled


def verify_round_trip(
    files: DataFrame, output: str, split_settings: SplitSettings
) -> DataFrame:
    """Store each file, splitting large ones, then restore it and report whether it is ``intact``.

    The restore step uses only the stored objects and their names.
    """
    length = byte_count("content")
    valid_files = files.select("file_id", "content").filter(
        split_settings.refusal(length).isNull()
    )
    pieces = split_content(
        valid_files.dropDuplicates(["file_id"]), split_settings.piece_bytes
    )
    objects = pieces.select("file_id", col("piece_name").alias("name"), "content")
    (stored,) = JobOutput(files.sparkSession, output).append((STORED, objects))

    chunks = stored.selectExpr(
        "string(file_id) as location", "name as position", "content"
    )
    restored = digest_joined(chunks).selectExpr(
        "bigint(location) as file_id", "size", "sha256"
    )
    counts = stored.groupBy("file_id").agg(count("*").alias("objects"))
    original_hashes = valid_files.select(
        "file_id", sha2("content", 256).alias("original")
    ).distinct()
    return original_hashes.join(
        counts.join(restored, "file_id"), "file_id", "left"
    ).select(
        "file_id",
        "objects",
        "size",
        "sha256",
        col("sha256").eqNullSafe(col("original")).alias("intact"),
    )


def clear_loaded_pieces(
    staged: DataFrame, temporary_root: str, output: str
) -> DataFrame:
    """Write the remaining and the removed files to separate tables without modifying the input."""
    decisions = with_cleanup_decisions(staged, temporary_root).drop("folder_names")
    table_name = when(col("decision") == "remove", REMOVED.name).otherwise(
        REMAINING.name
    )
    return JobOutput(staged.sparkSession, output).distribute(
        decisions, table_name, [REMAINING, REMOVED]
    )
