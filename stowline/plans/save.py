"""Save work unit content to a file system, using each unit's path and file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    when,
)

from stowline.functions.attributes import get_attribute
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import segments, join_segments
from stowline.operators.ranges import with_content
from stowline.operators.skew import first_per_key
from stowline.sinks.files import with_locations, write_files
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.routing import AUDIT, QUARANTINE
from stowline.sources.ranges import read_files
from stowline.workspace import materialize

SAVED = Table(
    "saved",
    "uuid string, outcome string, saved_path string, location string, size bigint, sha256 string",
)


def _with_paths(records: DataFrame) -> DataFrame:
    """Return distinct work units with ``saved_path`` and any row-level validation ``refusal``."""
    filename_segments = segments(get_attribute("filename"))
    path_segments = concat(segments(get_attribute("path")), filename_segments)
    path_error = first_matching_label(
        {
            "no_name": array_size(filename_segments) == 0,
            "unsafe": array_contains(path_segments, ".."),
        },
        None,
    )
    return records.select(
        "uuid",
        "logged_at",
        coalesce(path_error, when(isnull("content"), "no_content")).alias("refusal"),
        when(path_error.isNull(), join_segments(path_segments)).alias("saved_path"),
    ).distinct()


def _write_and_read_back(
    to_write: DataFrame, records: DataFrame, existing: DataFrame, root: str
) -> DataFrame:
    destinations = with_locations(
        to_write, ["saved_path"], col("saved_path"), root, existing
    )
    destinations = materialize(destinations, "located")
    written = write_files(with_content(destinations, records, "uuid"), root)
    written = written.select("location", "size", col("error").alias("write_error"))
    error = coalesce("write_error", "error")
    read_back = (
        read_files(destinations.join(written, "location"), root)
        .filter(isnotnull("bytes") | error.isNotNull())
        .select(
            "uuid",
            when(error.isNull(), "saved").otherwise("write_failed").alias("outcome"),
            *("saved_path", "location", col("bytes").alias("size"), "sha256"),
            *("renamed", error.alias("error")),
        )
    )
    return materialize(read_back, "read-back")


def save_work_units(records: DataFrame, output: str) -> DataFrame:
    """Save each work unit's content under ``<output>/files``, and return every unit's outcome.

    A path with a ``..`` segment is rejected as ``unsafe``. On a path conflict, a unit saved by a
    previous run takes precedence, then the earliest logged unit; the rest get the outcome
    ``exists``. ``size`` and ``sha256`` are computed by reading the saved files back. Units that hit
    a file system error are quarantined as ``write_failed``, and renamed files are recorded in the
    audit table.
    """
    job_output = JobOutput(records.sparkSession, output)
    units = materialize(_with_paths(records), "units")
    existing = job_output.read(SAVED).drop("batch")

    candidates = units.filter(isnull("refusal")).join(
        existing, "saved_path", "left_anti"
    )
    to_write = first_per_key(candidates, ["saved_path"], ["logged_at", "uuid"])
    saved_ids = to_write.select("uuid").union(existing.select("uuid"))
    rejected = units.join(saved_ids, "uuid", "left_anti").select(
        "uuid", coalesce("refusal", lit("exists")).alias("outcome"), "saved_path"
    )
    written = _write_and_read_back(to_write, records, existing, job_output.files_path)
    failed = written.filter(isnotnull("error")).select(
        "uuid", "outcome", "saved_path", "error"
    )
    saved, rejected, _ = job_output.append(
        (SAVED, written.filter(isnull("error")).drop("renamed", "error")),
        (QUARANTINE, rejected.unionByName(failed, allowMissingColumns=True)),
        (AUDIT, written.filter("renamed")),
    )
    previously_saved = existing.join(units, "uuid", "left_semi")
    return saved.unionByName(previously_saved).unionByName(
        rejected, allowMissingColumns=True
    )
