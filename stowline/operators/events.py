"""Derive current object state from the store's event log.

An event is *valid* if it has an object id and a parseable timestamp. An object's state is given by
its *latest* event: the valid one with the greatest timestamp and event id, regardless of arrival
order. The object is *live* if that event is a create or an update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, sha2, when

from stowline.functions.outcomes import first_matching_label
from stowline.functions.text import digests_equal
from stowline.functions.times import (
    pushdown_since_filter,
    nanos_to_timestamp,
    tstamp_nanos,
    utc_day,
)
from stowline.operators.skew import first_per_key, narrow_to, with_neighbours
from stowline.sources.ranges import content_digests
from stowline.workspace import materialize

LIVE_ACTIONS = ("C", "U")


def is_live() -> Column:
    """Return whether an event is a create or an update."""
    return col("action").isin(*LIVE_ACTIONS)


def is_folder() -> Column:
    """Return whether an event refers to a folder, meaning anything not unambiguously a file."""
    return ~col("isfile").eqNullSafe(True) | col("isdir").eqNullSafe(True)


def classify_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, adding a ``copies`` count, validation ``status`` and parsed timestamp."""
    time_ns = tstamp_nanos(col("tstamp"))
    status = first_matching_label(
        {
            "no_oid": col("oid").isNull(),
            "no_time": col("tstamp").isNull(),
            "bad_time": time_ns.isNull(),
        },
        "ok",
    )
    return (
        events.groupBy(*events.columns)
        .agg(count("*").alias("copies"))
        .withColumns(
            {"status": status, "time_ns": when(col("oid").isNotNull(), time_ns)}
        )
        .withColumns(
            {
                "event_day": utc_day(nanos_to_timestamp("time_ns")),
                "is_folder": is_folder(),
                "listable": is_live(),
            }
        )
    )


def is_valid() -> Column:
    """Return whether an event has an object id and a parseable timestamp."""
    return col("oid").isNotNull() & tstamp_nanos(col("tstamp")).isNotNull()


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return valid events with their timestamp in ``time_ns``. Duplicates are retained."""
    return events.filter(is_valid()).withColumn("time_ns", tstamp_nanos(col("tstamp")))


def filter_events_as_of(events: DataFrame, time_ns: int) -> DataFrame:
    """Return events written at or before ``time_ns``, for building a point-in-time snapshot."""
    return events.filter(tstamp_nanos(col("tstamp")) <= time_ns)


def get_object_histories(events: DataFrame, condition: Column) -> DataFrame:
    """Return all events for objects with at least one event matching ``condition``.

    The ids are materialized first so Spark knows their size and can avoid shuffling the log.
    """
    matching_oids = materialize(
        events.filter(condition).select("oid").distinct(), "objects"
    )
    return events.join(matching_oids, "oid", "left_semi")


def get_latest_per_object(events: DataFrame) -> DataFrame:
    """Return the latest event for each object. The input must have a ``time_ns`` column."""
    return first_per_key(events, ["oid"], [desc("time_ns"), desc("event_id")])


def get_live_objects(events: DataFrame, since_ns: int = 0) -> DataFrame:
    """Return the latest event of each live file and folder last written at or after ``since_ns``.

    An older event never supersedes a newer one, so the time filter is pushed down to the scan.
    """
    valid_events = filter_valid_events(events)
    if since_ns > 0:
        valid_events = valid_events.filter(
            pushdown_since_filter(col("tstamp"), since_ns)
        )
        valid_events = valid_events.filter(col("time_ns") >= since_ns)
    return get_latest_per_object(valid_events).filter(is_live())


def get_live_files(events: DataFrame, since_ns: int = 0) -> DataFrame:
    """Return the files from ``get_live_objects``."""
    return get_live_objects(events, since_ns).filter(~is_folder())


def get_live_folders(events: DataFrame) -> DataFrame:
    """Return the folders from ``get_live_objects``.

    Events for objects that were never folders are dropped before the shuffle.
    """
    return get_live_objects(
        narrow_to(events, events.filter(is_folder()), "oid")
    ).filter(is_folder())


def get_file_changes(events: DataFrame) -> DataFrame:
    """Return all valid file creates and updates, including superseded ones. Supports streaming."""
    return filter_valid_events(events).filter(is_live() & ~is_folder())


def build_version_history(events: DataFrame) -> DataFrame:
    """Return each object's numbered versions with validity intervals and change flags."""
    versions = (
        filter_valid_events(events)
        .select(
            "oid",
            "time_ns",
            "event_id",
            "action",
            "name",
            "parentoid",
            "sha256plain",
            sha2("objectpolicy", 256).alias("policy_hash"),
        )
        .distinct()
    )
    previous = col("previous")

    def has_changed(column: str) -> Column:
        return previous.isNotNull() & ~previous[column].eqNullSafe(col(column))

    content_changed = ~digests_equal("sha256plain", previous["sha256plain"])
    return with_neighbours(versions, "oid", ["time_ns", "event_id"]).select(
        "oid",
        col("position").alias("version"),
        "event_id",
        "action",
        col("time_ns").alias("from_ns"),
        col("next.time_ns").alias("to_ns"),
        has_changed("name").alias("renamed"),
        has_changed("parentoid").alias("moved"),
        has_changed("policy_hash").alias("policy_changed"),
        coalesce(content_changed, lit(False)).alias("content_changed"),
    )


def verify_content(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Validate stored content against each live file's size and hash, and flag unreferenced blobs.

    Single-row content is hashed in the task that reads it. Blobs with a ``block`` column are
    sorted first, and a missing or duplicate block causes a mismatch.
    """
    expected = files.select("oid", "size", "sha256plain", lit(True).alias("live"))
    actual = content_digests(blobs, "oid").toDF("oid", "actual_size", "actual_sha256")
    status = first_matching_label(
        {
            "unreferenced": col("live").isNull(),
            "no_content": col("actual_size").isNull(),
            "size_mismatch": col("size") != col("actual_size"),
            "no_hash": col("sha256plain").isNull(),
            "hash_mismatch": ~digests_equal("sha256plain", "actual_sha256"),
        },
        "ok",
    )
    return expected.join(actual, "oid", "full").select(
        "oid", status.alias("status"), "actual_size", "actual_sha256"
    )
