"""Queries over the event log and stored content: loading, merging, history and verification."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stowline.operators import events
from stowline.operators.buckets import latest_versions
from stowline.operators.lookups import pair_user_trees
from stowline.plans.catalog import Catalog, load_events
from stowline.plans.requests import ingest_listings
from stowline.queries.deployment import BOTH, LOCAL, REMOTE, new_output_dir
from stowline.sinks.outputs import JobOutput
from stowline.sources.tables import Tables
from stowline.targets import Targets

FIRST_LOAD_UNTIL = datetime(2024, 3, 15, tzinfo=UTC)


def validate_store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into a typed table, quarantining events without a valid id or timestamp."""
    return load_events(
        Tables(spark, data_dir).store_events, new_output_dir(spark)
    ).select(
        "event_id", "copies", "status", "time_ns", "event_day", "is_folder", "listable"
    )


def merge_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an initial catalog, merge in later events, and return each object's change type."""
    event_log = Tables(spark, data_dir).store_events
    in_initial_load = col("arrived_at") < FIRST_LOAD_UNTIL
    catalog = Catalog(JobOutput(spark, new_output_dir(spark)))
    catalog.merge(event_log.filter(in_initial_load))
    catalog.merge(event_log.filter(~in_initial_load))
    change_type = when(col("changed_in") > 0, col("change")).otherwise("unchanged")
    return (
        catalog.objects()
        .withColumn("change", change_type)
        .drop("is_folder", "changed_in")
    )


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's numbered versions, with their validity intervals and changes."""
    return events.build_version_history(Tables(spark, data_dir).store_events)


def verify_content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify stored content against the declared sizes and hashes, and find orphaned content."""
    tables = Tables(spark, data_dir)
    return events.verify_content(
        events.get_live_files(tables.store_events), tables.store_blobs
    )


def compare_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's files between the local and remote instances."""
    tables = Tables(spark, data_dir)
    targets = Targets.load(tables.store_targets, BOTH)
    objects = events.get_live_objects(tables.store_events)
    return pair_user_trees(
        objects, tables.store_users, targets, LOCAL, REMOTE
    ).selectExpr(
        "user_dn", "path", "left.oid as local_oid", "right.oid as remote_oid", "state"
    )


def read_listing_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON folder listings into typed records, flagging failed calls and bad records."""
    return ingest_listings(
        Tables(spark, data_dir).listing_replies, new_output_dir(spark)
    ).drop("raw")


def list_bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row for the latest version of each object in the bucket listings."""
    return latest_versions(Tables(spark, data_dir).bucket_objects).select(
        "bucket",
        "object_key",
        "object_id",
        "etag",
        "file_size",
        "modified_ms",
        "is_marker",
        "versions",
    )
