"""Streaming jobs, backfilled from the log tables with a restart after each input slice."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from stowline.operators.ranges import NO_SPLITTING
from stowline.plans.upload import UploadSettings
from stowline.queries.deployment import (
    BOTH,
    LOCAL,
    SMALL_SPLIT_SETTINGS,
    new_output_dir,
)
from stowline.sources.tables import Tables
from stowline.sources.uploads import UploadSource, from_landing_table, measured_listing
from stowline.streaming.backlog import Budget, BudgetedUpload, backlog_bytes
from stowline.streaming.changes import ChangeFeed, FolderTotals
from stowline.streaming.listing import FolderWatcher
from stowline.streaming.pieces import EXPIRED, PieceJoiner, StallMonitor
from stowline.streaming.replay import Feed, replay
from stowline.streaming.transfers import DeliveryDeadlineMonitor, ThroughputAggregator
from stowline.streaming.uploads import ContinuousUpload


def _change_feed(tables: Tables) -> Feed:
    columns = (
        "event_id",
        "oid",
        "parentoid",
        "action",
        "tstamp",
        "isfile",
        "isdir",
        "arrived_at",
    )
    return Feed(tables.store_events.select(*columns), "arrived_at")


def stream_upload_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files as they are listed, and count the writes to each path in the catalog."""
    tables = Tables(spark, data_dir)
    job = ContinuousUpload(tables.store, UploadSettings([LOCAL], new_output_dir(spark)))
    replay(job, [Feed(tables.source_files, "listed_at")])
    return job.result().drop("target")


def migrate_within_disk_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all files in pieces, capping in-flight bytes at one eighth of the backlog."""
    tables = Tables(spark, data_dir)
    split_settings = replace(SMALL_SPLIT_SETTINGS, max_size=NO_SPLITTING.max_size)
    settings = UploadSettings([LOCAL], new_output_dir(spark), split_settings)
    listing = measured_listing(tables.source_files)
    budget_bytes = -(-backlog_bytes(tables.store, settings, listing) // 8)

    def build_source(period_filter: Column) -> UploadSource:
        return from_landing_table(tables.source_files.filter(period_filter))

    job = BudgetedUpload(
        tables.store,
        settings,
        build_source,
        Budget(max(budget_bytes, split_settings.piece_bytes)),
    )
    replay(job, [Feed(listing, "listed_at")])
    job.finish()
    columns = "source_id as file_id", "piece", "batch", "store_path", "size", "sha256"
    return job.result().selectExpr(*columns)


def stream_listing_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file events emitted by a watcher with a per-folder high-water mark."""
    job = FolderWatcher(spark, new_output_dir(spark))
    replay(job, [_change_feed(Tables(spark, data_dir))])
    return job.result()


def stream_changes_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated file changes, including those that arrive up to an hour late."""
    job = ChangeFeed(spark, new_output_dir(spark))
    replay(job, [_change_feed(Tables(spark, data_dir))])
    return job.result()


def stream_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-folder file and byte totals across creates, updates, moves and deletes."""
    job = FolderTotals(spark, new_output_dir(spark))
    replay(job, [Feed(Tables(spark, data_dir).store_events, "arrived_at")])
    return job.result()


def stream_join_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each split file as soon as all of its pieces have arrived."""
    job = PieceJoiner(spark, new_output_dir(spark))
    replay(job, [Feed(Tables(spark, data_dir).staged_files, "arrived_at")])
    return job.result().drop("location", "renamed", "blocks", "batch")


def stream_expired_piece_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble split files on arrival and list those that expire a day after the first piece."""
    job = PieceJoiner(spark, new_output_dir(spark), patience=timedelta(days=1))
    replay(job, [Feed(Tables(spark, data_dir).staged_files, "arrived_at")])
    return job.output.read(EXPIRED).drop("batch")


def stream_stalled_piece_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per split file that is still incomplete an hour after its first piece."""
    job = StallMonitor(spark, new_output_dir(spark))
    replay(job, [Feed(Tables(spark, data_dir).staged_files, "arrived_at")])
    return job.result()


def stream_transfer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, failures and delivered bytes by target and hour during a migration."""
    job = ThroughputAggregator(spark, new_output_dir(spark))
    replay(job, [Feed(Tables(spark, data_dir).send_attempts, "logged_at")])
    return job.result()


def stream_delivery_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file was delivered to each instance within an hour of being listed."""
    tables = Tables(spark, data_dir)
    listing_feed = Feed(tables.source_files.select("file_id", "listed_at"), "listed_at")
    job = DeliveryDeadlineMonitor(spark, new_output_dir(spark), BOTH)
    replay(job, [listing_feed, Feed(tables.send_attempts, "logged_at")])
    job.close()
    return job.result()
