"""Store listing queries: single-folder, recursive, filtered, paginated and incremental."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.operators import listing
from stowline.operators.events import filter_events_as_of
from stowline.operators.listing import ALL_FILES, Directory, FileFilter
from stowline.plans.incremental import IncrementalListing, Run, count_candidates
from stowline.queries.deployment import (
    LOCAL,
    WEEKLY_RUNS,
    get_local_namespace,
    new_output_dir,
)
from stowline.sources.tables import Tables
from stowline.targets import Targets

INBOX = "/intake@ops.example/imports/current/inbox/"
ENDS_WITH_LETTER_PATTERN = "[a-z]/$"
SMALL_DATA_FILE_FILTER = FileFilter(
    name_pattern="[^.][.](csv|json)",
    min_epoch_s=1_709_856_000,
    max_epoch_s=1_711_065_600,
    max_size=2000,
)
PAGE_CURSOR = "17bcc709021c7b80"
PAGE_SIZE = 20
MIN_SIZE_BY_RUN = (2000, 2000, 100, 100)


def _run_incremental_listing(
    events: DataFrame, runs: Sequence[Run]
) -> IncrementalListing:
    job = IncrementalListing(events.sparkSession, new_output_dir(events.sparkSession))
    for run in runs:
        job.perform(events, run)
    return job


def _get_local_root(tables: Tables) -> tuple[Directory, str | None]:
    targets = Targets.load(tables.store_targets, [LOCAL])
    return Directory(targets.value_of(LOCAL, "namespace_oid")), targets.value_of(
        LOCAL, "root_url"
    )


def list_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the intake inbox, non-recursively."""
    tables = Tables(spark, data_dir)
    inbox = Directory(get_local_namespace(tables), INBOX, recursive=False)
    files = listing.list_directory(tables.store_events, inbox)
    return files.select("oid", "name", "relative_path", "size", "mimetype", "time_ns")


def list_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list all files on the local instance with their folder paths."""
    tables = Tables(spark, data_dir)
    files = listing.list_directory(
        tables.store_events, Directory(get_local_namespace(tables))
    )
    return files.select(
        "oid", "parentoid", "name", "relative_path", "depth", "size", "time_ns"
    )


def list_recursive_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """List local files, traversing only folders whose names end in a lowercase letter."""
    tables = Tables(spark, data_dir)
    pruned_dir = Directory(
        get_local_namespace(tables), path_pattern=ENDS_WITH_LETTER_PATTERN
    )
    files = listing.list_directory(tables.store_events, pruned_dir)
    return files.select("oid", "name", "relative_path", "depth", "size")


def list_tree_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """List local files as of a past timestamp, with their names and paths at that time."""
    tables = Tables(spark, data_dir)
    events_as_of = filter_events_as_of(tables.store_events, int(PAGE_CURSOR, 16))
    files = listing.list_directory(events_as_of, Directory(get_local_namespace(tables)))
    return files.select("oid", "name", "relative_path", "size", "time_ns")


def list_filtered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List small CSV and JSON files across the store, last modified in a fixed two-week window."""
    files = listing.find_matching_files(
        Tables(spark, data_dir).store_events, SMALL_DATA_FILE_FILTER
    )
    return files.select("oid", "parentoid", "name", "size", "time_ns")


def list_page_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's next 20 entries after a timestamp cursor."""
    page = listing.get_next_page(
        Tables(spark, data_dir).store_events, PAGE_CURSOR, PAGE_SIZE
    )
    position = col("position").cast("bigint")
    return page.select("parentoid", position, "oid", "name", "time_ns", "remaining")


def listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List local files matching the default filters as string attributes for downstream steps."""
    tables = Tables(spark, data_dir)
    root_dir, root_url = _get_local_root(tables)
    files = listing.list_directory(tables.store_events, root_dir, FileFilter())
    return listing.build_listing_attributes(files, root_url)


def list_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file events newly listed by each of four weekly incremental runs."""
    listed = _run_incremental_listing(
        Tables(spark, data_dir).store_events, WEEKLY_RUNS
    ).listings()
    return listed.select("run", "oid", "event_id", "name", "time_ns")


def list_tree_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly incremental listing over the local tree and return each file's attributes."""
    tables = Tables(spark, data_dir)
    root_dir, root_url = _get_local_root(tables)
    runs = [
        replace(run, directory=root_dir, file_filter=FileFilter())
        for run in WEEKLY_RUNS
    ]
    listed = _run_incremental_listing(tables.store_events, runs).listed_events(
        tables.store_events
    )
    return listing.build_listing_attributes(listed, root_url, "run")


def listing_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each weekly run's listing counts and saved state (high-water mark, seen IDs)."""
    events = Tables(spark, data_dir).store_events
    summary = _run_incremental_listing(events, WEEKLY_RUNS).summary()
    return summary.join(count_candidates(events, WEEKLY_RUNS), "run").select(
        "run",
        "candidates",
        "listed",
        "listed_bytes",
        "mark_ns",
        "remembered",
        "first_oid",
        "last_oid",
    )


def listing_reset_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly listings with the minimum size lowered halfway, which resets the state."""
    runs = [
        replace(run, file_filter=replace(ALL_FILES, min_size=min_size))
        for run, min_size in zip(WEEKLY_RUNS, MIN_SIZE_BY_RUN, strict=True)
    ]
    listed = _run_incremental_listing(
        Tables(spark, data_dir).store_events, runs
    ).listings()
    is_relisted = col("run") > F.min("run").over(Window.partitionBy("event_id"))
    return listed.select(
        "run", "oid", "event_id", "time_ns", is_relisted.alias("relisted")
    )


def listing_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live files whose current version the weekly runs permanently skipped, with reasons."""
    events = Tables(spark, data_dir).store_events
    return _run_incremental_listing(events, WEEKLY_RUNS).missed_files(
        events, WEEKLY_RUNS
    )
