"""Folder queries: path resolution, folder creation and tree validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions.paths import drop_leading_segments, join_segments
from stowline.operators import folders, lookups, tree
from stowline.operators.events import get_live_files, get_live_folders, get_live_objects
from stowline.plans.folders import create_folders, look_up_files
from stowline.plans.tree_snapshot import TreeSnapshot
from stowline.queries.deployment import (
    BOTH,
    LOCAL,
    WEEKLY_RUNS,
    is_in_run_window,
    get_distinct_files,
    get_local_namespace,
    new_output_dir,
)
from stowline.sinks.path_index import PathIndex
from stowline.sources.tables import Tables
from stowline.targets import Targets


def _get_destinations(tables: Tables, targets: Targets, *columns: str) -> DataFrame:
    files = get_distinct_files(tables, "user_dn", "path", *columns)
    destinations = folders.with_destinations(files, tables.store_users, targets)
    return destinations.dropna(subset=["user_folder", "path"])


def _build_targets_and_index(
    tables: Tables, names: Sequence[str]
) -> tuple[Targets, folders.FolderIndex]:
    targets = Targets.load(tables.store_targets, names)
    return targets, folders.FolderIndex(
        get_live_folders(tables.store_events), targets.namespaces
    )


def _with_user_paths(folder_plan: DataFrame) -> DataFrame:
    sub_path = join_segments(drop_leading_segments("prefix", 1))
    return folder_plan.withColumns(
        {"user_folder": col("prefix")[0], "sub_path": sub_path}
    )


def path_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source folder prefixes with their direct and recursive file counts."""
    return folders.count_by_prefix(get_distinct_files(Tables(spark, data_dir), "path"))


def resolve_user_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's folder per instance as found, missing, or unnamed in the profile."""
    tables = Tables(spark, data_dir)
    targets = Targets.load(tables.store_targets)
    return folders.find_user_folders(
        tables.store_users, targets, get_live_folders(tables.store_events)
    )


def resolve_existing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest existing prefix of each source file's destination on the local instance."""
    tables = Tables(spark, data_dir)
    targets, index = _build_targets_and_index(tables, [LOCAL])
    resolved = folders.with_path_resolution(_get_destinations(tables, targets), index)
    return resolved.select("file_id", "needed", "found", "deepest_oid", "missing_name")


def ensure_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create each distinct local folder required by the source files."""
    tables = Tables(spark, data_dir)
    required = create_folders(
        tables.store, tables.source_files, [LOCAL], new_output_dir(spark)
    )
    return _with_user_paths(required).select(
        "user_folder",
        "sub_path",
        "depth",
        "existing_oid",
        "created",
        "oid",
        "parentoid",
    )


def new_folder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-specific policy and banner for each missing folder on both instances."""
    tables = Tables(spark, data_dir)
    targets, index = _build_targets_and_index(tables, BOTH)
    missing = folders.plan_required_folders(
        _get_destinations(tables, targets), index
    ).filter("created")
    return _with_user_paths(folders.with_folder_settings(missing, targets)).select(
        "target", "user_folder", "sub_path", "level", *folders.FOLDER_SETTINGS
    )


def folder_access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the pipeline's create and read permissions along each file's destination path."""
    tables = Tables(spark, data_dir)
    targets, index = _build_targets_and_index(tables, [LOCAL])
    return folders.with_access_check(_get_destinations(tables, targets), index).select(
        "file_id",
        "allowed",
        "blocking",
        "blocked_oid",
        "blocked_depth",
        "missing_rights",
    )


def lookup_file_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each source file's path on the local instance. A missing object is not an error."""
    tables = Tables(spark, data_dir)
    return look_up_files(
        tables.store, tables.source_files, [LOCAL], new_output_dir(spark)
    ).select(
        "file_id",
        "lookup_path",
        "status_code",
        "oid",
        "is_folder",
        "size",
        "mimetype",
        "time_ns",
    )


def audit_stored_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored properties of each file found locally and any diffs from its source."""
    tables = Tables(spark, data_dir)
    targets, index = _build_targets_and_index(tables, [LOCAL])
    destinations = _get_destinations(tables, targets, "filename")
    results = lookups.with_properties(
        destinations, index, get_live_objects(tables.store_events)
    )
    return lookups.with_differences(
        results.filter("status_code = 200"), tables.source_files
    ).select(
        "file_id",
        "oid",
        "objectpolicy",
        "originalobjectpolicy",
        "custom",
        "sha256plain",
        "security_label",
        "props",
        "differences",
    )


def build_property_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized, encoded properties URL for each source file on the local instance."""
    tables = Tables(spark, data_dir)
    targets = Targets.load(tables.store_targets, [LOCAL])
    file_urls = lookups.with_property_urls(
        _get_destinations(tables, targets, "filename"), targets
    )
    return file_urls.select("file_id", "clean_path", "props_url")


def folder_tree_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's full path, or the broken link or cycle that makes it unreachable."""
    tables = Tables(spark, data_dir)
    namespaces = Targets.load(tables.store_targets).namespaces
    return tree.check_tree_integrity(get_live_folders(tables.store_events), namespaces)


def folder_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file, folder and byte counts over each local folder's subtree."""
    tables = Tables(spark, data_dir)
    events = tables.store_events
    return tree.usage(
        get_live_folders(events), get_live_files(events), get_local_namespace(tables)
    )


def duplicate_sibling_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that are unreachable by path because an older sibling has the same name."""
    events = Tables(spark, data_dir).store_events
    return folders.find_shadowed_folders(
        get_live_folders(events), get_live_objects(events)
    )


def maintain_path_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the local path index incrementally over four weekly runs and return its changes."""
    tables = Tables(spark, data_dir)
    index = PathIndex(spark, new_output_dir(spark), get_local_namespace(tables))
    for run in WEEKLY_RUNS:
        index.update(
            tables.store_events.filter(is_in_run_window(run, "arrived_at")), run.number
        )
    return index.changes()


def label_folder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the local tree for subtree range scans and return folder labels and totals."""
    tables = Tables(spark, data_dir)
    snapshot = TreeSnapshot(spark, new_output_dir(spark))
    snapshot.take(tables.store_events, get_local_namespace(tables))
    return snapshot.folders()
