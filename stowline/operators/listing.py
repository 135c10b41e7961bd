"""List the store's files by directory, with filtering and pagination."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    to_json,
    when,
)

from stowline.errors import SettingsError
from stowline.functions import jsontext
from stowline.functions.paths import folder_path, strip_trailing_slash
from stowline.functions.times import NANOS_PER_SECOND
from stowline.operators.events import (
    get_object_histories,
    get_live_files,
    get_live_folders,
    get_live_objects,
)
from stowline.operators.policies import with_owners
from stowline.operators.skew import top_n_per_key
from stowline.operators.tree import (
    walk_subtree,
    list_files_in_folders,
    paths_below,
    create_start_df,
)
from stowline.workspace import materialize


@dataclass(frozen=True)
class FileFilter:
    """Filter criteria for a file listing. Lower bounds are inclusive, upper bounds exclusive.

    ``name_pattern`` matches anywhere in the name; use ``^`` and ``$`` to anchor it.
    The default matches any name containing a character other than a dot. Times are Unix epoch
    seconds, and a null size is treated as zero.
    """

    name_pattern: str = "[^.]"
    min_epoch_s: int = 0
    max_epoch_s: int | None = None
    min_size: int = 0
    max_size: int | None = None

    @property
    def since_ns(self) -> int:
        """The lower time bound in nanoseconds, used to filter out older events early."""
        return self.min_epoch_s * NANOS_PER_SECOND

    def passes(self) -> Column:
        """Build the filter predicate on a file's ``name``, ``time_ns`` and ``size``."""
        size = coalesce("size", lit(0))
        time_ns = col("time_ns")
        condition = col("name").rlike(self.name_pattern)
        condition &= (time_ns >= self.since_ns) & (size >= self.min_size)
        if self.max_epoch_s is not None:
            condition &= time_ns < self.max_epoch_s * NANOS_PER_SECOND
        if self.max_size is not None:
            condition &= size < self.max_size
        return condition


ALL_FILES = FileFilter(name_pattern="", min_size=-(2**63))


@dataclass(frozen=True)
class Directory:
    """The directory to list: a ``path`` under the folder ``start``, with optional outer slashes.

    A nonexistent directory is treated as empty. A recursive listing descends into a folder only
    if ``path_pattern`` matches within its relative path (``/a/b/``), so a non-matching folder
    prunes its entire subtree.
    """

    start: str | None
    path: str = "/"
    recursive: bool = True
    path_pattern: str | None = None

    @property
    def names(self) -> list[str]:
        """The path segments relative to ``start``."""
        return [name for name in self.path.split("/") if name not in ("", ".")]


def find_matching_files(
    events: DataFrame, file_filter: FileFilter, since_ns: int = 0
) -> DataFrame:
    """Return matching live files from all folders, last written at or after ``since_ns``."""
    files = get_live_files(events, max(since_ns, file_filter.since_ns))
    return files if file_filter == ALL_FILES else files.filter(file_filter.passes())


def find_directory(events: DataFrame, directory: Directory) -> str | None:
    """Resolve a directory to its folder id, or return None if it does not exist."""
    current_oid = directory.start
    path_segments = directory.names
    if not path_segments:
        return current_oid
    folders = get_live_folders(
        get_object_histories(events, col("name").isin(path_segments))
    )
    folders = materialize(
        folders.select("parentoid", "name", "time_ns", "oid"), "directory"
    )
    for name in path_segments:
        children = folders.filter(
            (col("parentoid") == current_oid) & (col("name") == name)
        )
        oldest = children.orderBy("time_ns", "oid").first()
        if oldest is None:
            return None
        current_oid = oldest.oid
    return current_oid


def _traverse_folders(
    events: DataFrame, directory: Directory, folder: str
) -> DataFrame:
    """Return the folders to include in a recursive listing.

    A full namespace is resolved in bulk. Anything smaller is traversed, so the cost scales with
    the subtree visited.
    """
    folders = get_live_folders(events).select("oid", "parentoid", "name")
    if directory.path_pattern is not None:
        pattern = directory.path_pattern
        return walk_subtree(
            folders,
            folder,
            lambda path_segments: folder_path(path_segments).rlike(pattern),
        )
    if folder != directory.start:
        return walk_subtree(folders, folder)
    return paths_below(folders, create_start_df(events.sparkSession, folder))


def list_directory(
    events: DataFrame,
    directory: Directory,
    file_filter: FileFilter = ALL_FILES,
    since_ns: int = 0,
) -> DataFrame:
    """Apply ``find_matching_files`` to a directory, adding ``relative_path`` and ``depth``."""
    folder = find_directory(events, directory)
    if folder is None or not directory.recursive:
        is_direct_child = col("parentoid") == folder
        files = find_matching_files(
            get_object_histories(events, is_direct_child), file_filter, since_ns
        ).filter(is_direct_child)
        return files.withColumns(
            {"relative_path": lit("/"), "depth": lit(0).cast("bigint")}
        )
    visited_folders = _traverse_folders(events, directory, folder)
    return list_files_in_folders(
        visited_folders, find_matching_files(events, file_filter, since_ns)
    )


def get_next_page(events: DataFrame, cursor: str, page_size: int) -> DataFrame:
    """Return each folder's oldest live entries after a hex timestamp, and a ``remaining`` count."""
    if not re.fullmatch("[0-9a-fA-F]{1,16}", cursor) or int(cursor, 16) >= 2**63:
        raise SettingsError(f"the cursor {cursor!r} is no time stamp")
    cursor_ns = int(cursor, 16)
    after_cursor = get_live_objects(events, cursor_ns).filter(
        col("time_ns") > cursor_ns
    )
    remaining_counts = after_cursor.groupBy("parentoid").agg(
        greatest(count("*") - page_size, lit(0)).alias("remaining")
    )
    pages = top_n_per_key(after_cursor, ["parentoid"], ["time_ns", "oid"], page_size)
    return pages.join(remaining_counts, "parentoid")


def build_listing_attributes(
    files: DataFrame, root_url: str | None, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the fifteen string attributes passed downstream."""
    base_url = strip_trailing_slash(lit(root_url))
    policy_is_json = col("well_formed") | jsontext.is_json("objectpolicy")
    return with_owners(files).select(
        *passthrough_cols,
        "oid",
        col("name").alias("filename"),
        col("relative_path").alias("path"),
        col("owner").alias("file_owner"),
        col("size").cast("string").alias("file_size"),
        col("tstamp").alias("creation_time"),
        col("tstamp").alias("last_modified_time"),
        col("mimetype").alias("mime_type"),
        concat(base_url, lit("/stream/"), "oid").alias("file_url"),
        "parentoid",
        when(policy_is_json, jsontext.compact("objectpolicy")).alias("objectpolicy"),
        "originalobjectpolicy",
        to_json(jsontext.complete_banner(col("security"))).alias("security"),
        when(jsontext.is_json("custom"), jsontext.compact("custom")).alias("custom"),
        col("sha256plain").alias("sha256"),
    )
