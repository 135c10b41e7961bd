"""Resolve paths to folder ids and plan the creation of missing folders.

Names are not unique within a folder, since two writers can create the same one. A name therefore
*resolves* to the oldest live folder with that name, and a path resolves segment by segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from stowline.functions.attributes import get_attribute
from stowline.functions.identifiers import derive_oid
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import (
    drop_leading_segments,
    parent_segments,
    segments,
    join_segments,
)
from stowline.functions.text import null_if_empty
from stowline.operators.skew import first_per_key, lookup_join
from stowline.operators.tree import subtrees
from stowline.targets import Targets
from stowline.workspace import materialize

# Permissions the flow needs on each folder along an upload path: create and read.
UPLOAD_RIGHTS = ("C", "R")
FOLDER_SETTINGS = ("objectpolicy", "originalobjectpolicy", "security")


def get_oldest_per_name(objects: DataFrame) -> DataFrame:
    """Deduplicate objects by parent folder and name, keeping the oldest."""
    return first_per_key(objects, ["parentoid", "name"], ["time_ns", "oid"])


def explode_prefixes(df: DataFrame, segments_col: str) -> DataFrame:
    """Explode each path into one row per ``prefix``, with its ``depth`` and ``name``."""
    exploded = df.select("*", posexplode(segments_col).alias("depth", "name"))
    depth = col("depth") + 1
    return exploded.withColumns(
        {"prefix": F.slice(segments_col, 1, depth), "depth": depth.cast("bigint")}
    )


def _user_folder_names(targets: Targets) -> Column:
    """Build a map from target name to user folder name, based on the user's profile."""
    folder_names = [
        get(get_attribute(row.user_field, "profile"), 0) for row in targets.rows
    ]
    return map_from_arrays(lit(targets.names), array(*folder_names)).cast(
        "map<string, string>"
    )


def pair_users_with_targets(users: DataFrame, targets: Targets) -> DataFrame:
    """Return one row per ``user_dn`` and ``target``, with the ``user_folder`` name or null."""
    return users.select(
        "user_dn", explode(_user_folder_names(targets)).alias("target", "user_folder")
    )


def base_path_segments(targets: Targets) -> Column:
    """Return the segments from the namespace to a user's upload root; null if no user folder."""
    path_segments = concat(
        array("user_folder"), segments(targets.setting("folder_prefix"))
    )
    return when(col("user_folder").isNotNull(), path_segments)


def with_destinations(
    files: DataFrame, users: DataFrame, targets: Targets
) -> DataFrame:
    """Fan out each file (``user_dn``, ``path``) per ``target`` and add its destination folder.

    ``folder_names`` is the path from ``start``, the target's namespace: the ``user_folder``, the
    target's prefix, then the file's path. It is null if the user folder or path is missing.
    """
    user_folders = users.select(
        "user_dn", _user_folder_names(targets).alias("user_folder")
    )
    path_segments = concat(base_path_segments(targets), segments("path"))
    return (
        targets.fan_out(files.join(user_folders, "user_dn", "left"))
        .withColumn("user_folder", try_element_at("user_folder", col("target")))
        .withColumns(
            {
                "start": targets.setting("namespace_oid"),
                "folder_names": when(col("path").isNotNull(), path_segments),
            }
        )
    )


def find_user_folders(
    users: DataFrame, targets: Targets, folders: DataFrame
) -> DataFrame:
    """Look up each user's ``folder_name`` and ``folder_oid`` per target, with a ``status``."""
    user_folders = get_oldest_per_name(
        folders.filter(col("parentoid").isin(targets.namespaces))
    ).select(
        "parentoid", col("name").alias("user_folder"), col("oid").alias("folder_oid")
    )
    namespace = targets.setting("namespace_oid")
    user_targets = pair_users_with_targets(users, targets).withColumn(
        "parentoid", namespace
    )
    status = first_matching_label(
        {"no_value": isnull("user_folder"), "missing": isnull("folder_oid")}, "found"
    )
    return lookup_join(user_targets, user_folders, ["parentoid", "user_folder"]).select(
        "user_dn",
        "target",
        col("user_folder").alias("folder_name"),
        "folder_oid",
        status.alias("status"),
    )


class FolderResolver(Protocol):
    """Interface for resolving paths to existing folder ids."""

    def resolve(
        self, df: DataFrame, path_segments: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the id of the folder at ``path_segments`` under ``start``."""


class FolderIndex:
    """Index of all resolvable paths under a few start folders, making each lookup a single join."""

    def __init__(self, folders: DataFrame, start_oids: Sequence[str]) -> None:
        resolvable = get_oldest_per_name(folders).select(
            "oid", "parentoid", "name", "policy"
        )
        self.folders = materialize(resolvable, "folders")
        start = explode(lit(list(start_oids)).cast("array<string>")).alias("start")
        traversal = subtrees(
            self.folders, folders.sparkSession.range(0, 1, 1, 1).select(start)
        )
        self._paths = traversal.paths
        # A start folder that is its own ancestor forms a cycle that a path can repeat.
        # This collects at most one row per start folder.
        self._loops = dict(traversal.loops.collect())

    def resolve(
        self, df: DataFrame, path_segments: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the id of the folder at ``path_segments`` under ``start``."""
        paths = self._paths.toDF("_start", output_col, "_names")
        path_matches = col("_names") == self._without_loops(path_segments)
        joined = df.join(paths, (col("_start") == col("start")) & path_matches, "left")
        return joined.drop("_start", "_names")

    def _without_loops(self, path_segments: Column) -> Column:
        acyclic_path = path_segments
        for start, cycle in self._loops.items():
            acyclic_path = when(
                col("start") == start, _strip_repeated_prefix(path_segments, cycle)
            ).otherwise(acyclic_path)
        return acyclic_path


def _strip_repeated_prefix(path_segments: Column, prefix: list[str]) -> Column:
    def strip_once(acc: Column, _: Column) -> Column:
        has_prefix = F.slice(acc, 1, len(prefix)) == lit(prefix)
        return when(has_prefix, drop_leading_segments(acc, len(prefix))).otherwise(acc)

    return aggregate(path_segments, path_segments, strip_once)


def new_folder_oid(path_segments: Column, generation: int | str) -> Column:
    """Derive the id for a new folder at ``path_segments`` under ``start``.

    ``generation`` must change whenever the store does. This avoids reusing the id of a folder
    that an earlier run created and that has since been moved or deleted.
    """
    return derive_oid(
        "start", path_segments.alias("names"), lit(generation).alias("generation")
    )


def plan_required_folders(
    destinations: DataFrame, resolver: FolderResolver
) -> DataFrame:
    """Return each folder along any destination path, with its ``existing_oid`` if it exists.

    ``created`` flags the folders to create. ``prefix`` holds the folder's path segments relative
    to the namespace of its ``target``.
    """
    distinct_paths = destinations.select("target", "start", "folder_names").distinct()
    required_folders = (
        explode_prefixes(distinct_paths, "folder_names").drop("folder_names").distinct()
    )
    resolved = resolver.resolve(required_folders, col("prefix"), "existing_oid")
    return resolved.withColumn("created", isnull("existing_oid"))


def with_folder_ids(
    required_folders: DataFrame, resolver: FolderResolver, generation: int | str
) -> DataFrame:
    """Add the existing or newly derived ``oid`` and ``parentoid`` of each required folder."""
    own_path = col("prefix")
    parent_path = parent_segments("prefix")
    return resolver.resolve(required_folders, parent_path, "parentoid").withColumns(
        {
            "oid": coalesce("existing_oid", new_folder_oid(own_path, generation)),
            "parentoid": coalesce("parentoid", new_folder_oid(parent_path, generation)),
        }
    )


def with_folder_settings(planned_folders: DataFrame, targets: Targets) -> DataFrame:
    """Add each planned folder's ``level``, policy, original policy and security banner.

    Each setting uses the override for that level if set, and otherwise the target's default.
    """
    prefix_depth = array_size(segments(targets.setting("folder_prefix"))) + 1
    level = first_matching_label(
        {"user": col("depth") == 1, "prefix": col("depth") <= prefix_depth}, "path"
    )
    override = when(col("level") == "user", targets.setting("user_override")).when(
        col("level") == "prefix", targets.setting("prefix_override")
    )
    effective_settings = {
        name: coalesce(
            null_if_empty(override[name]), null_if_empty(targets.setting(name))
        )
        for name in FOLDER_SETTINGS
    }
    return planned_folders.withColumn("level", level).withColumns(effective_settings)


def _find_existing_ancestors(destinations: DataFrame, index: FolderIndex) -> DataFrame:
    """Return the existing folders along each distinct destination path."""
    prefixes = explode_prefixes(
        destinations.select("start", "folder_names").distinct(), "folder_names"
    )
    return index.resolve(prefixes, col("prefix"), "oid").filter(col("oid").isNotNull())


def with_path_resolution(destinations: DataFrame, index: FolderIndex) -> DataFrame:
    """Add ``needed`` and ``found`` counts, the deepest existing folder and first missing name."""
    deepest_ancestors = (
        _find_existing_ancestors(destinations, index)
        .groupBy("start", "folder_names")
        .agg(F.max("depth").alias("found"), max_by("oid", "depth").alias("deepest_oid"))
    )
    resolved_depth = coalesce("found", lit(0))
    return lookup_join(
        destinations, deepest_ancestors, ["start", "folder_names"]
    ).withColumns(
        {
            "needed": array_size("folder_names").cast("bigint"),
            "found": resolved_depth,
            "deepest_oid": coalesce("deepest_oid", "start"),
            "missing_name": get("folder_names", resolved_depth.cast("int")),
        }
    )


def with_access_check(
    destinations: DataFrame,
    index: FolderIndex,
    required_rights: Sequence[str] = UPLOAD_RIGHTS,
) -> DataFrame:
    """Add ``allowed``: whether the flow has the required rights on each existing folder in a path.

    If access is denied, the ``blocked_`` columns identify the first folder that denies it.
    """
    required = lit(list(required_rights))
    missing = coalesce(array_except(required, "policy"), required)
    folder_access = index.folders.select(
        "oid", concat_ws("", missing).alias("missing_rights")
    )
    blocked_paths = (
        _find_existing_ancestors(destinations, index)
        .join(folder_access.filter(col("missing_rights") != ""), "oid")
        .groupBy("start", "folder_names")
        .agg(
            count("*").alias("blocking"),
            min_by("oid", "depth").alias("blocked_oid"),
            F.min("depth").alias("blocked_depth"),
            min_by("missing_rights", "depth").alias("missing_rights"),
        )
    )
    return lookup_join(
        destinations, blocked_paths, ["start", "folder_names"]
    ).withColumns(
        {"allowed": col("blocking").isNull(), "blocking": coalesce("blocking", lit(0))}
    )


def count_by_prefix(paths: DataFrame) -> DataFrame:
    """Return direct and recursive row counts for each folder prefix of the ``path`` column."""
    folder_counts = paths.groupBy(segments("path").alias("names")).agg(
        count("*").alias("files")
    )
    direct_count = when(col("depth") == array_size("names"), col("files")).otherwise(0)
    return (
        explode_prefixes(folder_counts, "names")
        .groupBy(
            join_segments("prefix").alias("prefix"),
            "depth",
            "name",
            join_segments(parent_segments("prefix")).alias("parent_prefix"),
        )
        .agg(
            F.sum(direct_count).alias("files_here"), F.sum("files").alias("files_below")
        )
    )


def find_shadowed_folders(folders: DataFrame, objects: DataFrame) -> DataFrame:
    """Return folders shadowed by an older sibling of the same name, with their child counts."""
    duplicate_names = (
        folders.groupBy("parentoid", "name")
        .agg(
            F.min(struct("time_ns", "oid"))["oid"].alias("kept_oid"),
            count("*").alias("siblings"),
        )
        .filter(col("siblings") > 1)
    )
    child_counts = objects.groupBy(col("parentoid").alias("oid")).agg(
        count("*").alias("hidden_children")
    )
    return (
        lookup_join(folders, duplicate_names, ["parentoid", "name"], "inner")
        .filter(col("oid") != col("kept_oid"))
        .join(child_counts, "oid", "left")
        .select("oid", "parentoid", "name", "kept_oid", "siblings", "hidden_children")
        .fillna(0, ["hidden_children"])
    )
