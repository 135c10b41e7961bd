"""Look up files in the store by their full path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    lit,
    nvl2,
    sha2,
    struct,
    to_json,
    when,
)

from stowline.functions import jsontext, paths
from stowline.functions.outcomes import all_matching_labels, first_matching_label
from stowline.functions.sizes import byte_count
from stowline.functions.text import null_if_empty, digests_equal
from stowline.operators.events import is_folder
from stowline.operators.folders import (
    FolderIndex,
    base_path_segments,
    get_oldest_per_name,
    pair_users_with_targets,
)
from stowline.operators.skew import first_per_key, lookup_join
from stowline.operators.tree import subtrees
from stowline.targets import Targets
from stowline.workspace import materialize

# Event columns that describe the object itself, excluding ingestion metadata.
PROPERTY_NAMES = (
    """oid parentoid name action tstamp size mimetype objectpolicy originalobjectpolicy
    security custom policy isfile isdir allowpartialpermissions sha256plain""".split()
)


def with_properties(
    destinations: DataFrame, index: FolderIndex, objects: DataFrame
) -> DataFrame:
    """Add all event columns of the object stored at each destination's ``filename``.

    ``status_code`` is 200 or 404, or null if the file's path cannot be built.
    """
    has_full_path = col("folder_names").isNotNull() & col("filename").isNotNull()
    normalized_segments = paths.resolve_parent_segments(
        paths.segments(paths.join_segments("folder_names", "filename"))
    )
    lookups = destinations.withColumn(
        "lookup_names", when(has_full_path, normalized_segments)
    )
    with_parent = index.resolve(
        lookups, paths.parent_segments("lookup_names"), "parentoid"
    )
    stored_objects = get_oldest_per_name(objects).withColumn("is_folder", is_folder())
    with_join_keys = with_parent.withColumn("name", paths.last_segment("lookup_names"))
    return lookup_join(
        with_join_keys, stored_objects, ["parentoid", "name"]
    ).withColumns(
        {
            "lookup_path": when(
                col("lookup_names").isNotNull(), paths.join_segments("lookup_names")
            ),
            "status_code": when(col("oid").isNotNull(), 200).when(has_full_path, 404),
        }
    )


def with_differences(lookup_results: DataFrame, source_files: DataFrame) -> DataFrame:
    """Compare each ``file_id``'s stored copy with its source, and add its full record as JSON.

    ``lookup_results`` comes from ``with_properties``. ``differences`` lists mismatches in ``kind``,
    ``size``, ``hash`` and ``marking``; a value missing on either side is not a mismatch.
    """
    sources = source_files.select(
        "file_id",
        byte_count("content").alias("source_size"),
        sha2("content", 256).alias("source_sha256"),
        jsontext.get_typed_field(jsontext.parse("acm"), "classif").alias(
            "source_label"
        ),
    )
    label = jsontext.complete_banner(col("security"))["label"]
    differences = all_matching_labels(
        {
            "kind": col("is_folder"),
            "size": col("size") != col("source_size"),
            "hash": ~digests_equal("sha256plain", "source_sha256"),
            "marking": label != col("source_label"),
        }
    )
    properties_json = to_json(struct(*PROPERTY_NAMES), {"ignoreNullFields": "true"})
    return lookup_results.join(sources.distinct(), "file_id").withColumns(
        {"security_label": label, "props": properties_json, "differences": differences}
    )


def with_property_urls(destinations: DataFrame, targets: Targets) -> DataFrame:
    """Add ``clean_path`` and ``props_url``, the URL of each file's properties.

    Files without a destination or filename have no URL and are dropped.
    """
    raw_path = paths.join_segments(
        "start",
        "user_folder",
        paths.strip_trailing_slash(null_if_empty(targets.setting("folder_prefix"))),
        paths.strip_trailing_slash(paths.strip_leading_slash("path")),
        "filename",
    )
    base_url = paths.strip_trailing_slash(targets.setting("root_url"))
    url = concat(base_url, lit("/props"), paths.percent_encode("clean_path"))
    return (
        destinations.dropna(subset=["folder_names", "filename"])
        .withColumn("clean_path", paths.remove_dot_segments(raw_path))
        .withColumn("props_url", url)
    )


def _resolve_base_folders(
    folders: DataFrame, users: DataFrame, targets: Targets
) -> DataFrame:
    """Return each user's upload root per target as ``start``, omitting those that do not exist."""
    edges = get_oldest_per_name(folders).selectExpr(
        "parentoid as start", "name", "oid as next"
    )
    traversal = pair_users_with_targets(users, targets).withColumns(
        {
            "start": targets.setting("namespace_oid"),
            "names": base_path_segments(targets),
        }
    )
    separator_counts = (
        (row.folder_prefix or "").strip("/").count("/") for row in targets.rows
    )
    for level in range(max(separator_counts, default=0) + 2):
        traversal = (
            lookup_join(
                traversal.withColumn("name", get("names", level)),
                edges,
                ["start", "name"],
            )
            .withColumn("start", nvl2("name", "next", "start"))
            .drop("name", "next")
        )
    return traversal.dropna(subset=["names", "start"]).select(
        "user_dn", "target", "start"
    )


def pair_user_trees(
    objects: DataFrame, users: DataFrame, targets: Targets, left: str, right: str
) -> DataFrame:
    """Full outer join two targets' uploads on ``user_dn`` and ``path``, adding a diff ``state``.

    The ``left`` and ``right`` columns hold the file's event and folder ``names`` at each target.
    Files are compared by their declared hashes. The ``<target>_only`` states use the target names.
    """
    folders = objects.filter(is_folder()).select("oid", "parentoid", "name", "time_ns")
    folders = materialize(folders, "folders")
    base_folders = materialize(_resolve_base_folders(folders, users, targets), "bases")
    subtree_paths = subtrees(folders, base_folders.select("start").distinct()).paths
    parents = subtree_paths.withColumnRenamed("oid", "parentoid")
    files = objects.filter(~is_folder()).join(parents, "parentoid")
    files = files.withColumn("path", concat(paths.folder_path("names"), "name"))
    deduplicated_files = first_per_key(
        files, ["start", "path"], ["time_ns", "oid"]
    ).join(base_folders, "start")

    def select_target_files(target: str, output_col: str) -> DataFrame:
        file_struct = struct(*objects.columns, "names").alias(output_col)
        return deduplicated_files.filter(col("target") == target).select(
            "user_dn", "path", file_struct
        )

    hashes_match = digests_equal("left.sha256plain", "right.sha256plain")
    state = first_matching_label(
        {
            f"{left}_only": isnull("right.oid"),
            f"{right}_only": isnull("left.oid"),
            "unknown": hashes_match.isNull(),
            "same": hashes_match,
        },
        "different",
    )
    joined = select_target_files(left, "left").join(
        select_target_files(right, "right"), ["user_dn", "path"], "full"
    )
    return joined.withColumn("state", state)
