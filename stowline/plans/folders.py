"""Pre-upload jobs that create destination folders and look up existing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from stowline.operators.events import get_live_folders, get_live_objects
from stowline.operators.folders import FolderIndex, with_access_check, with_destinations
from stowline.operators.lookups import with_properties
from stowline.plans.upload import missing_field_reason
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.routing import QUARANTINE, route
from stowline.sinks.store import CATALOG, StoreView
from stowline.sources.tables import Store
from stowline.targets import Targets
from stowline.workspace import materialize

FILE_FOLDERS = Table("file_folders")
PROPERTIES = Table("properties")


def create_folders(
    store: Store,
    files: DataFrame,
    target_names: Sequence[str],
    output: str,
    *,
    strict_access: bool = False,
) -> DataFrame:
    """Get or create the distinct destination folders of all files, and return them.

    Writes a create event per new folder and the ``folder_oid`` of each file. Files without a path
    or a user folder are quarantined. With ``strict_access``, so are files whose path includes a
    folder where the flow lacks create or read permission.
    """
    targets = Targets.load_usable(store.targets, target_names)
    view = StoreView(store.events, targets, JobOutput(store.spark, output))
    distinct_files = files.select("file_id", "user_dn", "path").distinct()
    destinations = with_destinations(distinct_files, store.users, targets)
    reason = missing_field_reason("path", "user")
    if strict_access:
        destinations = with_access_check(destinations, view.index)
        reason = coalesce(reason, when(~col("allowed"), "no_access"))
    validated = materialize(destinations.withColumn("reason", reason), "addressed")
    valid_files = validated.filter(isnull("reason"))

    folders = materialize(view.plan_folders(valid_files), "folders")
    folder_lookup = folders.selectExpr(
        "target", "prefix as folder_names", "oid as folder_oid"
    )
    file_folders = valid_files.join(folder_lookup, ["target", "folder_names"])
    view.output.append(
        (CATALOG, view.folder_events(folders)),
        (FILE_FOLDERS, file_folders.select("file_id", "target", "folder_oid")),
        (QUARANTINE, validated.filter(isnotnull("reason"))),
    )
    return folders


def look_up_files(
    store: Store, files: DataFrame, target_names: Sequence[str], output: str
) -> DataFrame:
    """Look up each file's path in each target, and write and return the results, including misses.

    Only files whose path cannot be built are quarantined.
    """
    targets = Targets.load(store.targets, target_names)
    index = FolderIndex(get_live_folders(store.events), targets.namespaces)
    distinct_files = files.select("file_id", "user_dn", "path", "filename").distinct()
    destinations = with_destinations(distinct_files, store.users, targets)
    lookup_results = with_properties(
        destinations, index, get_live_objects(store.events)
    )
    return route(lookup_results, output, PROPERTIES, isnotnull("status_code"))
