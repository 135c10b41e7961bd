"""Incremental sync: upload only new and changed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from stowline.errors import SettingsError
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import join_segments
from stowline.functions.text import digests_equal
from stowline.operators.events import get_live_files
from stowline.operators.ranges import NO_SPLITTING
from stowline.operators.skew import first_per_key, lookup_join
from stowline.plans.upload import (
    UploadBatch,
    Uploader,
    UploadSettings,
    missing_field_reason,
)
from stowline.sinks.store import CATALOG, StoreView
from stowline.sources.tables import Store
from stowline.sources.uploads import from_fetched_files
from stowline.workspace import materialize

_DESTINATION_KEY = ["target", "folder_names", "filename"]


def _get_latest_per_destination(files: DataFrame) -> DataFrame:
    order_columns = ["listed_at", "source_id"]
    value_columns = [
        name
        for name in files.columns
        if name not in (*_DESTINATION_KEY, *order_columns)
    ]
    return (
        files.groupBy(*_DESTINATION_KEY)
        .agg(
            F.max(struct(*order_columns, *value_columns)).alias("latest"),
            count("*").alias("sightings"),
        )
        .select(*_DESTINATION_KEY, "latest.*", "sightings")
    )


def _resolve_stored_files(view: StoreView) -> DataFrame:
    """Resolve each folder and file name to a single stored file.

    Among files with the same name, prefer one written by this job, then the oldest. An update
    makes a file the newest, so ordering by age alone would make the next run overwrite a duplicate.
    """
    written_oids = (
        view.output.read(CATALOG).select("oid", lit(True).alias("own")).distinct()
    )
    files = get_live_files(view.events).join(written_oids, "oid", "left")
    order_by = [desc_nulls_last("own"), "time_ns", "oid"]
    return first_per_key(files, ["parentoid", "name"], order_by).select(
        col("parentoid").alias("folder_oid"),
        col("name").alias("filename"),
        col("oid").alias("existing_oid"),
        col("time_ns").alias("existing_time_ns"),
        col("sha256plain").alias("existing_sha256"),
    )


def sync_files(
    store: Store, source_files: DataFrame, settings: UploadSettings
) -> DataFrame:
    """Upsert files: create new ones, update changed ones under their existing id, skip the rest.

    If a path is listed more than once, its latest record is used. Returns each path's ``decision``.
    """
    if settings.splitting != NO_SPLITTING:
        raise SettingsError(
            "files are compared by their whole hash, so they cannot be split"
        )
    uploader = Uploader(store, settings)
    source = from_fetched_files(
        source_files.withColumn("source_sha256", sha2("content", 256))
    )
    routed_files = materialize(uploader.address(source.files), "addressed")

    no_content = when(isnull("source_sha256"), "no_content")
    outcome = coalesce(no_content, missing_field_reason("path", "user", "name"))
    routed_files = routed_files.withColumn("outcome", outcome)
    latest = _get_latest_per_destination(routed_files.filter(isnull("outcome")))
    resolved = uploader.view.index.resolve(latest, col("folder_names"), "folder_oid")
    is_unchanged = digests_equal("existing_sha256", "source_sha256")
    decision = first_matching_label(
        {"create": isnull("existing_oid"), "skip": is_unchanged}, "update"
    )
    joined = lookup_join(
        resolved, _resolve_stored_files(uploader.view), ["folder_oid", "filename"]
    )
    sync_plan = materialize(joined.withColumn("decision", decision), "decided")

    to_process = sync_plan.filter(col("decision") != "skip").unionByName(
        routed_files.filter(isnotnull("outcome")), allowMissingColumns=True
    )
    uploader.run(UploadBatch(source, to_process, missing_field_reason()))
    return sync_plan.withColumn("store_path", join_segments("folder_names", "filename"))
