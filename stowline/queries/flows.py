"""End-to-end pipelines for uploading to and downloading from the store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, lit, when

from stowline.operators.conversion import read_banners, with_converted_policies
from stowline.operators.deliveries import RETRY_LIMIT
from stowline.operators.listing import Directory
from stowline.operators.permissions import with_permissions
from stowline.operators.policies import with_owners
from stowline.operators.policy_service import with_logged_policies
from stowline.operators.skew import first_per_key
from stowline.plans import download, migration, upload
from stowline.plans.mirror import Mirror
from stowline.plans.save import save_work_units
from stowline.plans.sync import sync_files
from stowline.plans.upload import UPLOADED, UploadSettings
from stowline.queries.deployment import (
    BOTH,
    LOCAL,
    REMOTE,
    SMALL_SPLIT_SETTINGS,
    WEEKLY_RUNS,
    get_files_by_origin,
    get_local_namespace,
    new_output_dir,
)
from stowline.sources.tables import Tables
from stowline.sources.uploads import from_buckets, from_fetched_files
from stowline.targets import check_settings


def _upload_from_origin(
    tables: Tables, origin: str, targets: Sequence[str], retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    source = from_fetched_files(get_files_by_origin(tables, origin))
    settings = UploadSettings(
        targets, new_output_dir(tables.spark), retry_limit=retry_limit
    )
    uploaded = upload.upload_files(tables.store, source, settings)
    return uploaded.withColumnRenamed("source_id", "file_id")


def check_target_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors in each instance's settings that would fail a pipeline before it writes."""
    validated = check_settings(Tables(spark, data_dir).store_targets)
    return validated.select("target", "usable", "problems", "write_url")


def upload_static_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload disk files to the local instance, applying that instance's policy to every file."""
    return _upload_from_origin(Tables(spark, data_dir), "disk", [LOCAL]).select(
        "file_id",
        "outcome",
        "store_path",
        "size",
        "sha256",
        "mimetype",
        "existing_parentoid",
        "parentoid",
    )


def upload_ftp_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files fetched from FTP servers to the local instance."""
    return _upload_from_origin(Tables(spark, data_dir), "ftp", [LOCAL]).select(
        "file_id",
        "outcome",
        "store_path",
        "existing_parentoid",
        "size",
        "sha256",
        "mimetype",
    )


def upload_multi_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload disk files to both instances, using each instance's folders and settings."""
    return _upload_from_origin(
        Tables(spark, data_dir), "disk", BOTH, retry_limit=0
    ).select(
        "file_id",
        "target",
        "outcome",
        "store_path",
        "existing_parentoid",
        "size",
        "sha256",
        col("banner.label").alias("security_label"),
    )


def upload_dynamic_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload disk files with per-file policies based on Unix permissions and security marking."""
    tables = Tables(spark, data_dir)

    def with_policies(files: DataFrame) -> DataFrame:
        files_with_permissions = with_permissions(files, tables.principal_map)
        return with_logged_policies(files_with_permissions, tables.policy_replies)

    source = from_fetched_files(get_files_by_origin(tables, "disk"))
    settings = UploadSettings([LOCAL], new_output_dir(spark))
    is_uploaded = col("outcome") == UPLOADED
    return upload.upload_with_own_policies(
        tables.store, source, settings, with_policies
    ).select(
        col("source_id").alias("file_id"),
        "outcome",
        "store_path",
        "size",
        "sha256",
        when(is_uploaded, array_join("readers", "|")).alias("readers"),
        when(is_uploaded, array_join("writers", "|")).alias("writers"),
        when(is_uploaded, col("reply_id")).alias("reply_id"),
        when(is_uploaded, col("security_label")).alias("security_label"),
    )


def upload_converted_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload disk files with per-file policies derived without the conversion service."""
    tables = Tables(spark, data_dir)

    def with_policies(files: DataFrame) -> DataFrame:
        files_with_permissions = with_permissions(files, tables.principal_map)
        return with_converted_policies(
            files_with_permissions, read_banners(tables.marking_banners)
        )

    source = from_fetched_files(get_files_by_origin(tables, "disk"))
    settings = UploadSettings([LOCAL], new_output_dir(spark))
    return upload.upload_with_own_policies(
        tables.store, source, settings, with_policies
    ).select(
        col("source_id").alias("file_id"),
        "outcome",
        "store_path",
        "sha256",
        when(col("outcome") == UPLOADED, col("lisp")).alias("lisp"),
        col("banner.label").alias("security_label"),
    )


def upload_with_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload disk files to both instances in pieces, with at most two retries."""
    tables = Tables(spark, data_dir)
    source = from_fetched_files(get_files_by_origin(tables, "disk"))
    settings = UploadSettings(BOTH, new_output_dir(spark), SMALL_SPLIT_SETTINGS)
    return upload.upload_files(
        tables.store, source, settings, tables.send_attempts
    ).selectExpr(
        "source_id as file_id",
        "target",
        "piece",
        "outcome",
        "store_path",
        "size",
        "sha256",
    )


def resume_failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload to two unreliable instances, then retry only the first run's failed uploads."""
    tables = Tables(spark, data_dir)
    source = from_fetched_files(get_files_by_origin(tables, "disk"))
    args = (
        tables.store,
        source,
        UploadSettings(BOTH, new_output_dir(spark)),
        tables.send_attempts,
    )
    first_run = upload.upload_files(*args).withColumn("run", lit(1).cast("bigint"))
    runs = first_run.unionByName(upload.resume_upload(*args).withColumn("run", lit(2)))
    return first_per_key(runs, ["source_id", "target"], [desc("run")]).select(
        col("source_id").alias("file_id"),
        "target",
        "outcome",
        "tries",
        when(col("tries") > 0, col("run")).alias("run"),
        "last_error",
        "store_path",
        "sha256",
    )


def verify_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload in pieces to two empty instances, download both, and reconcile with the sources."""
    tables = Tables(spark, data_dir)
    source = from_fetched_files(get_files_by_origin(tables, "disk"))
    settings = UploadSettings(BOTH, new_output_dir(spark), SMALL_SPLIT_SETTINGS)
    return migration.verify_migration(
        tables.store, source, settings, tables.send_attempts
    ).select(
        col("source_id").alias("file_id"),
        "target",
        "status",
        "store_path",
        "joined",
        "peers",
        "source_sha256",
        "size",
        "sha256",
    )


def replicate_to_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each user's new and changed local files to the remote instance, with their policies."""
    store = Tables(spark, data_dir).store
    return with_owners(
        migration.replicate(store, LOCAL, REMOTE, new_output_dir(spark))
    ).selectExpr(
        "user_dn",
        "path",
        "source_oid as local_oid",
        "existing_oid as remote_oid",
        "state",
        "outcome",
        "store_path",
        "size",
        "sha256",
        "owner",
        "banner.label as security_label",
    )


def upload_bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest version of every bucket object to both instances."""
    tables = Tables(spark, data_dir)
    settings = UploadSettings(BOTH, new_output_dir(spark))
    return upload.upload_files(
        tables.store, from_buckets(tables.bucket_objects), settings
    ).select(
        col("source_id").alias("object_id"),
        "target",
        "outcome",
        "store_path",
        "existing_parentoid",
        "size",
        "sha256",
        "mimetype",
    )


def upload_bucket_by_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload bucket objects to the remote instance, one piece per byte range."""
    tables = Tables(spark, data_dir)
    source = from_buckets(tables.bucket_objects)
    settings = UploadSettings([REMOTE], new_output_dir(spark), SMALL_SPLIT_SETTINGS)
    return upload.upload_listed_ranges(tables.store, source, settings).selectExpr(
        "source_id as object_id",
        "outcome",
        "piece",
        "range_start",
        "store_path",
        "size",
        "sha256",
    )


def sync_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync incrementally, uploading only files that are new or whose content has changed."""
    tables = Tables(spark, data_dir)
    settings = UploadSettings([LOCAL], new_output_dir(spark))
    return sync_files(tables.store, tables.source_files, settings).selectExpr(
        "source_id as file_id",
        "store_path",
        "sightings",
        "source_sha256 as sha256",
        "existing_oid",
        "decision",
    )


def download_store_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the local instance to a directory tree on disk, reassembling split files."""
    tables = Tables(spark, data_dir)
    root_dir = Directory(get_local_namespace(tables))
    outputs = download.download_tree(tables.store, root_dir, new_output_dir(spark))
    return outputs.select("path", "joined", "sources", "outcome", "size", "sha256")


def download_tree_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the local tree over four weekly runs, each fetching only newly listed files."""
    tables = Tables(spark, data_dir)
    root_dir = Directory(get_local_namespace(tables))
    job = download.ScheduledDownload(spark, new_output_dir(spark))
    for run in WEEKLY_RUNS:
        job.update(tables.store, replace(run, directory=root_dir))
    return job.outputs().drop("location")


def download_incremental_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrored files after four weekly runs, each fetching only newly listed files."""
    tables = Tables(spark, data_dir)
    mirror = Mirror(spark, new_output_dir(spark))
    for run in WEEKLY_RUNS:
        mirror.update(tables.store_events, tables.store_blobs, run)
    return mirror.files()


def save_content_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each work unit's content to disk, rejecting conflicts and path traversal."""
    saved = save_work_units(Tables(spark, data_dir).flow_records, new_output_dir(spark))
    return saved.select("uuid", "outcome", "saved_path", "size", "sha256")
