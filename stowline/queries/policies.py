"""Permission and policy queries: Unix mode mapping, policy conversion and store audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, to_json

from stowline.operators import access, folders, permissions, policies
from stowline.operators.conversion import read_banners, with_converted_policies
from stowline.operators.events import get_live_folders, get_live_objects
from stowline.operators.policy_service import REPLY_PARTS, merge_headers
from stowline.plans import requests
from stowline.plans.catalog import flatten_policies
from stowline.queries.deployment import LOCAL, get_distinct_files, new_output_dir
from stowline.sources.tables import Tables
from stowline.targets import Targets

POLICY_SERVICE_URL = " https://policy.example/v1 "

_PERMISSION_COLUMNS = ("file_owner", "file_group", "file_permissions")


def _format_principals(column_name: str) -> Column:
    return array_join(column_name, "|").alias(column_name)


def _users(tables: Tables) -> DataFrame:
    return access.with_shares(tables.store_users, tables.user_shares)


def build_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each source file's allow lists from its Unix owner, group and mode."""
    tables = Tables(spark, data_dir)
    acls = requests.derive_permissions(
        tables.source_files, tables.principal_map, new_output_dir(spark)
    )
    return acls.select(
        "file_id",
        "valid",
        _format_principals("readers"),
        _format_principals("writers"),
        "permission",
    )


def map_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Unix owners and groups to principals and summarize usage, including unmapped names."""
    tables = Tables(spark, data_dir)
    files = get_distinct_files(tables, "file_owner", "file_group", "file_size")
    return permissions.summarize_principal_usage(files, tables.principal_map)


def folder_permission_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readers and writers per source folder and check if one policy fits its files."""
    tables = Tables(spark, data_dir)
    files = get_distinct_files(tables, "user_dn", "path", *_PERMISSION_COLUMNS)
    acls = permissions.aggregate_folder_permissions(
        permissions.with_permissions(files, tables.principal_map)
    )
    return acls.withColumns(
        {
            "readers": _format_principals("readers"),
            "writers": _format_principals("writers"),
        }
    )


def build_policy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each work unit's conversion request, marking duplicates so that only one is sent."""
    records = Tables(spark, data_dir).flow_records
    prepared = requests.prepare_conversions(
        records, POLICY_SERVICE_URL, new_output_dir(spark)
    )
    return prepared.select(
        "uuid", "outcome", "request", "request_url", "first_uuid", "sharing"
    )


def extract_policy_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each conversion response into a policy, rule text and banner, or a failure reason."""
    replies = requests.ingest_replies(
        Tables(spark, data_dir).policy_replies, new_output_dir(spark)
    )
    return replies.select("reply_id", "outcome", "stored_body", *REPLY_PARTS)


def attach_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source file to the latest service response for its marking and permissions."""
    tables = Tables(spark, data_dir)
    files_with_policies = requests.assign_policies(
        tables.source_files,
        tables.principal_map,
        tables.policy_replies,
        new_output_dir(spark),
    )
    return files_with_policies.selectExpr(
        "file_id",
        "policy_outcome as outcome",
        "reply_id",
        "lisp",
        "policy_label",
        "security_label",
    )


def merge_reply_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each service response's headers into one value per header name."""
    return merge_headers(Tables(spark, data_dir).policy_replies)


def convert_acm_to_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a policy and banner for every source file, even if the service was never called."""
    tables = Tables(spark, data_dir)
    files = get_distinct_files(tables, "acm", *_PERMISSION_COLUMNS)
    files_with_permissions = permissions.with_permissions(files, tables.principal_map)
    converted = with_converted_policies(
        files_with_permissions, read_banners(tables.marking_banners)
    )
    return converted.selectExpr("file_id", "policy_outcome as outcome", *REPLY_PARTS)


def policy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each distinct policy to a row per node, with its position and preceding argument."""
    return flatten_policies(Tables(spark, data_dir).store_events, new_output_dir(spark))


def policy_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live object's owner: the identity to which its policy grants full access."""
    events = Tables(spark, data_dir).store_events
    objects = get_live_objects(events).select("oid", "objectpolicy")
    return policies.with_owners(objects).select("oid", "well_formed", "owner")


def storage_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored file counts and bytes by owner."""
    return policies.aggregate_storage_by_owner(Tables(spark, data_dir).store_events)


def policy_identity_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identities referenced by live policies, flagging those that no longer match a user."""
    tables = Tables(spark, data_dir)
    return policies.summarize_identity_usage(
        get_live_objects(tables.store_events), tables.store_users
    )


def policy_drift_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in each folder whose owner or banner differs from the folder's."""
    return policies.compute_policy_drift(Tables(spark, data_dir).store_events)


def evaluate_effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective permissions on each live object, one row per group of equivalent users.

    A user belongs to the row whose ``audience`` lists exactly the policy conditions that the user's
    profile and shares satisfy. ``user_dn`` is set when only one user can satisfy them.
    """
    tables = Tables(spark, data_dir)
    rights = access.AccessMatrix(
        get_live_objects(tables.store_events), _users(tables)
    ).by_object()
    return rights.select(
        "oid", to_json("traits").alias("audience"), "user_dn", "users", "rights"
    )


def count_rights_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live objects by user and combination of permissions."""
    tables = Tables(spark, data_dir)
    return access.AccessMatrix(
        get_live_objects(tables.store_events), _users(tables)
    ).by_user()


def check_uploader_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uploader's create permission on each file's deepest existing local folder."""
    tables = Tables(spark, data_dir)
    targets = Targets.load(tables.store_targets, [LOCAL])
    live_folders = get_live_folders(tables.store_events)
    files = get_distinct_files(tables, "user_dn", "path")
    destinations = folders.with_destinations(files, tables.store_users, targets)
    resolved = folders.with_path_resolution(
        destinations.dropna(subset=["user_folder", "path"]),
        folders.FolderIndex(live_folders, targets.namespaces),
    )
    return access.get_uploader_rights(resolved, live_folders, _users(tables))
