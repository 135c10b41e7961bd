"""Analysis of stored policies: their nodes, owners and referenced identities.

Many objects share the same policy text. Each distinct text is parsed once, and the results are
joined back to the objects on its hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_count,
    sha2,
    when,
)

from stowline.functions import attributes, policy
from stowline.functions.jsontext import complete_banner
from stowline.functions.sizes import size_or_zero
from stowline.operators.events import is_folder, get_live_files, get_live_objects
from stowline.operators.skew import conditional_lookup_join
from stowline.workspace import materialize

NO_OWNER = "(none)"


def policy_hash() -> Column:
    """Hash the raw ``objectpolicy`` text. Differently formatted policies get different keys."""
    return sha2("objectpolicy", 256).alias("policy_hash")


def parse_distinct_policies(objects: DataFrame) -> DataFrame:
    """Return each distinct ``objectpolicy`` with its ``policy_hash`` and parsed ``nodes``.

    ``nodes`` is null for malformed policies.
    """
    policies = objects.select("objectpolicy").distinct()
    return policies.select(
        "*", policy_hash(), policy.nodes_of(col("objectpolicy")).alias("nodes")
    )


def explode_policy_nodes(policies: DataFrame) -> DataFrame:
    """Return one row per node of each well-formed policy from ``parse_distinct_policies``."""
    return policies.select("policy_hash", inline("nodes")).select(
        "policy_hash",
        "node_path",
        regexp_count("node_path", lit(r"\.")).cast("bigint").alias("depth"),
        "f",
        "v",
        array_size("values").cast("bigint").alias("arguments"),
        "previous_f",
        "previous_v",
    )


def with_owners(objects: DataFrame) -> DataFrame:
    """Add ``well_formed`` and ``owner``. The input is materialized, so prune its columns first."""
    hashed_objects = materialize(objects.select("*", policy_hash()), "objects")
    owners = (
        hashed_objects.select("policy_hash", "objectpolicy")
        .distinct()
        .select("policy_hash", policy.ownership("objectpolicy").alias("found"))
        .select("policy_hash", "found.*")
    )
    return conditional_lookup_join(
        hashed_objects, isnotnull("policy_hash"), owners, "policy_hash"
    )


def aggregate_storage_by_owner(events: DataFrame) -> DataFrame:
    """Aggregate live file counts and sizes by owner."""
    return (
        with_owners(
            get_live_files(events).select(
                "objectpolicy", "parentoid", "size", "time_ns"
            )
        )
        .groupBy(coalesce("owner", lit(NO_OWNER)).alias("owner"))
        .agg(
            count("*").alias("files"),
            count_distinct("parentoid").alias("folders"),
            F.sum(size_or_zero("size")).alias("total_bytes"),
            F.max(size_or_zero("size")).alias("largest_bytes"),
            F.max("time_ns").alias("newest_ns"),
        )
    )


def explode_profile_values(users: DataFrame) -> DataFrame:
    """Return one row per ``user_dn``, profile ``field`` and distinct ``value``."""
    fields = users.select(
        "user_dn", inline(attributes.deduplicate_entries(col("profile")))
    )
    values = explode(array_distinct(array_compact("value")))
    return fields.select("user_dn", col("key").alias("field"), values.alias("value"))


def summarize_identity_usage(objects: DataFrame, users: DataFrame) -> DataFrame:
    """Count the referencing objects and matching users for each identity found in a policy."""
    policy_counts = objects.groupBy("objectpolicy").agg(
        count("*").alias("objects"), count_if(~is_folder()).alias("files")
    )
    identities = policy.extract_identities(policy.nodes_of(col("objectpolicy")))
    identity_counts = (
        policy_counts.select("objects", "files", inline(identities))
        .groupBy("field", "value")
        .agg(F.sum("objects").alias("objects"), F.sum("files").alias("files"))
    )
    user_counts = (
        explode_profile_values(users)
        .groupBy("field", "value")
        .agg(count("*").alias("users"))
    )
    return identity_counts.join(user_counts, ["field", "value"], "left").withColumns(
        {"users": coalesce("users", lit(0)), "unmatched": col("users").isNull()}
    )


def compute_policy_drift(events: DataFrame) -> DataFrame:
    """For each folder with files, count those whose owner or banner differs from the folder's."""
    label = complete_banner(col("security"))["label"].alias("label")
    columns = ("oid", "parentoid", "isfile", "isdir", "objectpolicy", label)
    objects = with_owners(get_live_objects(events).select(*columns))
    folders = objects.filter(is_folder()).select(
        "oid", col("owner").alias("folder_owner"), col("label").alias("folder_label")
    )
    file_counts = (
        objects.filter(~is_folder())
        .groupBy(col("parentoid").alias("oid"), "owner", "label")
        .agg(count("*").alias("files"))
    )
    owner_differs = ~col("owner").eqNullSafe(col("folder_owner"))
    label_differs = ~col("label").eqNullSafe(col("folder_label"))

    def count_files_where(condition: Column) -> Column:
        return F.sum(when(condition, col("files")).otherwise(0))

    return (
        file_counts.join(folders, "oid")
        .groupBy("oid", "folder_owner", "folder_label")
        .agg(
            F.sum("files").alias("files"),
            count_files_where(owner_differs).alias("other_owner"),
            count_files_where(label_differs).alias("other_label"),
            count_files_where(owner_differs | label_differs).alias("drifted"),
        )
    )
