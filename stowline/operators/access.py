"""Compute every user's rights on every object without cross joining users and objects.

A policy distinguishes users only by the attributes (``traits``) it references. Users who match the
same ones form an *audience* and get the same rights. Every user is in exactly one audience per
policy, so audiences represent the full access matrix in a size that scales only with the objects.

Audiences are computed in *steps*. All users start in the audience with no attributes. A policy's
attributes are then applied in descending order of frequency, each moving the matching users to the
audience that adds that attribute. A step depends only on the attribute prefix so far, so policies
with a common prefix share it: an attribute held by half of all users is processed once, not once
per policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from stowline.functions import rights
from stowline.functions.paths import parent_segments
from stowline.operators.conversion import PRINCIPAL_FIELD
from stowline.operators.policies import parse_distinct_policies, policy_hash
from stowline.operators.skew import lookup_join
from stowline.workspace import materialize


def with_shares(users: DataFrame, shares: DataFrame) -> DataFrame:
    """Add a ``share`` profile field listing each user's principals, for policy evaluation."""
    principals = shares.groupBy("user_dn").agg(collect_set("principal").alias("value"))
    share_field = array(struct(lit(PRINCIPAL_FIELD).alias("key"), "value"))
    # The last entry for a key takes precedence, so appending overrides any existing value.
    profile = coalesce(concat("profile", share_field), share_field).alias("profile")
    return materialize(
        lookup_join(users, principals, "user_dn").select("user_dn", profile), "users"
    )


def _parse_policy_rules(objects: DataFrame) -> DataFrame:
    rules = rights.compile_rules(col("nodes")).alias("rules")
    materialized = materialize(
        parse_distinct_policies(objects).select("policy_hash", rules), "rules"
    )
    # Force a sort-merge join: rules compress so well that Spark would wrongly broadcast them.
    return materialized.hint("merge")


def _extract_user_traits(users: DataFrame) -> DataFrame:
    # Avoid a broadcast: Spark estimates the size from the stored profiles, even after the
    # attributes are exploded into rows that each carry the full array.
    return users.select(
        "user_dn", rights.extract_user_attributes(col("profile")).alias("held")
    ).hint("merge")


def _granted_rights(attributes: Column) -> Column:
    return rights.evaluate_rights(col("rules"), attributes).alias("rights")


def _steps(policies: DataFrame, user_attributes: DataFrame) -> DataFrame:
    """Return one row per policy and ``trait``, with its prefix (``so_far``), most frequent first."""
    attribute = explode(rights.get_referenced_attributes(col("rules"))).alias("trait")
    attribute_counts = user_attributes.groupBy("trait").agg(count("*").alias("holders"))
    sorted_attributes = sort_array(collect_list(struct("holders", "trait")), asc=False)[
        "trait"
    ]
    return (
        lookup_join(
            policies.select("policy_hash", attribute),
            attribute_counts,
            "trait",
            "inner",
        )
        .groupBy("policy_hash")
        .agg(sorted_attributes.alias("tests"))
        .select("*", posexplode("tests").alias("index", "trait"))
        .select(
            "policy_hash",
            "trait",
            F.slice("tests", 1, col("index") + 1).alias("so_far"),
        )
    )


def _members_struct(
    attributes: Column, users: Column, user_dn: Column | None = None
) -> Column:
    single_user_dn = lit(user_dn).cast("string")
    return struct(
        attributes.alias("traits"),
        users.alias("users"),
        single_user_dn.alias("user_dn"),
    )


class AccessMatrix:
    """All users' rights on the given objects (``oid``, ``objectpolicy``), by object or by user."""

    def __init__(self, objects: DataFrame, users: DataFrame) -> None:
        self._users = users
        self._objects = materialize(
            objects.select("oid", "objectpolicy", policy_hash()), "objects"
        )
        self._policies = _parse_policy_rules(self._objects)
        user_attributes = _extract_user_traits(users).withColumn(
            "trait", explode("held")
        )
        # Avoid a broadcast: each step repeats its prefix, so steps are far larger than on disk.
        self._steps = materialize(
            _steps(self._policies, user_attributes), "steps"
        ).hint("merge")
        distinct_steps = self._steps.select("trait", "so_far").distinct()
        # One row per user and matching step, with the attributes of the destination audience.
        self._moves = lookup_join(
            user_attributes, distinct_steps, "trait", "inner"
        ).select("user_dn", "so_far", array_intersect("so_far", "held").alias("traits"))

    def by_object(self) -> DataFrame:
        """Return one row per object and audience, with the audience's ``rights``.

        ``traits`` lists exactly those of the policy's attributes that the audience matches.
        ``users`` is the member count, and ``user_dn`` is set if only one user matches the attributes.
        """
        audience_rights = (
            self._audiences()
            .join(self._policies, "policy_hash")
            .select(
                "policy_hash",
                sort_array("traits").alias("traits"),
                "users",
                "user_dn",
                _granted_rights(col("traits")),
            )
        )
        object_policies = self._objects.select("oid", "policy_hash")
        return lookup_join(
            object_policies, audience_rights, "policy_hash", "inner"
        ).drop("policy_hash")

    def by_user(self) -> DataFrame:
        """Count the ``objects`` for each user and combination of ``rights``."""
        object_counts = self._objects.groupBy("policy_hash").agg(
            count("*").alias("objects")
        )
        policies = self._policies.join(object_counts, "policy_hash")
        attributes = col("traits")
        objects = col("objects")
        total = F.sum("objects").alias("objects")

        # Rights of a user with no attributes. Safe to collect: six rights give at most 64 rows.
        baseline = policies.groupBy(
            _granted_rights(rights.empty_user_attributes())
        ).agg(total)
        baseline_array = baseline.select(
            collect_list(struct("rights", "objects"))
        ).scalar()
        user_baseline = self._users.withColumn("start", baseline_array).select(
            "user_dn", inline("start")
        )

        increment = struct(_granted_rights(attributes), objects)
        decrement = struct(
            _granted_rights(parent_segments(attributes)), (-objects).alias("objects")
        )
        deltas = (
            self._policy_moves()
            .join(policies, "policy_hash")
            .select("so_far", "traits", inline(array(increment, decrement)))
            .groupBy("so_far", "traits", "rights")
            .agg(total)
        )
        user_deltas = lookup_join(
            self._moves, deltas, ["so_far", "traits"], "inner"
        ).select(*user_baseline.columns)
        return (
            user_baseline.union(user_deltas)
            .groupBy("user_dn", "rights")
            .agg(total)
            .filter(objects > 0)
        )

    def _policy_moves(self) -> DataFrame:
        transition_counts = self._moves.groupBy("so_far", "traits").agg(
            count("*").alias("movers"), F.min("user_dn").alias("user_dn")
        )
        return lookup_join(self._steps, transition_counts, "so_far", "inner")

    def _audiences(self) -> DataFrame:
        attributes = col("traits")
        user_count = col("movers")
        increment = _members_struct(
            attributes, user_count, when(user_count == 1, col("user_dn"))
        )
        decrement = _members_struct(parent_segments(attributes), -user_count)
        baseline = _members_struct(
            rights.empty_user_attributes(), self._users.select(count("*")).scalar()
        )
        return (
            self._policy_moves()
            .select("policy_hash", explode(array(increment, decrement)).alias("change"))
            .union(self._policies.select("policy_hash", baseline))
            .groupBy("policy_hash", "change.traits")
            .agg(
                F.sum("change.users").alias("users"),
                F.max("change.user_dn").alias("user_dn"),
            )
            .filter(col("users") > 0)
        )


def with_rights(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``rights`` that each row's ``objectpolicy`` grants to its ``user_dn``.

    Users missing from the directory are evaluated with an empty profile. Rows with a null user or
    policy get no rights.
    """
    hashed_requests = materialize(requests.select("*", policy_hash()), "questions")
    join_keys = ["policy_hash", "user_dn"]
    granted_rights = (
        hashed_requests.select(*join_keys)
        .distinct()
        .join(_parse_policy_rules(hashed_requests), "policy_hash")
        .join(_extract_user_traits(users), "user_dn", "left")
        .select(
            *join_keys,
            _granted_rights(coalesce("held", rights.empty_user_attributes())),
        )
    )
    return (
        lookup_join(hashed_requests, granted_rights, join_keys)
        .select(*requests.columns, "rights")
        .fillna("", ["rights"])
    )


def get_uploader_rights(
    resolved_files: DataFrame, folders: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the uploader's ``rights`` on the deepest existing folder in each file's path.

    ``resolved_files`` comes from ``with_path_resolution``. Uploading requires ``may_create`` on
    that folder.
    """
    deepest_folders = resolved_files.selectExpr(
        "file_id", "user_dn", "deepest_oid as folder_oid"
    )
    policies = folders.selectExpr("oid as folder_oid", "objectpolicy")
    folder_rights = with_rights(
        lookup_join(deepest_folders, policies, "folder_oid"), users
    )
    may_create = col("rights").contains("C").alias("may_create")
    return folder_rights.select(*deepest_folders.columns, "rights", may_create)
