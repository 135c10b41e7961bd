"""Request and reply handling for the service that converts markings and permissions to policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    get,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from stowline.functions import jsontext
from stowline.functions.attributes import get_attribute
from stowline.functions.evaluation import evaluate_once
from stowline.functions.outcomes import first_matching_label, is_http_success
from stowline.functions.paths import ensure_trailing_slash
from stowline.functions.text import ascii_lower, trimmed
from stowline.operators.permissions import ACTIONS
from stowline.operators.skew import first_per_key, lookup_join

CONVERSION_ENDPOINT = "convert/addpermissions"
STORED_BODY_LENGTH = 256

_JSON_PARTS = ("objectpolicy", "security", "originalobjectpolicy")
REPLY_PARTS = ("lisp", "policy_label", "security_label", *_JSON_PARTS)


def build_conversion_requests(records: DataFrame, service_url: str) -> DataFrame:
    """Return each work unit's ``outcome`` and, if ``ok``, its ``request`` and ``request_url``.

    Requests with the same JSON value share a ``request_key``, regardless of formatting.
    """
    acm = get_attribute("acm")
    permission = get_attribute("permission")
    parsed = records.select(
        "uuid",
        acm.alias("acm"),
        permission.alias("permission"),
        jsontext.canonicalize_object(acm).alias("acm_value"),
        jsontext.canonicalize_object(permission).alias("permission_value"),
    ).distinct()
    outcome = first_matching_label(
        {"bad_acm": isnull("acm_value"), "bad_permission": isnull("permission_value")},
        "ok",
    )
    request = jsontext.build_object(
        {"acm": jsontext.compact("acm"), "permissions": jsontext.compact("permission")}
    )
    url = concat(
        ensure_trailing_slash(trimmed(lit(service_url))), lit(CONVERSION_ENDPOINT)
    )
    return parsed.withColumns(
        {
            "outcome": outcome,
            "request": when(outcome == "ok", request),
            "request_url": when(outcome == "ok", url),
            "request_key": sha2(concat("acm_value", "permission_value"), 256),
        }
    ).drop("acm_value", "permission_value")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests, adding ``first_uuid`` and a work unit count (``sharing``)."""
    return (
        requests.filter(col("outcome") == "ok")
        .groupBy("request_key", "request_url")
        .agg(
            F.min("request").alias("request"),
            F.min("uuid").alias("first_uuid"),
            count("*").alias("sharing"),
        )
    )


def parse_replies(
    replies: DataFrame, stored_length: int = STORED_BODY_LENGTH
) -> DataFrame:
    """Replace each reply's ``body`` with its ``outcome`` and, if that is ``ok``, ``REPLY_PARTS``.

    The full body is parsed. A truncated copy is kept in ``stored_body`` to diagnose failures.
    """
    body = col("body")

    def extract_json(name: str) -> Column:
        # Spark's JSON parser serializes a nested field much faster than a variant does, but it
        # unquotes strings and fails on deeply nested input. Rule out objects first, because
        # inferring their type is expensive.
        text = col("texts")[name]
        field = jsontext.get_field(body, name)
        is_string = ~jsontext.is_object(field) & (
            jsontext.get_field_type(body, name) == "STRING"
        )
        json_text = when(is_string, jsontext.quoted(text)).otherwise(text)
        return when(text.isNull(), jsontext.serialize(field)).otherwise(json_text)

    reply_parts = {
        "lisp": jsontext.get_typed_field(body, "lisp"),
        "policy_label": jsontext.get_typed_field(body, "objectpolicy.label"),
        "security_label": jsontext.get_typed_field(body, "security.label"),
        **{name: extract_json(name) for name in _JSON_PARTS},
    }
    body_columns = {
        "stored_body": body.substr(1, stored_length),
        "texts": from_json(body, ", ".join(f"{name} string" for name in _JSON_PARTS)),
        "body": jsontext.parse(body),
    }
    outcome = first_matching_label(
        {
            "bad_status": ~is_http_success(col("status_code")),
            "bad_body": ~jsontext.is_object(body),
            "no_lisp": reply_parts["lisp"].isNull(),
        },
        "ok",
    )
    is_ok = col("outcome") == "ok"
    return (
        replies.withColumns(body_columns)
        .withColumn("outcome", outcome)
        .withColumns({name: when(is_ok, reply_parts[name]) for name in REPLY_PARTS})
        .drop("body", "texts")
    )


def merge_headers(replies: DataFrame) -> DataFrame:
    """Return one row per reply and header name, merging repeats into a comma-separated value."""
    non_null_headers = F.filter(
        "headers", lambda entry: entry.key.isNotNull() & entry.value.isNotNull()
    )
    normalized = replies.select("reply_id", non_null_headers.alias("headers")).select(
        "reply_id",
        transform("headers.key", ascii_lower).alias("names"),
        col("headers.value").alias("values"),
    )
    header_values = F.filter(
        "values", lambda _, index: get("names", index) == col("header")
    )
    merged_value = concat_ws(", ", array_remove(transform("values", trimmed), ""))
    entry_count = array_size("values").cast("bigint")
    return (
        normalized.withColumn("header", explode(array_distinct("names")))
        .withColumn("values", header_values)
        .select(
            "reply_id",
            "header",
            entry_count.alias("entries"),
            when(entry_count == 1, get("values", 0))
            .otherwise(merged_value)
            .alias("value"),
        )
    )


def _request_key(allow_lists: Column) -> Column:
    """Hash the marking and sorted allow lists into a compact, non-null join key."""
    request = struct(col("acm_value"), allow_lists.alias("lists"))
    return coalesce(sha2(to_json(request), 256), lit(""))


def _allow_lists(document: Column) -> Column:
    def normalize_allow_list(action: str) -> Column:
        path = f"{action}.allow"
        is_string_array = jsontext.get_field_type(document, path).isin(
            "ARRAY<STRING>", "ARRAY<VOID>"
        )
        principals = try_variant_get(document, f"$.{path}", "array<string>")
        return when(is_string_array, sort_array(array_distinct(principals)))

    return array(*map(normalize_allow_list, ACTIONS))


def with_logged_policies(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Join files to the latest service reply for their marking (``acm``) and permissions.

    ``files`` comes from ``with_permissions``. Adds ``policy_outcome``, ``reply_id`` and, if
    the outcome is ``ok``, ``REPLY_PARTS``. The latest reply is used even if it is a failure:
    falling back to an older one could grant access that has since been revoked.
    """
    acm_value = jsontext.canonicalize_object("acm")
    reply_key = _request_key(evaluate_once(jsontext.parse("permission"), _allow_lists))
    keyed_replies = replies.withColumn("acm_value", acm_value).withColumn(
        "key", reply_key
    )
    latest_replies = first_per_key(
        keyed_replies, ["key"], [desc("replied_at"), desc("reply_id")]
    )
    parsed_replies = parse_replies(latest_replies).select(
        "key", "reply_id", *REPLY_PARTS
    )

    is_valid_request = col("valid") & col("acm_value").isNotNull()
    keyed_files = files.withColumn("acm_value", acm_value).withColumn(
        "key", when(is_valid_request, _request_key(array(*ACTIONS.values())))
    )
    outcome = first_matching_label(
        {
            "bad_permissions": ~col("valid"),
            "bad_acm": isnull("acm_value"),
            "no_reply": isnull("reply_id"),
            "bad_reply": isnull("lisp"),
        },
        "ok",
    )
    joined = lookup_join(keyed_files, parsed_replies, "key").withColumn(
        "policy_outcome", outcome
    )
    return joined.drop("key", "acm_value")
