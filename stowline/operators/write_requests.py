"""Build store write requests: validation, metadata and multipart encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from stowline.functions import jsontext
from stowline.functions.attributes import get_attribute
from stowline.functions.identifiers import is_oid
from stowline.functions.outcomes import all_matching_labels, first_matching_label
from stowline.functions.policy import ALL_RIGHTS
from stowline.functions.sizes import byte_count
from stowline.functions.text import null_if_empty, readable_number

# Multipart templates in the format the store accepts. The placeholders are the boundary, the
# metadata document and the filename.
BOUNDARY_DIGITS = 60
MULTIPART_TYPE = "multipart/form-data; boundary=%1$s"
FRAME_HEAD = (
    '\n--%1$s\nContent-Disposition: form-data; name="metadata"\n\n[\n\n%2$s\n]\n'
    '\n--%1$s\nContent-Disposition: form-data; name="file"; filename="%3$s"\n\n'
)
FRAME_TAIL = "\n--%1$s--\n\n"


def with_request_fields(records: DataFrame) -> DataFrame:
    """Add the write request fields, extracted from each work unit's attributes.

    An unparseable size defaults to 0, and an unknown action defaults to create.
    """
    action = get_attribute("store.action")
    return records.withColumns(
        {
            "parentoid": get_attribute("store.parentoid"),
            "name": get_attribute("filename"),
            "mimetype": get_attribute("mime.type"),
            "size": coalesce(readable_number(get_attribute("file.size")), lit(0)),
            "action": when(action.isin(*ALL_RIGHTS), action).otherwise("C"),
            "objectpolicy": get_attribute("store.objectpolicy"),
            "originalobjectpolicy": null_if_empty(
                get_attribute("store.originalobjectpolicy")
            ),
            "security": null_if_empty(get_attribute("store.security")),
            "custom": null_if_empty(get_attribute("store.custom")),
        }
    )


def with_banner(requests: DataFrame) -> DataFrame:
    """Parse the ``security`` JSON into a ``banner`` struct, null if missing or invalid."""
    return requests.withColumn("banner", jsontext.banner(jsontext.parse("security")))


def with_validation_results(requests: DataFrame) -> DataFrame:
    """Validate each request, adding ``banner``, ``errors`` and ``verdict`` columns.

    A missing filename or MIME type is a per-file ``failure``. The other fields come from settings,
    so errors in them are ``fatal``: every file in the flow will fail until the settings are fixed.
    """
    errors = all_matching_labels(
        {
            "objectpolicy": ~jsontext.is_json("objectpolicy"),
            "parentoid": ~is_oid(col("parentoid")),
            "filename": isnull("name"),
            "mimetype": isnull("mimetype"),
            "security": isnotnull("security") & isnull("banner"),
            "custom": isnotnull("custom") & ~jsontext.is_json("custom"),
        }
    )
    is_file_error = col("errors").isin("filename", "mimetype", "filename,mimetype")
    verdict = first_matching_label(
        {"ok": col("errors") == "", "failure": is_file_error}, "fatal"
    )
    return (
        with_banner(requests)
        .withColumn("errors", errors)
        .withColumn("verdict", verdict)
    )


def nested_members() -> Column:
    """Build the nested JSON fields of the metadata document: policy, ``banner`` and custom data.

    These are the expensive fields to compute, and are often identical for all files of a target.
    """
    nested_fields = {
        "objectpolicy": jsontext.compact("objectpolicy"),
        "security": to_json("banner"),
        "custom": jsontext.compact("custom"),
    }
    return jsontext.drop_null_fields(jsontext.build_object(nested_fields))


def metadata_document(nested_json: Column) -> Column:
    """Build the compact JSON file metadata for a valid request, omitting unset and null fields."""
    scalar_fields = struct(
        "parentoid",
        "name",
        "mimetype",
        "size",
        "action",
        lit(True).alias("isfile"),
        col("originalobjectpolicy").alias("originalObjectPolicy"),
    )
    return jsontext.merge_objects(
        to_json(scalar_fields, {"ignoreNullFields": "true"}), nested_json
    )


def with_multipart_bodies(requests: DataFrame) -> DataFrame:
    """Encode each request's ``metadata``, ``name`` and ``content`` as a multipart ``body``.

    The ``boundary`` is a hash of the payload, so it cannot occur in the payload and a retried task
    produces identical bytes.
    """
    digest = sha2(concat("metadata", "content_sha256"), 256)
    head = format_string(FRAME_HEAD, "boundary", "metadata", "name").cast("binary")
    tail = format_string(FRAME_TAIL, "boundary").cast("binary")
    frame_bytes = octet_length(head) + octet_length(tail) - octet_length("metadata")
    return (
        requests.withColumn("content", coalesce("content", lit(b"")))
        .withColumn("content_sha256", sha2("content", 256))
        .withColumn("boundary", digest.substr(1, BOUNDARY_DIGITS))
        .withColumns(
            {
                "mime_type": format_string(MULTIPART_TYPE, "boundary"),
                "body": concat(head, "content", tail),
                "content_bytes": byte_count("content"),
                "frame_bytes": frame_bytes.cast("bigint"),
            }
        )
    )
