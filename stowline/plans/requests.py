"""Jobs that build requests to the store and the policy service, and ingest their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from stowline.operators import policy_service, write_requests
from stowline.operators.permissions import permission_document, with_permissions
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.routing import QUARANTINE, route
from stowline.sources.listing_replies import decode_listings
from stowline.workspace import materialize

PERMISSIONS = Table("permissions")
CONVERSION_REQUESTS = Table("conversion_requests")
REPLIES = Table("replies")
FILE_POLICIES = Table("file_policies")
VALID_RECORDS = Table("valid_records")
MANIFEST = Table("manifest")
LISTED_RECORDS = Table("listed_records")

_PERMISSION_COLUMNS = ("file_id", "file_owner", "file_group", "file_permissions")


def derive_permissions(
    files: DataFrame, principal_map: DataFrame, output: str
) -> DataFrame:
    """Write each file's allow lists, and quarantine files with a missing or invalid mode."""
    permissions = with_permissions(
        files.select(*_PERMISSION_COLUMNS).distinct(), principal_map
    )
    reason = when(isnull("file_permissions"), "no_mode").when(~col("valid"), "bad_mode")
    permission_docs = permissions.withColumns(
        {"permission": permission_document(), "reason": reason}
    )
    return route(permission_docs, output, PERMISSIONS, col("valid"))


def prepare_conversions(records: DataFrame, service_url: str, output: str) -> DataFrame:
    """Write deduplicated conversion requests, and quarantine work units with invalid JSON.

    Returns every work unit with its request, the ``first_uuid`` with an identical request, and the
    number of work units ``sharing`` it.
    """
    requests = materialize(
        policy_service.build_conversion_requests(records, service_url), "requests"
    )
    distinct_requests, _ = JobOutput(records.sparkSession, output).append(
        (CONVERSION_REQUESTS, policy_service.deduplicate_requests(requests)),
        (QUARANTINE, requests.filter(col("outcome") != "ok")),
    )
    return requests.join(
        distinct_requests.drop("request", "request_url"), "request_key", "left"
    )


def ingest_replies(replies: DataFrame, output: str) -> DataFrame:
    """Write the policies parsed from the service's replies, and quarantine failed replies."""
    parsed = policy_service.parse_replies(
        replies.select("reply_id", "status_code", "body")
    )
    return route(parsed, output, REPLIES, col("outcome") == "ok")


def assign_policies(
    files: DataFrame, principal_map: DataFrame, replies: DataFrame, output: str
) -> DataFrame:
    """Write the policy the service returned for each file, and quarantine files without one."""
    permissions = with_permissions(
        files.select(*_PERMISSION_COLUMNS, "acm").distinct(), principal_map
    )
    file_policies = policy_service.with_logged_policies(permissions, replies)
    return route(file_policies, output, FILE_POLICIES, col("policy_outcome") == "ok")


def _validate_requests(records: DataFrame) -> DataFrame:
    requests = write_requests.with_request_fields(records.dropDuplicates(["uuid"]))
    return write_requests.with_validation_results(requests)


def validate_records(records: DataFrame, output: str) -> DataFrame:
    """Write valid work units, quarantine invalid ones, and return both."""
    validated = _validate_requests(records).select(
        *records.columns, "verdict", "errors"
    )
    return route(validated, output, VALID_RECORDS, col("verdict") == "ok")


def write_manifest(records: DataFrame, output: str) -> DataFrame:
    """Write and return the request for each valid work unit, with its ``metadata`` document.

    The other columns of ``records`` are preserved, and invalid work units are quarantined.
    """
    is_valid = col("verdict") == "ok"
    metadata = write_requests.metadata_document(write_requests.nested_members())
    requests = _validate_requests(records).withColumn(
        "metadata", when(is_valid, metadata)
    )
    return route(requests, output, MANIFEST, is_valid).filter(is_valid)


def ingest_listings(replies: DataFrame, output: str) -> DataFrame:
    """Write the records parsed from raw listings, and quarantine invalid input with its raw text."""
    return route(
        decode_listings(replies), output, LISTED_RECORDS, col("status") == "ok"
    )
