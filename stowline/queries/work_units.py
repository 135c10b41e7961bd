"""Queries over outbound work units: MIME types, attributes, write requests and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stowline.functions.attributes import get_attribute
from stowline.functions.mime import get_mime_source, mime_type
from stowline.operators import records
from stowline.operators.deliveries import reconcile_deliveries
from stowline.operators.write_requests import with_multipart_bodies
from stowline.plans import reporting, requests
from stowline.queries.deployment import LOCAL, REMOTE, new_output_dir
from stowline.sources.tables import Tables

HEADER_KEY_PATTERN = "^x-|_DN"


def _read_distinct_work_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .flow_records.select("uuid", "target", "attributes")
        .distinct()
    )


def identify_mime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source file's MIME type from its magic bytes, falling back to its filename."""
    input_cols = col("content"), col("filename")
    mime_types_df = Tables(spark, data_dir).source_files.select(
        "file_id",
        mime_type(*input_cols).alias("mimetype"),
        get_mime_source(*input_cols).alias("basis"),
    )
    return mime_types_df.distinct()


def validate_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each work unit and classify failures as file or configuration errors."""
    validated_df = requests.validate_records(
        Tables(spark, data_dir).flow_records, new_output_dir(spark)
    )
    return validated_df.select("uuid", "verdict", "errors")


def build_write_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metadata document for each valid work unit's write request."""
    work_units_df = Tables(spark, data_dir).flow_records.drop("content")
    return requests.write_manifest(work_units_df, new_output_dir(spark)).select(
        "uuid",
        "parentoid",
        "name",
        "mimetype",
        "size",
        "action",
        "originalobjectpolicy",
        col("banner.label").alias("security_label"),
        "metadata",
    )


def frame_write_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the multipart request body (metadata and content) for each valid work unit."""
    manifest_df = requests.write_manifest(
        Tables(spark, data_dir).flow_records, new_output_dir(spark)
    )
    return with_multipart_bodies(manifest_df).select(
        "uuid",
        "boundary",
        "mime_type",
        "body",
        "content_bytes",
        "content_sha256",
        "frame_bytes",
    )


def select_header_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each work unit's request headers from matching attributes and two configured values."""
    extra_headers = {
        "x-origin": "bulk-flow",
        "x-file-owner": get_attribute("file.owner"),
    }
    return records.build_request_headers(
        _read_distinct_work_units(spark, data_dir), HEADER_KEY_PATTERN, extra_headers
    )


def update_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and target, default retry to 0, and drop Unix permissions before sending."""
    rules = {
        "file.size": coalesce(get_attribute("s3.length"), get_attribute("file.size")),
        "target-instance": coalesce("target", get_attribute("target-instance")),
        "retry": coalesce(get_attribute("retry"), lit("0")),
        "file.owner": None,
        "file.group": None,
        "file.permissions": None,
    }
    return records.explode_attributes(
        records.with_attributes(_read_distinct_work_units(spark, data_dir), rules)
    )


def write_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the work units to each target's success and failure CSV, and read the lines back."""
    report_df = reporting.append_reports(
        Tables(spark, data_dir).flow_records, new_output_dir(spark)
    )
    return report_df.select(
        "uuid",
        "target",
        "route",
        "logdate",
        "file",
        "size",
        "splitpart",
        "originalfilename",
    )


def failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each failed work unit with its error and all of its attributes."""
    return reporting.audit_failures(
        Tables(spark, data_dir).flow_records, new_output_dir(spark)
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processed file, part and byte counts by day, target and route."""
    return records.aggregate_daily_totals(Tables(spark, data_dir).flow_records)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final delivery outcome per file and target, allowing up to two retries."""
    return reporting.write_retry_results(
        Tables(spark, data_dir).send_attempts, new_output_dir(spark)
    )


def reconcile_target_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source file was delivered to both instances, one or neither."""
    tables = Tables(spark, data_dir)
    return reconcile_deliveries(
        tables.source_files, tables.send_attempts, LOCAL, REMOTE
    )
