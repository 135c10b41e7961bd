"""Jobs that report run outcomes and determine which files to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from stowline.functions.attributes import get_attribute
from stowline.functions.text import null_if_empty
from stowline.operators.deliveries import RETRY_LIMIT, compute_retry_results
from stowline.operators.records import NO_TARGET, build_audit_entries
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.reports import REPORTS, build_work_unit_lines
from stowline.sinks.routing import AUDIT, QUARANTINE

WORK_LIST = Table("work_list")
RETRY_TABLES = (Table("success"), Table("failure"), Table("pending"))


def append_reports(records: DataFrame, output: str) -> DataFrame:
    """Append one CSV line per work unit and return those lines as read back from the output.

    Work units without a filename cannot be reported and are quarantined.
    """
    invalid_records = (
        records.drop("content").filter(get_attribute("filename").isNull()).distinct()
    )
    report_lines, _ = JobOutput(records.sparkSession, output).append(
        (REPORTS, build_work_unit_lines(records)), (QUARANTINE, invalid_records)
    )
    return report_lines


def requeue_failures(report_lines: DataFrame, output: str) -> DataFrame:
    """Write and return the files with at least one failure and no successes for a target.

    ``report_lines`` may span any number of runs, as returned by ``JobOutput.read(REPORTS)``.
    """
    is_failure = col("route") == "failure"
    first_failure = F.min(
        when(is_failure, struct("uuid", "splitpart", "originalfilename"))
    )
    to_retry = (
        report_lines.groupBy(
            coalesce(null_if_empty("target"), lit(NO_TARGET)).alias("target"), "file"
        )
        .agg(
            count_if(is_failure).alias("failures"),
            count_if(col("route") == "success").alias("successes"),
            first_failure.alias("first"),
        )
        .filter((col("failures") > 0) & (col("successes") == 0))
        .select("target", "file", "failures", "first.*")
    )
    return JobOutput(report_lines.sparkSession, output).append((WORK_LIST, to_retry))[0]


def audit_failures(records: DataFrame, output: str) -> DataFrame:
    """Append the failed work units to the audit table and return the appended rows."""
    return JobOutput(records.sparkSession, output).append(
        (AUDIT, build_audit_entries(records))
    )[0]


def write_retry_results(
    attempts: DataFrame, output: str, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Write successful, permanently failed and pending files to separate tables."""
    job_output = JobOutput(attempts.sparkSession, output)
    return job_output.distribute(
        compute_retry_results(attempts, retry_limit), col("outcome"), RETRY_TABLES
    )
