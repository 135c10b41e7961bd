"""Route valid and rejected rows to separate tables, writing each row to exactly one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from stowline.sinks.outputs import JobOutput, Table

# The quarantine table holds invalid input; the audit table records failed file transfers.
QUARANTINE = Table("quarantine")
AUDIT = Table("audit")


def route(df: DataFrame, output_path: str, table: Table, is_valid: Column) -> DataFrame:
    """Append valid rows to ``table``, quarantine the rest, and return all written rows."""
    destination = when(is_valid, table.name).otherwise(QUARANTINE.name)
    return JobOutput(df.sparkSession, output_path).distribute(
        df, destination, [table, QUARANTINE]
    )
