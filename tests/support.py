"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.session import sql_settings
from stowline.sources import tables

SCHEMAS = {
    "store_events": tables.STORE_EVENTS,
    "store_blobs": tables.STORE_BLOBS,
    "store_users": tables.STORE_USERS,
    "store_targets": tables.STORE_TARGETS,
    "principal_map": tables.PRINCIPAL_MAP,
    "user_shares": tables.USER_SHARES,
    "marking_banners": tables.MARKING_BANNERS,
    "source_files": tables.SOURCE_FILES,
    "bucket_objects": tables.BUCKET_OBJECTS,
    "staged_files": tables.STAGED_FILES,
    "send_attempts": tables.SEND_ATTEMPTS,
    "policy_replies": tables.POLICY_REPLIES,
    "listing_replies": tables.LISTING_REPLIES,
    "flow_records": tables.FLOW_RECORDS,
}


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(tables_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables, empty unless rows are given, and return their directory."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, [])),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression for each value, supplying the values as column ``x``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def rows_scanned(df: DataFrame, table: str = "") -> int:
    """Count the rows output by Parquet scans after data skipping, optionally for one table."""
    with sql_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    leaves = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and table in scan.relation().location().rootPaths().toString()
    )


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action`` with a 2 KiB broadcast join threshold."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    before = counter.getCount()
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        action()
    return counter.getCount() - before


def rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows ``action`` writes to output and scratch tables."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    counter = executor_source.metricRegistry().counter("recordsWritten")
    before = counter.getCount()
    action()
    return counter.getCount() - before


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_row_counts(
    table: pa.Table, columns: Sequence[str], json_columns: Sequence[str]
) -> Counter:
    def normalize(name: str, value: object) -> object:
        if isinstance(value, float):
            return float(f"{round(value, 9):.8g}")
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return Counter(
        tuple(normalize(name, row[name]) for name in columns)
        for row in table.to_pylist()
    )


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    ignored_columns: Sequence[str] = (),
    json_columns: Sequence[str] = (),
) -> None:
    """Assert equal columns, types and rows, excluding ``ignored_columns`` from ``actual``."""
    columns = expected.column_names
    assert [
        name for name in actual.column_names if name not in ignored_columns
    ] == columns
    assert actual.select(columns).schema.types == expected.schema.types
    actual_counts, expected_counts = (
        _to_row_counts(table, columns, json_columns) for table in (actual, expected)
    )
    surplus = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not surplus and not missing
    ), f"{columns}\nsurplus {surplus[:3]}\nmissing {missing[:3]}"
