"""Standard deployment settings shared across queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowline.operators.ranges import SplitSettings
from stowline.plans.incremental import Run
from stowline.sources.tables import Tables
from stowline.targets import Targets
from stowline.workspace import scratch_folder

LOCAL = "local"
REMOTE = "remote"
BOTH = (LOCAL, REMOTE)

# Files in these tables are only a few kilobytes, so the split sizes are scaled down to match.
SMALL_SPLIT_SETTINGS = SplitSettings(piece_size="1K", max_size="100KB")

WEEKLY_RUNS = (
    Run(1, datetime(2024, 3, 8, tzinfo=UTC)),
    Run(2, datetime(2024, 3, 15, tzinfo=UTC)),
    Run(3, datetime(2024, 3, 22, tzinfo=UTC)),
    Run(4),
)


def is_in_run_window(run: Run, arrival_column: str) -> Column:
    """Return whether the timestamp in ``arrival_column`` falls within a weekly run's window."""
    arrival_time = col(arrival_column)
    is_new = (
        lit(True)
        if run.number == 1
        else arrival_time >= WEEKLY_RUNS[run.number - 2].cutoff
    )
    return is_new if run.cutoff is None else is_new & (arrival_time < run.cutoff)


def new_output_dir(spark: SparkSession) -> str:
    """Return an unused scratch directory for job output."""
    return scratch_folder(spark, "output")


def get_local_namespace(tables: Tables) -> str | None:
    """Return the id of the folder that contains the local instance's user folders."""
    return Targets.load(tables.store_targets, [LOCAL]).value_of(LOCAL, "namespace_oid")


def get_files_by_origin(tables: Tables, origin: str) -> DataFrame:
    """Return the source files with the given origin, ``disk`` or ``ftp``."""
    return tables.source_files.filter(col("origin") == origin)


def get_distinct_files(tables: Tables, *columns: str) -> DataFrame:
    """Select ``file_id`` and the given columns from the source files, and deduplicate the rows."""
    return tables.source_files.select("file_id", *columns).distinct()
