"""Store sink: catalog events in the event log's schema, and content keyed by object id."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    greatest,
    lit,
    shiftrightunsigned,
    try_add,
    unix_micros,
    xxhash64,
)

from stowline.functions.policy import ALL_RIGHTS
from stowline.operators.events import get_live_folders
from stowline.operators.folders import (
    FolderIndex,
    plan_required_folders,
    with_folder_ids,
    with_folder_settings,
)
from stowline.operators.write_requests import with_banner
from stowline.sinks.outputs import Batch, JobOutput, Table
from stowline.sinks.path_index import PathIndex, StoredPaths
from stowline.sinks.state import WrittenKeys
from stowline.sources.tables import STORE_EVENTS, Store
from stowline.targets import Targets
from stowline.workspace import run_in_background, materialize

CATALOG = Table("catalog", f"{STORE_EVENTS}, target string", partition_by=("target",))
CONTENT = Table(
    "content",
    """oid string, block int, content binary, bytes bigint, sha256 string, mimetype string,
    target string""",
    partition_by=("target",),
)
NEW_FOLDERS = Table("new_folders", "oid string, target string")


def to_catalog_events(
    objects: DataFrame,
    *,
    is_file: bool,
    after_ns: Column | None = None,
    delay_ns: Column | int = 0,
) -> DataFrame:
    """Build catalog events timestamped ``delay_ns`` from now, and always later than ``after_ns``.

    Objects need ``target``, ``oid``, ``parentoid``, ``name``, both policies and a ``banner``.
    Files also need ``source_id``, ``action``, ``size``, ``mimetype``, ``custom`` and ``sha256``.
    """

    def file_column(column: str, sql_type: str = "string") -> Column:
        return col(column) if is_file else lit(None).cast(sql_type)

    now = current_timestamp()
    time_ns = greatest(
        unix_micros(now) * 1000 + delay_ns, try_add(lit(after_ns), lit(1))
    )
    event_hash = xxhash64("target", "oid", time_ns, file_column("source_id"))
    return objects.select(
        shiftrightunsigned(event_hash, 1).alias("event_id"),
        "oid",
        "parentoid",
        "name",
        coalesce(file_column("action"), lit("C")).alias("action"),
        format_string("%x", time_ns).alias("tstamp"),
        file_column("size", "bigint").alias("size"),
        file_column("mimetype").alias("mimetype"),
        "objectpolicy",
        "originalobjectpolicy",
        col("banner").alias("security"),
        file_column("custom").alias("custom"),
        lit(list(ALL_RIGHTS)).alias("policy"),
        lit(is_file).alias("isfile"),
        lit(not is_file).alias("isdir"),
        lit(None).cast("boolean").alias("allowpartialpermissions"),
        file_column("sha256").alias("sha256plain"),
        now.alias("arrived_at"),
        "target",
    )


def _with_written_events(events: DataFrame, output: JobOutput) -> DataFrame:
    return events.unionByName(output.read(CATALOG).select(*events.columns))


def with_writes(store: Store, output: JobOutput) -> Store:
    """Return the store merged with the events and content that jobs have written to ``output``.

    The resulting blobs have a ``block`` column, since large content spans multiple rows.
    """
    updates_df = output.read(CATALOG).filter(col("action") == "U")
    latest_df = updates_df.groupBy(col("oid").alias("updated")).agg(
        F.max("batch").alias("last_batch")
    )
    is_stale = (col("oid") == col("updated")) & (col("batch") < col("last_batch"))
    blobs = (
        output.read(CONTENT)
        .select("oid", "block", "content", "batch")
        .unionByName(store.blobs.withColumn("batch", lit(-1)), allowMissingColumns=True)
        .join(materialize(latest_df, "updates"), is_stale, "left_anti")
        .drop("batch")
    )
    return replace(
        store, events=_with_written_events(store.events, output), blobs=blobs
    )


def get_path_index(
    spark: SparkSession, indexes: str, targets: Targets, target: str
) -> PathIndex:
    """Return a target's path index, stored under the ``indexes`` root directory."""
    index_path = f"{indexes}/{quote(target, safe='')}"
    return PathIndex(spark, index_path, targets.value_of(target, "namespace_oid"))


class StoreView:
    """A writing job's view of the store: the event log plus the job's earlier writes.

    By default, folders are resolved from the full log. If ``indexes`` points to a directory with
    one ``PathIndex`` per target, only events that are not yet indexed are read.
    """

    def __init__(
        self,
        events: DataFrame,
        targets: Targets,
        output: JobOutput,
        indexes: str | None = None,
    ) -> None:
        self.targets = targets
        self.output = output
        self.events = _with_written_events(events, output)
        self._earlier_batches = len(output.batches())
        self._created = WrittenKeys(output, [NEW_FOLDERS], NEW_FOLDERS.schema)

        def build_index() -> FolderIndex:
            return FolderIndex(get_live_folders(self.events), targets.namespaces)

        def refresh_indexes() -> StoredPaths:
            path_indexes = [
                get_path_index(output.spark, indexes, targets, name)
                for name in targets.names
            ]
            for index in path_indexes:
                index.catch_up(events, {output.path: output.read(CATALOG)})
            return StoredPaths(path_indexes)

        use_path_indexes = indexes is not None and bool(targets.rows)
        self._index = run_in_background(
            output.spark, refresh_indexes if use_path_indexes else build_index
        )
        # The generation changes with every write, so new ids do not collide with earlier ones.
        output_version = f"{output.path} {self._earlier_batches}"
        self.generation = output_version if use_path_indexes else self.events.count()

    @property
    def index(self) -> FolderIndex | StoredPaths:
        """The index of existing folders, built in the background while the job reads its source."""
        return self._index.result()

    def plan_folders(self, destinations: DataFrame) -> DataFrame:
        """Return every folder the destinations require, with its creation settings."""
        required_df = plan_required_folders(destinations, self.index)
        planned_df = with_folder_ids(required_df, self.index, self.generation)
        return with_folder_settings(planned_df, self.targets)

    def folder_events(self, planned_df: DataFrame) -> DataFrame:
        """Return a create event for each planned folder that still does not exist."""
        missing_df = planned_df.filter("created")
        if len(self.output.batches()) > self._earlier_batches:
            missing_df = self._created.exclude(missing_df)
        return to_catalog_events(with_banner(missing_df), is_file=False)

    def note_folders(self, batch: Batch, folder_events: DataFrame) -> None:
        """Record created folders so that later batches using this view do not recreate them."""
        self._created.snapshot_if_due(batch)
        batch.write(NEW_FOLDERS, folder_events.select("oid", "target"))
