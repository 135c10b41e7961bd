"""A persistent index of the paths in a namespace, updated incrementally from new events.

Each object is stored as a *node*: the fields of its latest event and, if it is in the namespace,
its encoded path (``place``). That path ``resolves`` unless a folder on it is shadowed by an older
folder with the same parent and name. Nodes outside the namespace are stored too, since a single
move or late-arriving event can bring them in.

Nodes are stored in four bucketed tables, one per access pattern: by ID, by parent, by path and by
subtree. A run reads the buckets of the objects in its events, their siblings and any moved
subtrees, and appends only the nodes that changed.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from stowline.errors import SettingsError
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import join_segments
from stowline.operators.events import (
    is_folder,
    is_live,
    get_latest_per_object,
    filter_valid_events,
)
from stowline.operators.folders import get_oldest_per_name
from stowline.operators.skew import lookup_join
from stowline.operators.tree import fold_ancestors
from stowline.sinks.outputs import Batch, JobOutput, Table, bucket_of
from stowline.sinks.state import DeletableTable, KeyedTable, collect_buckets
from stowline.sources.tables import STORE_EVENTS
from stowline.workspace import materialize, materialize_with_metrics

_EVENT_COLUMNS = (
    """oid event_id time_ns live is_folder parentoid name size sha256plain""".split()
)
_COLUMNS = [*_EVENT_COLUMNS, "hidden", "place", "resolves"]
_NODE_SCHEMA = """oid string, event_id bigint, time_ns bigint, live boolean, is_folder boolean,
    parentoid string, name string, size bigint, sha256plain string, hidden boolean, place string,
    resolves boolean"""
# All nodes of a user folder share a bucket, in which a subtree is a contiguous range of paths.
_USER_FOLDER = "substring_index(place, '/', 2)"

BY_ID = Table("by_id", _NODE_SCHEMA, bucket_by=["oid"])
BY_PARENT = Table(
    "by_parent", f"{_NODE_SCHEMA}, erased boolean", bucket_by=["parentoid"]
)
BY_PATH = Table(
    "by_path", "place string, oid string, erased boolean", bucket_by=["place"]
)
BY_SUBTREE = Table(
    "by_subtree", BY_PARENT.schema, bucket_by=[_USER_FOLDER], sort_by=["place"]
)
PATH_CHANGES = Table(
    "path_changes",
    """oid string, change string, old_path string, new_path string, old_resolves boolean,
    new_resolves boolean, inherited boolean""",
)
PROGRESS = Table("progress", "namespace string, marks map<string, bigint>")

# Moved subtrees are traversed breadth-first to this depth; deeper levels use pointer jumping.
WALKED_LEVELS = 32
_LOG = "log"


def _escape_name(name: Column | str) -> Column:
    """Percent-encode ``%`` and ``/`` so that a slash in an encoded path is always a separator."""
    return replace(replace(name, lit("%"), lit("%25")), lit("/"), lit("%2F"))


def _encode_path(names: Column) -> Column:
    return when(
        names.isNotNull(),
        join_segments(transform(names, lambda name: _escape_name(name))),
    )


def _decode_path(place: Column | str) -> Column:
    return replace(replace(place, lit("%2F"), lit("/")), lit("%25"), lit("%"))


def _is_live_folder(prefix: str = "") -> Column:
    return (col(f"{prefix}live") & col(f"{prefix}is_folder")).eqNullSafe(True)


def _is_subtree_moved() -> Column:
    def get_position(prefix: str) -> Column:
        columns = (f"{prefix}{name}" for name in ("parentoid", "name", "hidden"))
        return when(_is_live_folder(prefix), struct(*columns))

    return ~get_position("").eqNullSafe(get_position("old."))


def _as_unchanged_nodes(stored_df: DataFrame) -> DataFrame:
    """Convert stored nodes to the changed-node schema, copying their current state into ``old``."""
    return stored_df.select(*_EVENT_COLUMNS, struct(*_COLUMNS).alias("old"), "hidden")


class PathIndex:
    """The index of one namespace in one output folder. Each run is one batch, numbered from 1."""

    def __init__(self, spark: SparkSession, output: str, namespace: str | None) -> None:
        self.output = JobOutput(spark, output)
        self.namespace = namespace
        self._by_id = KeyedTable(self.output, BY_ID, ["oid"])
        self._by_parent = DeletableTable(
            self.output, BY_PARENT, ["parentoid", "name", "oid"]
        )
        self._by_path = DeletableTable(self.output, BY_PATH, ["place", "oid"])
        self._by_subtree = DeletableTable(self.output, BY_SUBTREE, ["place", "oid"])

    @property
    def last_run(self) -> int:
        """The number of the latest completed run, or 0 if there is none."""
        return max(self.output.batches(), default=0)

    def update(self, events: DataFrame, run_number: int | None = None) -> None:
        """Merge new events. Superseded events, replayed events and repeated runs have no effect."""
        if run_number is None or run_number > self.last_run:
            self._merge(events, run_number or self.last_run + 1, self._marks())

    def catch_up(
        self, log_df: DataFrame, job_events: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Merge the events that have arrived in the store's log since the last call.

        ``job_events`` maps names to event tables that jobs append to by ``batch`` and that the log
        may not reflect yet. Watermark filters are pushed down, so old events are not read.
        """
        watermarks = self._marks()
        if _LOG in watermarks:
            log_df = log_df.filter(
                col("arrived_at") >= timestamp_micros(lit(watermarks[_LOG]))
            )
        new_events_df = log_df.withColumns(
            {"feed": lit(_LOG), "mark": unix_micros("arrived_at")}
        )
        for name, events_df in (job_events or {}).items():
            unprocessed_df = events_df.filter(col("batch") > watermarks.get(name, -1))
            new_events_df = new_events_df.union(
                unprocessed_df.select(*log_df.columns, lit(name), "batch")
            )
        new_watermarks = dict(
            new_events_df.groupBy("feed").agg(F.max("mark")).collect()
        )
        if new_watermarks:
            self._merge(new_events_df, self.last_run + 1, watermarks | new_watermarks)

    def entries(self, names: Sequence[str] = ()) -> DataFrame:
        """Return each live object under a folder path, with its ``path`` and ``resolves`` flag.

        Defaults to the whole index. A subtree is read with a range scan of a single bucket.
        """
        _, descendants_df = self._around(names)
        return descendants_df.select(
            *_EVENT_COLUMNS, _decode_path("place").alias("path"), "resolves"
        ).drop("live")

    def as_log(self, names: Sequence[str] = ()) -> DataFrame:
        """Return one event per object along or under a folder path, in the event log's schema.

        A listing or download of that directory finds the same files as with the full log, at a cost
        proportional to the directory's size. Fields that are not indexed, like policies, are null.
        """
        indexed_cols = {name: col(name) for name in _EVENT_COLUMNS}
        indexed_cols |= {"action": lit("C"), "isfile": ~col("is_folder")}
        indexed_cols["tstamp"] = format_string("%x", "time_ns")
        columns = (
            lit(indexed_cols.get(field.name)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(STORE_EVENTS)
        )
        return DataFrame.union(*self._around(names)).select(*columns)

    def changes(self) -> DataFrame:
        """Return the changes of each ``run``: ``added``, ``dropped``, ``moved`` or ``flag``.

        A change is ``inherited`` if it was not caused by an event on the object itself.
        """
        changes_df = self.output.read(PATH_CHANGES)
        return changes_df.select(col("batch").cast("bigint").alias("run"), "*").drop(
            "batch"
        )

    def folders_at(self, paths_df: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Look up the folder ``oid`` that each ``place`` resolves to, if any."""
        return self._by_path.current(paths_df.select("place"), buckets).select(
            "place", "oid"
        )

    def children(
        self, keys_df: DataFrame, buckets: Collection[int] | None
    ) -> DataFrame:
        """Return the live children of each ``parentoid``, also matching on ``name`` if given.

        A lookup by name shuffles few siblings, regardless of folder size.
        """
        if "name" not in keys_df.columns:
            return self._by_parent.current(keys_df, buckets).select(*_COLUMNS)
        candidates_df = self._by_parent.around(keys_df, buckets)
        return candidates_df.join(keys_df, ["parentoid", "name"], "left_semi").select(
            *_COLUMNS
        )

    def _around(self, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the nodes at each prefix of a path, and the path's descendants."""
        path_col = _encode_path(lit(list(names)).cast("array<string>")).alias("place")
        path_df = self.output.spark.range(0, 1, 1, 1).select(path_col)
        encoded_path, bucket = path_df.select(
            "place", bucket_of(expr(_USER_FOLDER))
        ).first()
        nodes_df = self._by_subtree.current(buckets=[bucket] if names else None)
        prefixes = list(accumulate(encoded_path.split("/"), "{}/{}".format))
        is_on_path = col("place").isin(prefixes)
        is_descendant = col("place").startswith(f"{encoded_path}/")
        return nodes_df.filter(is_on_path), nodes_df.filter(is_descendant)

    def _marks(self) -> dict[str, int]:
        progress = self.output.read_last(PROGRESS).first()
        if progress is not None and progress.namespace != self.namespace:
            raise SettingsError(
                f"{self.output.path} indexes the namespace {progress.namespace}"
            )
        return {} if progress is None else progress.marks

    def _merge(
        self, events: DataFrame, run_number: int, watermarks: Mapping[str, int]
    ) -> None:
        watermark_map = create_map(
            *(lit(value) for pair in watermarks.items() for value in pair)
        )
        progress_df = self.output.spark.range(0, 1, 1, 1).select(
            lit(self.namespace).cast("string").alias("namespace"),
            watermark_map.cast("map<string, bigint>").alias("marks"),
        )
        with self.output.batch(run_number) as batch:
            batch.write(PROGRESS, progress_df)
            changed_df, parent_buckets = self._changed(events)
            if parent_buckets:
                seeds_df, moved_buckets = self._with_rivals(changed_df, parent_buckets)
                affected_df = seeds_df.unionByName(self._below(seeds_df, moved_buckets))
                self._store(batch, self._placed(affected_df, seeds_df, parent_buckets))

    def _changed(self, events: DataFrame) -> tuple[DataFrame, set[int]]:
        """Return new or updated objects, and the buckets of their old and new parents."""
        valid_df = filter_valid_events(events).filter(col("oid") != self.namespace)
        incoming_df = valid_df.withColumns(
            {"live": is_live(), "is_folder": is_folder()}
        ).select(*_EVENT_COLUMNS)
        (buckets,) = incoming_df.agg(collect_buckets("oid")).first()
        stored_df = _as_unchanged_nodes(
            self._by_id.around(incoming_df, buckets)
        ).select("oid", "old")
        # Ranking already partitions both sides by ID, so the join needs no extra shuffle.
        latest_df = get_latest_per_object(incoming_df)
        is_newer = struct("time_ns", "event_id") > struct("old.time_ns", "old.event_id")
        changed_df = latest_df.join(stored_df, "oid", "left").filter(
            isnull("old") | is_newer
        )
        parent_bucket_aggs = {
            "new": collect_buckets("parentoid"),
            "old": collect_buckets("old.parentoid"),
        }
        changed_df, metrics = materialize_with_metrics(
            changed_df, "changed", **parent_bucket_aggs
        )
        return changed_df, {*metrics["new"], *metrics["old"]}

    def _with_rivals(
        self, changed: DataFrame, parents: set[int]
    ) -> tuple[DataFrame, list[int]]:
        """Resolve folder name conflicts and add same-name siblings whose ``hidden`` flag changed.

        Returns these seed nodes and the buckets of the folders whose subtree moved.
        """
        new_names_df = changed.filter(_is_live_folder()).select("parentoid", "name")
        old_folders_df = changed.filter(_is_live_folder("old."))
        old_names_df = old_folders_df.select("old.parentoid", "old.name")
        same_name_df = self.children(new_names_df.union(old_names_df), parents).filter(
            "is_folder"
        )
        same_name_df = _as_unchanged_nodes(
            same_name_df.join(old_folders_df, "oid", "left_anti")
        )
        candidates_df = changed.filter(_is_live_folder()).unionByName(
            same_name_df.drop("hidden")
        )
        oldest_df = get_oldest_per_name(candidates_df).select(
            "oid", lit(False).alias("hidden")
        )
        other_nodes_df = changed.filter(~_is_live_folder()).withColumn(
            "hidden", lit(False)
        )
        flagged_df = (
            candidates_df.join(oldest_df, "oid", "left")
            .fillna(True, "hidden")
            .unionByName(other_nodes_df)
        )
        is_unchanged = struct("event_id", "hidden") == struct(
            "old.event_id", "old.hidden"
        )
        moved_buckets_agg = collect_buckets("oid", where=_is_subtree_moved())
        seeds_df, metrics = materialize_with_metrics(
            flagged_df.filter(~is_unchanged), "seeds", moving=moved_buckets_agg
        )
        return seeds_df, metrics["moving"]

    def _below(self, seeds_df: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Return the stored descendants of seeds whose subtree moved, excluding the seeds.

        The traversal never re-enters a moved seed, so it visits no node twice, even in a cycle.
        """
        frontier_df = moved_roots_df = seeds_df.filter(_is_subtree_moved()).select(
            "oid"
        )
        level_dfs = []
        while buckets and self.last_run and len(level_dfs) < WALKED_LEVELS:
            level_df = self.children(frontier_df.toDF("parentoid"), buckets)
            level_df = level_df.join(moved_roots_df, "oid", "left_anti")
            folder_buckets_agg = collect_buckets("oid", where=col("is_folder"))
            level_df, metrics = materialize_with_metrics(
                level_df, "level", entered=folder_buckets_agg
            )
            level_dfs.append(level_df)
            frontier_df = level_df.filter("is_folder").select("oid")
            buckets = metrics["entered"]
        if buckets and self.last_run:
            folders_df = self._by_parent.current().filter("is_folder")
            edges_df = folders_df.selectExpr("oid", "parentoid as up")
            roots_df = fold_ancestors(
                edges_df.join(moved_roots_df.union(frontier_df), "oid", "left_anti")
            )
            deep_folders_df = roots_df.join(
                frontier_df.toDF("up"), "up", "left_semi"
            ).select("oid")
            remaining_df = self.children(
                frontier_df.union(deep_folders_df).toDF("parentoid"), None
            )
            level_dfs.append(
                materialize(
                    remaining_df.join(moved_roots_df, "oid", "left_anti"), "level"
                )
            )
        descendants_df = reduce(
            DataFrame.unionByName, level_dfs, self._by_id.rows([]).drop("batch")
        )
        return _as_unchanged_nodes(descendants_df.join(seeds_df, "oid", "left_anti"))

    def _placed(
        self, affected_df: DataFrame, seeds_df: DataFrame, parents: set[int]
    ) -> DataFrame:
        """Recompute the affected nodes' paths and return the nodes that differ from ``old``."""
        parents_df = self._by_id.current(
            seeds_df.selectExpr("parentoid as oid"), parents
        )
        old_folders_df = affected_df.filter(_is_live_folder("old."))
        unaffected_df = parents_df.filter(_is_live_folder()).join(
            old_folders_df, "oid", "left_anti"
        )
        root_cols = lit(self.namespace), lit(""), lit(True)
        base_paths_df = unaffected_df.select("oid", "place", "resolves")
        base_paths_df = base_paths_df.union(
            self.output.spark.range(0, 1, 1, 1).select(*root_cols)
        )
        base_paths_df = base_paths_df.toDF("parentoid", "base", "base_resolves")

        segment = join_segments(_escape_name("name"))
        is_visible = ~col("hidden")
        edges_df = affected_df.filter(_is_live_folder()).select(
            "oid", "parentoid", segment, is_visible
        )
        edges_df = edges_df.toDF("oid", "up", "way", "clear")
        relative_paths_df = fold_ancestors(edges_df, way=concat, clear=operator.and_)
        moved_df = relative_paths_df.withColumnRenamed("up", "parentoid").join(
            base_paths_df, "parentoid"
        )
        moved_df = moved_df.selectExpr(
            "oid", "concat(base, way)", "base_resolves and clear"
        )

        encoded_path = when(col("live"), concat("base", segment))
        resolves = when(encoded_path.isNotNull(), col("base_resolves") & is_visible)
        nodes_df = lookup_join(affected_df, base_paths_df.union(moved_df), "parentoid")
        nodes_df = nodes_df.withColumns(
            {"place": encoded_path, "resolves": resolves}
        ).select(*_COLUMNS, "old")
        return materialize(
            nodes_df.filter(~struct(*_COLUMNS).eqNullSafe(col("old"))), "nodes"
        )

    def _store(self, batch: Batch, nodes_df: DataFrame) -> None:
        old_df = nodes_df.select("old.*")
        new_df = nodes_df.drop("old")
        has_path = isnotnull("place")
        is_resolvable_folder = col("is_folder") & col("resolves")
        self._by_id.add(batch, new_df)
        self._by_parent.exchange(batch, old_df.filter("live"), new_df.filter("live"))
        self._by_subtree.exchange(
            batch, old_df.filter(has_path), new_df.filter(has_path)
        )
        folder_paths_df = new_df.filter(is_resolvable_folder).select("place", "oid")
        self._by_path.exchange(
            batch, old_df.filter(is_resolvable_folder), folder_paths_df
        )

        old_path = _decode_path("old.place")
        new_path = _decode_path("place")
        change_conditions = {
            "added": old_path.isNull() & new_path.isNotNull(),
            "dropped": old_path.isNotNull() & new_path.isNull(),
            "moved": old_path != new_path,
            "flag": col("old.resolves") != col("resolves"),
        }
        changes_df = nodes_df.select(
            "oid",
            first_matching_label(change_conditions, None).alias("change"),
            old_path.alias("old_path"),
            new_path.alias("new_path"),
            col("old.resolves").alias("old_resolves"),
            col("resolves").alias("new_resolves"),
            col("event_id").eqNullSafe(col("old.event_id")).alias("inherited"),
        )
        batch.write(PATH_CHANGES, changes_df.filter(isnotnull("change")))


class StoredPaths:
    """Path lookups for uploads, backed by the indexes of one or more namespaces."""

    def __init__(self, indexes: Sequence[PathIndex]) -> None:
        self._indexes = {index.namespace: index for index in indexes}

    def resolve(self, rows: DataFrame, names: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the folder ID that ``names`` resolves to from ``start``."""
        requests_df = rows.withColumn("_names", names)
        paths_df = (
            requests_df.select("_names")
            .distinct()
            .withColumn("place", _encode_path(col("_names")))
        )
        paths_df, metrics = materialize_with_metrics(
            paths_df, "places", buckets=collect_buckets("place")
        )
        match_dfs = (
            index.folders_at(paths_df, metrics["buckets"]).withColumn(
                "start", lit(namespace)
            )
            for namespace, index in self._indexes.items()
        )
        folders_df = reduce(DataFrame.union, match_dfs).join(paths_df, "place")
        folders_df = folders_df.select("start", "_names", col("oid").alias(output_col))
        empty_path_oid = when(
            isnotnull("_names") & (join_segments("_names") == ""), col("start")
        )
        # Materialize the lookup so Spark knows its size and can broadcast it when it is small.
        resolved_df = requests_df.join(
            materialize(folders_df, "resolved"), ["start", "_names"], "left"
        )
        return resolved_df.select(
            *rows.columns, coalesce(output_col, empty_path_oid).alias(output_col)
        )

    def files_named(self, df: DataFrame) -> DataFrame:
        """Return the nodes of all live files that match a ``parentoid`` and ``name`` in ``df``."""
        keys_df = df.select("parentoid", "name").dropna()
        keys_df, metrics = materialize_with_metrics(
            keys_df, "names", buckets=collect_buckets("parentoid")
        )
        # Any index works here, since each one stores the nodes of all namespaces.
        index = next(iter(self._indexes.values()))
        return index.children(keys_df, metrics["buckets"]).filter(~col("is_folder"))
