"""State tables that a job maintains incrementally across batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, expr, lit, when
from pyspark.sql.types import StructType

from stowline.operators.skew import first_per_key, narrow_to
from stowline.sinks.outputs import BUCKETS, Batch, JobOutput, Table, bucket_of
from stowline.workspace import materialize_with_metrics


def collect_buckets(*key: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate expression that collects the distinct bucket ids of the rows' keys."""
    return collect_set(
        bucket_of(*key) if where is None else when(where, bucket_of(*key))
    )


def _covers_most_buckets(buckets: Collection[int]) -> bool:
    return len(buckets) > BUCKETS // 2


class StateTable:
    """A table stored as per-batch deltas with periodic snapshots.

    Write cost scales with the size of the batch rather than the table. Once ``snapshot_every``
    batches have accumulated, the rows retained by ``compact`` are written as a snapshot, and
    readers start from there. The snapshot uses the table's storage layout unless ``snapshot``
    overrides it.
    """

    snapshot_every = 50

    def __init__(
        self,
        output: JobOutput,
        table: Table,
        compact: Callable[[DataFrame], DataFrame],
        snapshot: Table | None = None,
    ) -> None:
        self._output = output
        self._table = table
        # A snapshot holds the state from before the batch that it is written in.
        self._snapshot = snapshot or replace(table, name=f"{table.name}_snapshot")
        self._compact = compact

    @property
    def has_snapshot(self) -> bool:
        """Whether a snapshot has been written."""
        return bool(self._output.batches(self._snapshot))

    def rows(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest snapshot and all later deltas, including superseded rows.

        A bucketed table is pruned to the given ``buckets``, unless they cover most of it.
        """
        snapshot_ids, delta_ids = self._batches()
        snapshot_df = self._read(self._snapshot, snapshot_ids, buckets)
        delta_df = self._read(self._table, delta_ids, buckets)
        return delta_df.unionByName(snapshot_df.withColumn("batch", col("batch") - 1))

    def write(self, batch: Batch, changes: DataFrame) -> DataFrame:
        """Stage a batch's changes and return them. The result is valid until it is published."""
        self.snapshot_if_due(batch)
        return batch.stage(self._table, changes)

    def add(self, batch: Batch, changes: DataFrame) -> None:
        """Write changes alongside the batch's other tables, without returning them for reuse."""
        self.snapshot_if_due(batch)
        batch.write(self._table, changes)

    def snapshot_if_due(self, batch: Batch) -> None:
        """Add a snapshot to the batch once ``snapshot_every`` deltas have accumulated."""
        _, delta_ids = self._batches()
        if len(delta_ids) >= self.snapshot_every:
            batch.write(self._snapshot, self._compact(self.rows()).drop("batch"))

    def _batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._output.batches(self._snapshot)[-1:]
        start_id = max(snapshot_ids, default=0)
        return snapshot_ids, [
            n for n in self._output.batches(self._table) if n >= start_id
        ]

    def _read(
        self, table: Table, batch_ids: list[int], buckets: Collection[int] | None
    ) -> DataFrame:
        if buckets is None or not table.bucket_by or _covers_most_buckets(buckets):
            return self._output.read(table, batch_ids)
        if not (buckets and batch_ids):
            return self._output.read(table, [])
        df = self._output.read(
            replace(table, schema=f"{table.schema}, bucket int"), batch_ids
        )
        return df.filter(f"bucket in ({', '.join(map(str, sorted(buckets)))})").drop(
            "bucket"
        )


class KeyedTable(StateTable):
    """A state table with upsert semantics: a new row replaces the previous row for its key."""

    def __init__(self, output: JobOutput, table: Table, key: Sequence[str]) -> None:
        super().__init__(output, table, self._newest)
        self._key = list(key)

    def current(
        self, keys_df: DataFrame | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered by the key columns in ``keys_df``."""
        df = self.rows(buckets)
        if keys_df is not None:
            if _covers_most_buckets(buckets or ()):
                df = self._narrowed(df, keys_df)
            join_keys = [name for name in self._key if name in keys_df.columns]
            df = df.join(keys_df.select(*join_keys).distinct(), join_keys, "left_semi")
        return self._newest(df)

    def around(
        self, keys_df: DataFrame, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``current``, but may return a few extra keys. Filters before the shuffle."""
        return self._newest(self._narrowed(self.rows(buckets), keys_df))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the given keys of a bucketed table, with bucket pruning."""
        (buckets,) = keys_df.agg(
            collect_buckets(*map(expr, self._table.bucket_by))
        ).first()
        return self.current(keys_df, buckets)

    def _narrowed(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        join_keys = [name for name in self._key if name in keys_df.columns]
        cast_keys = (col(name).cast(df.schema[name].dataType) for name in join_keys)
        return narrow_to(df, keys_df.select(*cast_keys), *join_keys)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._key, [desc("batch")])


class DeletableTable(KeyedTable):
    """A keyed table with deletes. Its schema ends with the boolean tombstone flag ``erased``."""

    def exchange(self, batch: Batch, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the keys in ``old_df``, then upsert the rows in ``new_df``."""
        tombstones_df = old_df.select(*self._key, lit(True).alias("erased"))
        upserts_df = new_df.withColumn("erased", lit(False))
        self.add(batch, upserts_df.unionByName(tombstones_df, allowMissingColumns=True))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = first_per_key(df, self._key, [desc("batch"), "erased"])
        return latest_df.filter(~col("erased"))


class WrittenKeys:
    """Tracks the keys that earlier batches wrote to a set of tables, to deduplicate writes.

    Recent keys are read from the tables themselves. Older keys are compacted into bucketed
    snapshots, so a small batch of a long-running job reads only the buckets it needs and does not
    shuffle them.
    """

    def __init__(
        self, output: JobOutput, tables: Sequence[Table], key_schema: str
    ) -> None:
        self._schema = StructType.fromDDL(key_schema)
        self._key = self._schema.names
        self._tables = [
            StateTable(
                output,
                replace(table, schema=key_schema),
                lambda df: df.dropDuplicates(self._key),
                Table(f"{table.name}_keys", key_schema, bucket_by=self._key),
            )
            for table in tables
        ]

    def among(self, df: DataFrame) -> DataFrame:
        """Return previously written keys, including at least those that appear in ``df``."""
        if not any(table.has_snapshot for table in self._tables):
            return self._keys(None)
        # Cast to the stored schema, because the bucket hash depends on the data type.
        keys_df = df.to(self._schema).distinct()
        keys_df, metrics = materialize_with_metrics(
            keys_df, "keys", buckets=collect_buckets(*self._key)
        )
        return self._keys(metrics["buckets"]).join(keys_df, self._key, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has not been written yet."""
        return df.join(self.among(df), self._key, "left_anti")

    def snapshot_if_due(self, batch: Batch) -> None:
        """Periodically snapshot the keys so that lookups do not scan every batch ever written."""
        for table in self._tables:
            table.snapshot_if_due(batch)

    def _keys(self, buckets: Collection[int] | None) -> DataFrame:
        key_dfs = (table.rows(buckets).select(*self._key) for table in self._tables)
        return reduce(DataFrame.union, key_dfs)
