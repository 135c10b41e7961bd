"""Job output storage: numbered batches of tables, with each batch committed atomically.

    <output>/batch=0/table=catalog/...
    <output>/batch=0/table=audit/...
    <output>/batch=1/table=catalog/...

A batch is written to a hidden staging folder and committed by renaming it. A job's data and its
progress state therefore become visible together or not at all, an interrupted job leaves earlier
batches intact, and nothing is ever overwritten. Like a streaming checkpoint, an output requires a
file system with atomic folder renames and supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, inline, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stowline.hadoop import Folder
from stowline.workspace import run_in_background, scratch_scope, build_writer

_log = logging.getLogger(__name__)

_BATCH_PREFIX = "batch="

# Part of the storage format: lookups would miss rows written with a different bucket count.
BUCKETS = 4096
# Bucketed tables use small row groups and pages, since those are the units of data skipping.
_BUCKET_OPTIONS = {
    "parquet.block.size": str(4 * 1024**2),
    "parquet.page.row.count.limit": "1000",
}


def bucket_of(*key: Column | str) -> Column:
    """Return the hash bucket for the given key columns."""
    return pmod(xxhash64(*key), lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Table:
    """Storage definition of an output table. If omitted, the schema is inferred from the files.

    With ``bucket_by``, a list of SQL expressions, rows are sorted by their ``bucket`` and then by
    ``sort_by``. Readers can then skip unneeded buckets using Parquet statistics, while a small
    batch is still written as one file rather than one per bucket.
    """

    name: str
    schema: str | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def folder(self) -> str:
        """The table's folder within a batch."""
        return f"table={self.name}"


def _load(
    spark: SparkSession,
    table: Table,
    schema: StructType | str | None,
    base_path: str,
    paths: list[str],
) -> DataFrame:
    reader = spark.read.format(table.format).options(
        basePath=base_path, **table.options
    )
    return reader.load(paths, schema=schema)


class Batch:
    """An uncommitted batch whose tables are written concurrently.

    Each failed write is retried independently, up to ``retries`` times.
    """

    def __init__(
        self, spark: SparkSession, batch_number: int, path: str, retries: int = 0
    ) -> None:
        self.number = batch_number
        self.path = path
        self._retries = retries
        self._spark = spark
        self._writes: list[Future] = []

    def write(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` to a table of this batch asynchronously."""
        self.meanwhile(lambda: self._save(table, df))

    def meanwhile(self, task: Callable[[], object]) -> None:
        """Submit a background task that must succeed for the batch to be committed."""
        self._writes.append(run_in_background(self._spark, task))

    def stage(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` synchronously and read it back. The result is valid only until commit."""
        path = self._save(table, df)
        return _load(self._spark, table, df.schema, path, [path])

    def distribute(
        self, df: DataFrame, table_name: Column, tables: Sequence[Table]
    ) -> None:
        """Route each row to the plain Parquet table given by ``table_name``, in a single pass."""
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        build_writer(df.withColumn("table", table_name)).parquet(
            temp_path, partitionBy="table"
        )
        written_folders = Folder(self._spark, temp_path).find("table=*")
        for table_folder in written_folders:
            Folder(self._spark, f"{temp_path}/{table_folder}").rename(
                f"{self.path}/{table_folder}"
            )
        for table in tables:
            # Without a declared schema, readers need at least an empty file to infer one.
            if table.schema is None and table.folder not in written_folders:
                self.write(table, df.limit(0))
        Folder(self._spark, temp_path).remove()

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, failure: type | None, *_: object) -> None:
        wait(self._writes)
        if failure is None:
            for future in self._writes:
                future.result()

    def _save(self, table: Table, df: DataFrame) -> str:
        path = f"{self.path}/{table.folder}"
        options = table.options
        if table.bucket_by:
            df = df.withColumn("bucket", bucket_of(*map(expr, table.bucket_by)))
            df = df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *table.sort_by
            )
            options = {**_BUCKET_OPTIONS, **options}
        writer = build_writer(df).format(table.format).options(**options)
        self._try(writer.partitionBy(*table.partition_by), path)
        return path

    def _try(self, writer: DataFrameWriter, path: str) -> None:
        """Save with retries. Analysis and data errors raise other types and are not retried."""
        for _ in range(self._retries):
            try:
                return writer.save(path)
            except Py4JJavaError:
                _log.warning(
                    "writing %s failed and is started again", path, exc_info=True
                )
                Folder(self._spark, path).remove()
        return writer.save(path)


class JobOutput:
    """The output folder of one job, across all of its runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Folder(spark, str(path)).url

    @property
    def files_path(self) -> str:
        """The folder for raw files, shared by all runs."""
        return f"{self.path}/files"

    def batches(self, table: Table | None = None) -> list[int]:
        """List committed batch numbers in order, optionally only those containing ``table``."""
        suffix = "" if table is None else f"/{table.folder}"
        paths = Folder(self.spark, self.path).find(f"{_BATCH_PREFIX}*{suffix}")
        return sorted(
            int(path.removeprefix(_BATCH_PREFIX).removesuffix(suffix)) for path in paths
        )

    @contextmanager
    def batch(
        self, batch_number: int | None = None, retries: int = 0
    ) -> Iterator[Batch]:
        """Open a batch, by default the next one, and commit it if the block succeeds.

        Scratch tables created inside the block are removed on exit.
        """
        if batch_number is None:
            batch_number = max(self.batches(), default=-1) + 1
        staging_folder = Folder(self.spark, f"{self.path}/_drafts/{uuid.uuid4().hex}")
        staging_folder.create()
        try:
            with scratch_scope(self.spark), Batch(
                self.spark, batch_number, staging_folder.url, retries
            ) as batch:
                yield batch
            staging_folder.rename(self.batch_path(batch_number))
        except BaseException:
            staging_folder.remove()
            raise

    def append(self, *tables: tuple[Table, DataFrame]) -> list[DataFrame]:
        """Commit the DataFrames as the next batch and read each one back."""
        with self.batch() as batch:
            for table, df in tables:
                batch.write(table, df)
        return [
            self._read(table, df.schema, [batch.number]).select(*df.columns)
            for table, df in tables
        ]

    def distribute(
        self, df: DataFrame, table_name: Column, tables: Sequence[Table]
    ) -> DataFrame:
        """Run ``Batch.distribute`` in the next batch, commit it and read all rows back."""
        with self.batch() as batch:
            batch.distribute(df, table_name, tables)
        written_df = self.spark.read.schema(df.schema).parquet(
            self.batch_path(batch.number)
        )
        return written_df.drop("table")

    def read(self, table: Table, batches: Sequence[int] | None = None) -> DataFrame:
        """Read a table from the given batches (default: all), with a ``batch`` number column."""
        batch_numbers = self.batches(table) if batches is None else batches
        schema = table.schema and f"{table.schema}, batch int"
        if batch_numbers:
            return self._read(table, schema, batch_numbers)
        if schema is None:
            raise FileNotFoundError(f"no batch has been published in {self.path}")
        null_array = lit(None).cast(f"array<struct<{schema}>>")
        return self.spark.range(1).select(inline(null_array)).limit(0)

    def read_last(self, table: Table) -> DataFrame:
        """Read a table from the latest batch that contains it."""
        return self.read(table, self.batches(table)[-1:]).drop("batch")

    def batch_path(self, batch_number: int) -> str:
        """Return the path of a committed batch."""
        return f"{self.path}/{_BATCH_PREFIX}{batch_number}"

    def _read(
        self,
        table: Table,
        schema: StructType | str | None,
        batch_numbers: Sequence[int],
    ) -> DataFrame:
        paths = [
            f"{self.batch_path(number)}/{table.folder}" for number in batch_numbers
        ]
        return _load(self.spark, table, schema, self.path, paths).drop("table")


class StreamOutput(JobOutput):
    """A streaming output that caches its batch list, which is needed repeatedly per micro-batch.

    The folder is listed once. Micro-batch numbers are contiguous, so later calls only need to check
    for the next number, regardless of how many batches exist.
    """

    def __init__(self, spark: SparkSession, path: str, first_number: int = 0) -> None:
        super().__init__(spark, path)
        self._first_number = first_number
        self._lock = Lock()
        self._numbers = super().batches()
        self._holding: dict[str, list[int]] = {}

    def batches(self, table: Table | None = None) -> list[int]:
        with self._lock:
            while Folder(self.spark, self.path).find(
                f"{_BATCH_PREFIX}{self._next_number}"
            ):
                batch_folder = Folder(self.spark, self.batch_path(self._next_number))
                for table_folder in batch_folder.find("table=*"):
                    self._holding.get(table_folder, []).append(self._next_number)
                self._numbers.append(self._next_number)
            if table is None:
                return list(self._numbers)
            if table.folder not in self._holding:
                self._holding[table.folder] = super().batches(table)
            return list(self._holding[table.folder])

    @property
    def _next_number(self) -> int:
        return self._numbers[-1] + 1 if self._numbers else self._first_number
