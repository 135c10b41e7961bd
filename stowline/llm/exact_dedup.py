"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256. Incoming documents are hashed, their digests
are anti-joined against the index with a sort-merge join, and the new ones are appended. The index
is never shuffled or rewritten, and document text never leaves the task that read it.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    percentile_approx,
    pmod,
    sha2,
    unhex,
)

from stowline.hadoop import Folder
from stowline.llm.relational import get_shuffle_partitions
from stowline.llm.tables import select_texts
from stowline.operators.skew import lookup_join
from stowline.workspace import materialize


class DigestIndex:
    """A persistent index mapping each text's ``digest`` to the ``keep_id`` of its kept document.

    All state is stored in the directory, so any later session can open the index. ``buckets``
    applies only when the index is created, and defaults to the session's shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        existing_dirs = Folder(spark, path).find("buckets-*")
        if existing_dirs:
            self.buckets = int(existing_dirs[0].removeprefix("buckets-"))
        else:
            self.buckets = buckets or get_shuffle_partitions(spark)
        data_dir = Folder(spark, f"{path}/buckets-{self.buckets}")
        data_dir.create()
        self.table = (
            f"digest_index_{hashlib.sha256(data_dir.url.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :location""",
            args={"location": data_dir.url},
        )

    def close(self) -> None:
        """Drop the table from the catalog. Its files, and results that read them, remain valid."""
        self.spark.sql(f"DROP TABLE {self.table}")

    def entries(self) -> DataFrame:
        """Return the current index entries, hinted for a bucketed sort-merge join."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the digests missing from the index, each with its largest ``doc_id``.

        The distinct digests are materialized first. Spark would otherwise push the join below the
        aggregation, and send all duplicates of a common text to one task.
        """
        distinct_digests = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id")
        )
        return materialize(distinct_digests, "distinct-digests").join(
            self.entries(), "digest", "left_anti"
        )

    def admit(self, digests: DataFrame) -> None:
        """Append new digests to the index, as one file per bucket. This is idempotent."""
        self.unknown(digests).write.insertInto(self.table)

    def compact_into(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to another directory as one sorted file per bucket, and return the copy.

        Use this when appends have accumulated small files, or with more ``buckets`` when the
        buckets have grown too large. This index is unchanged. An interrupted copy can be retried.
        """
        compacted = DigestIndex(self.spark, path, buckets or self.buckets)
        missing_entries = self.entries().join(
            compacted.entries(), "digest", "left_anti"
        )
        bucket_id = pmod(F.hash("digest"), lit(compacted.buckets))
        missing_entries.repartitionById(compacted.buckets, bucket_id).write.insertInto(
            compacted.table
        )
        return compacted


def _split_by_id_descending(digests: DataFrame, steps: int) -> list[DataFrame]:
    """Split rows into up to ``steps`` id ranges of roughly equal size, largest ids first."""
    quantiles = [step / steps for step in range(1, steps)]
    boundaries = (
        quantiles and digests.agg(percentile_approx("doc_id", quantiles)).first()[0]
    )
    if not boundaries:
        return [digests]
    doc_id = col("doc_id")
    inner_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(boundaries)
    ]
    ranges = [doc_id <= boundaries[0], *inner_ranges, doc_id > boundaries[-1]]
    return [digests.filter(in_range) for in_range in reversed(ranges)]


def deduplicate(docs: DataFrame, index: DigestIndex, steps: int = 1) -> DataFrame:
    """Add documents to the index, and map each row to the canonical document for its text.

    Texts must match exactly; null is treated as empty. A text that is already indexed keeps its
    existing document. Among new duplicates, the largest ``doc_id`` is kept. A large load can be
    split into several ``steps``, each committed separately so that it survives a job failure; the
    result is the same.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with this text),
    ``kept`` and ``text_sha256``. Duplicate rows are returned and counted once per occurrence.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize(select_texts(docs).select("doc_id", digest), "digests")
    for batch in _split_by_id_descending(digests, steps):
        index.admit(batch)
    group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
    # Repartition to match the index's bucketing, so that the join does not shuffle the index.
    groups = group_sizes.repartition(index.buckets, "digest").join(
        index.entries(), "digest"
    )
    return lookup_join(digests, groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
