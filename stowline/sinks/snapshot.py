"""A directory listing snapshot from previous runs, with a hash tree for change detection.

The tree has three levels regardless of directory depth: buckets, shards and files. A *shard* (the
``shelf`` column) is a folder, or one of the 16, 256 or more partitions of a large folder, assigned
by filename hash. A digest is the XOR of the fingerprints below it. A new listing is compared top
down, and each level is read only where the level above differs. An unchanged directory reads one
small table, and a changed file reads only its shard, even if its folder holds most of the files.

XOR also makes digests cheap to update incrementally: a run appends one delta per shard and bucket,
covering only the files it records. A shard with an unrecorded file keeps showing up as changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    left,
    log,
    sha1,
    struct,
)

from stowline.operators.skew import first_per_key
from stowline.sinks.outputs import Batch, JobOutput, Table, bucket_of
from stowline.sinks.state import DeletableTable, StateTable
from stowline.workspace import materialize, materialize_with_metrics

FILE_KEY = ["path", "filename"]
FILES_PER_SHELF = 10_000
_SNAPSHOT_COLUMNS = ("fingerprint", "oid", "size", "sha256")

SEEN_FILES = Table(
    "seen_files",
    """shelf string, path string, filename string, fingerprint bigint, oid string, size bigint,
    sha256 string, erased boolean""",
    bucket_by=["shelf"],
)
SHARD_DIGESTS = Table(
    "shelf_digests", "shelf string, digest bigint", bucket_by=["shelf"]
)
BUCKET_DIGESTS = Table("top_digests", "shelves int, digest bigint")


def _aggregate_digests(digests: DataFrame, key: str) -> DataFrame:
    """XOR the digests per key, dropping keys whose digests cancel out to zero."""
    aggregated_df = digests.groupBy(key).agg(bit_xor("digest").alias("digest"))
    return aggregated_df.filter(col("digest") != 0)


def _key_by_bucket(digests: DataFrame) -> DataFrame:
    return digests.select(bucket_of("shelf").alias("shelves"), "digest")


def _shard_listing(listing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listing with each file's shard key in ``shelf``, and the digest of each shard.

    The key is the folder's path, followed by hex digits after the last slash if it is partitioned.
    """
    aggs = bit_xor("fingerprint").alias("digest"), count("*").alias("files")
    is_oversized = col("files") > FILES_PER_SHELF
    folders_df = listing_df.groupBy("path").agg(*aggs)
    folders_df, metrics = materialize_with_metrics(
        folders_df, "folders", crowded=count_if(is_oversized)
    )
    if not metrics["crowded"]:
        folder_digests_df = folders_df.selectExpr("path as shelf", "digest")
        return listing_df.withColumn("shelf", col("path")), folder_digests_df

    prefix_length = ceil(log(16.0, col("files") / FILES_PER_SHELF)).cast("int")
    oversized_df = folders_df.filter(is_oversized).select(
        "path", prefix_length.alias("_digits")
    )
    shard_key = concat_ws("", "path", left(sha1("filename"), "_digits"))
    sharded_df = (
        listing_df.join(oversized_df, "path", "left")
        .withColumn("shelf", shard_key)
        .drop("_digits")
    )
    digests_df = _aggregate_digests(
        sharded_df.selectExpr("shelf", "fingerprint as digest"), "shelf"
    )
    return sharded_df, materialize(digests_df, "shelves")


class ListingSnapshot:
    """Tracks each file's last ``fingerprint`` and its copy's ``oid``, ``size`` and ``sha256``."""

    def __init__(self, output: JobOutput) -> None:
        self._files = DeletableTable(output, SEEN_FILES, ["shelf", "filename"])
        self._shelves = StateTable(
            output, SHARD_DIGESTS, partial(_aggregate_digests, key="shelf")
        )
        self._buckets = StateTable(
            output, BUCKET_DIGESTS, partial(_aggregate_digests, key="shelves")
        )

    def differences(self, listing_df: DataFrame) -> DataFrame:
        """Return new, modified and deleted files. Deleted files have a null ``fingerprint``.

        ``seen`` holds a file's previous state, if any. When a folder's shard count grows or
        shrinks, its unchanged files are also returned, flagged ``reshelved``, only to be recorded.
        """
        listing_df, shard_digests_df = _shard_listing(listing_df)
        bucket_diff_df = _aggregate_digests(
            _key_by_bucket(shard_digests_df).union(self._buckets.rows().drop("batch")),
            "shelves",
        )
        buckets = [row.shelves for row in bucket_diff_df.collect()]

        in_changed_bucket = array_contains(
            expr(f"array({str(buckets)[1:-1]})"), bucket_of("shelf")
        )
        combined_df = shard_digests_df.union(
            self._shelves.rows(buckets).drop("batch")
        ).filter(in_changed_bucket)
        changed_shards_df = materialize(
            _aggregate_digests(combined_df, "shelf").select("shelf"), "changed-shelves"
        )
        # A previously deleted file may have left a tombstone in its former shard.
        live_first_order = [isnull("fingerprint"), desc("batch"), "shelf"]
        previous_df = first_per_key(
            self._files.current(changed_shards_df, buckets), FILE_KEY, live_first_order
        )
        previous_df = previous_df.select(
            *FILE_KEY, struct("shelf", *_SNAPSHOT_COLUMNS).alias("seen")
        )

        joined_df = listing_df.join(changed_shards_df, "shelf", "left_semi").join(
            previous_df, FILE_KEY, "full"
        )
        is_unchanged = col("fingerprint").eqNullSafe(col("seen.fingerprint"))
        diff_df = joined_df.filter(~is_unchanged | (col("shelf") != col("seen.shelf")))
        return diff_df.withColumn("reshelved", is_unchanged)

    def record(self, batch: Batch, processed_df: DataFrame) -> None:
        """Update the snapshot with processed ``differences`` rows and their copies' metadata."""
        stale_keys_df = processed_df.filter(col("shelf") != col("seen.shelf")).select(
            "seen.shelf", "filename"
        )
        shard_key = coalesce("shelf", "seen.shelf").alias("shelf")
        self._files.exchange(
            batch,
            stale_keys_df,
            processed_df.select(shard_key, *FILE_KEY, *_SNAPSHOT_COLUMNS),
        )

        new_and_old = array(
            struct("shelf", "fingerprint"), struct("seen.shelf", "seen.fingerprint")
        )
        deltas_df = (
            processed_df.select(inline(new_and_old)).toDF("shelf", "digest").dropna()
        )
        self._shelves.add(batch, _aggregate_digests(deltas_df, "shelf"))
        self._buckets.add(
            batch, _aggregate_digests(_key_by_bucket(deltas_df), "shelves")
        )
