"""Scheduled incremental uploads from a directory or bucket to the store.

Each run diffs the directory listing against a persisted snapshot, so only new and modified files
are read. Existing objects at their paths are looked up in a persisted path index, which also avoids
scanning the store's event history. In addition to the standard upload tables, each batch contains:

==============  ============================================================================
``changes``     each added, modified or removed path, and its outcome
``left_over``   a CSV report of removed and failed files
``seen_files``  the snapshot updates, together with two digest tables
==============  ============================================================================
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from stowline.errors import SettingsError
from stowline.functions.paths import segments
from stowline.functions.text import digests_equal
from stowline.operators.folders import explode_prefixes
from stowline.operators.ranges import NO_SPLITTING
from stowline.operators.skew import first_per_key, split_by
from stowline.plans.upload import UploadBatch, Uploader, UploadSettings
from stowline.sinks.outputs import JobOutput, Table
from stowline.sinks.path_index import StoredPaths
from stowline.sinks.reports import REPORTS
from stowline.sinks.snapshot import FILE_KEY, ListingSnapshot
from stowline.sources.tables import Store
from stowline.sources.uploads import UploadSource, from_directory, whole_hashes
from stowline.workspace import materialize, materialize_with_metrics

CHANGES = Table(
    "changes",
    "path string, change string, oid string, size bigint, sha256 string, reason string",
)
UNPROCESSED_CHANGES = Table(
    "left_over", CHANGES.schema, format="csv", options=REPORTS.options
)

CREATED = "created"
UPDATED = "updated"
SAME = "same"
REMOVED = "removed"
FAILED = "failed"


def _find_unlistable_files(missing: DataFrame, listing_errors: DataFrame) -> DataFrame:
    """Return the keys of missing files at or under a path that could not be listed."""
    paths = missing.select(*FILE_KEY, segments(concat(*FILE_KEY)).alias("names"))
    failed_prefixes = listing_errors.select(segments("source_id").alias("prefix"))
    return (
        explode_prefixes(paths, "names")
        .join(failed_prefixes, "prefix", "left_semi")
        .select(*FILE_KEY)
    )


def _join_stored_copies(
    files: DataFrame, path_index: StoredPaths
) -> tuple[DataFrame, DataFrame]:
    """Join each file to the stored copy at its path, preferring this job's copy, then the oldest.

    Most files with no stored copy are returned in a second DataFrame and are not shuffled.
    """
    resolved = materialize(
        path_index.resolve(files, F.col("folder_names"), "folder_oid"), "placed"
    )
    existing = path_index.files_named(
        resolved.selectExpr("folder_oid as parentoid", "filename as name")
    )
    existing = existing.selectExpr(
        *(
            "parentoid as folder_oid",
            "name as filename",
            "sha256plain as existing_sha256",
        ),
        *(f"{name} as existing_{name}" for name in ("oid", "time_ns", "size")),
    )
    existing = materialize(existing, "copies")
    possible_matches, new_files = split_by(resolved, existing, "folder_oid", "filename")
    is_untracked = ~F.col("existing_oid").eqNullSafe(F.col("seen.oid"))
    candidates = possible_matches.join(existing, ["folder_oid", "filename"], "left")
    order_by = [is_untracked, "existing_time_ns", "existing_oid"]
    return first_per_key(candidates, ["source_id"], order_by), new_files


def _with_content_comparison(files: DataFrame, source: UploadSource) -> DataFrame:
    """Add ``is_same`` by comparing hashes. Files that differ in size from their copy are not read."""
    size_differs = (F.col("existing_size") != F.col("listed_size")).eqNullSafe(True)
    needs_hash = isnotnull("existing_sha256") & ~size_differs
    files, metrics = materialize_with_metrics(
        files, "compared", in_doubt=count_if(needs_hash)
    )
    if not metrics["in_doubt"]:
        return files.withColumn("is_same", lit(False))
    hashed = files.join(
        whole_hashes(source, files.filter(needs_hash)), "source_id", "left"
    )
    is_same = digests_equal("existing_sha256", "source_sha256").eqNullSafe(True)
    return hashed.withColumn("is_same", is_same).drop("source_sha256")


def _to_change_records(
    files: DataFrame, change: Column | str, **extra_cols: Column | str
) -> DataFrame:
    columns = {
        name: F.col(col) if isinstance(col, str) else col
        for name, col in extra_cols.items()
    }
    records = files.withColumns(columns | {"change": lit(change)})
    return records.select(
        *FILE_KEY, "shelf", "fingerprint", "seen", "change", *extra_cols
    )


class DirectoryUpload:
    """A scheduled incremental upload of one directory, by one user to one target.

    The path index is stored under the output directory unless the settings specify one. A modified
    file overwrites its stored copy under the same ID, so files are never split into pieces. Files
    of any size are still supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        user_dn: str,
        settings: UploadSettings,
        name_pattern: str = "",
    ) -> None:
        if len(settings.targets) != 1 or settings.splitting != NO_SPLITTING:
            raise SettingsError(
                "a scheduled upload takes one target and does not split files"
            )
        self.output = JobOutput(spark, settings.output)
        self._source = partial(
            from_directory, spark, root, user_dn, name_pattern=name_pattern
        )
        self._settings = replace(
            settings, indexes=settings.indexes or f"{settings.output}/index"
        )

    def run(self, store: Store) -> DataFrame:
        """Execute the next run and return its ``changes``.

        A file is ``created``, ``updated``, or the ``same`` as its stored copy. A file deleted from
        the source is marked ``removed`` but stays in the store. The snapshot is committed with the
        files and does not advance for ``failed`` ones, so the next run retries them. Files in an
        unreadable folder are not treated as removed.
        """
        uploader = Uploader(store, self._settings, self.output)
        if not uploader.targets.rows:
            raise SettingsError(f"no settings for target {self._settings.targets[0]}")
        snapshot = ListingSnapshot(self.output)
        run_number = max(self.output.batches(), default=0) + 1
        with self.output.batch(run_number, self._settings.retry_limit) as batch:
            source = self._list()
            listing_errors = source.files.filter(isnotnull("outcome"))
            diff = snapshot.differences(source.files.filter(isnull("outcome")))
            diff = materialize(diff, "differences")
            repartitioned, diff = diff.filter("reshelved"), diff.filter("not reshelved")
            present = uploader.address(diff.filter(isnotnull("fingerprint")))
            compared, new_files = _join_stored_copies(present, uploader.view.index)
            compared = _with_content_comparison(compared, source)
            missing = diff.filter(isnull("fingerprint"))
            missing = missing.join(
                _find_unlistable_files(missing, listing_errors), FILE_KEY, "left_anti"
            )

            new_files = new_files.withColumn("is_same", lit(False))
            to_upload = compared.filter(~F.col("is_same")).unionByName(
                new_files, allowMissingColumns=True
            )
            to_upload = to_upload.unionByName(
                uploader.address(listing_errors), allowMissingColumns=True
            )
            upload_batch = UploadBatch(source, to_upload, self._settings.refusal())
            uploaded, failed = uploader.write(batch, upload_batch)

            object_cols = ("oid", "size", "sha256")
            snapshot_cols = {name: f"seen.{name}" for name in object_cols}
            change_type = when(F.col("action") == "C", CREATED).otherwise(UPDATED)
            unchanged = compared.filter("is_same")
            processed = (
                _to_change_records(
                    uploaded, change_type, oid="oid", size="bytes", sha256="sha256"
                )
                .union(
                    _to_change_records(
                        unchanged,
                        SAME,
                        **{name: f"existing_{name}" for name in object_cols},
                    )
                )
                .union(_to_change_records(missing, REMOVED, **snapshot_cols))
            )
            processed = materialize(processed, "handled")
            snapshot.record(
                batch,
                processed.union(
                    _to_change_records(repartitioned, SAME, **snapshot_cols)
                ),
            )
            failed = _to_change_records(
                failed, FAILED, reason=concat_ws(": ", "outcome", "last_error")
            )
            changes = processed.unionByName(failed, allowMissingColumns=True)
            changes = changes.select(
                concat(*FILE_KEY).alias("path"), "change", *object_cols, "reason"
            )
            batch.write(CHANGES, changes)
            batch.write(
                UNPROCESSED_CHANGES,
                changes.filter(F.col("change").isin(REMOVED, FAILED)),
            )
        return self.changes().filter(F.col("run") == run_number)

    def changes(self) -> DataFrame:
        """Return the ``change`` per ``run`` and path, with the stored copy or a failure ``reason``."""
        history = self.output.read(CHANGES)
        return history.select(F.col("batch").cast("bigint").alias("run"), "*").drop(
            "batch"
        )

    def _list(self) -> UploadSource:
        """List the source files and add a ``fingerprint`` for change detection.

        Timestamps are only compared for equality, so backdated changes are still detected. The
        fingerprint includes the user and target, so changing either looks up every file again.
        """
        source = self._source()
        version = struct(
            "source_id", "listed_size", unix_micros("modified_at"), "changed_ns"
        )
        fingerprint = xxhash64(version, "user_dn", lit(self._settings.targets[0]))
        return replace(
            source, files=source.files.withColumn("fingerprint", fingerprint)
        )
