"""Upload files to one or more store instances.

Every upload follows the same steps. It fails fast on invalid target settings and resolves each
listed file's destination. A single pass over the content then determines each file's outcome per
target, splits large files into pieces, hashes them and writes them by object id. Only failed files
are retried, and for a split file only its failed pieces. Finally, each missing folder is created
once and the events are appended. Each run writes one output batch:

============  ==============================================================================
``catalog``   folder and file events in the schema of the store's log, by target
``content``   the bytes of each stored object, by target
``requests``  each stored object with its location, attributes and ``metadata`` document
``audit``     each rejected or failed file with its ``outcome`` and all its attributes
``reports``   CSV lines, by target and by success or failure
============  ==============================================================================

The upload flows differ in their source, their rejection rules and where the policy comes from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    nvl2,
    try_add,
    when,
)

from stowline.errors import SettingsError
from stowline.functions.identifiers import MAX_PARTS, derive_file_oid, derive_part_oid
from stowline.functions.mime import mime_type
from stowline.functions.outcomes import first_matching_label
from stowline.functions.paths import join_segments
from stowline.functions.text import null_if_empty
from stowline.operators.deliveries import (
    RETRY_LIMIT,
    replay_send_attempts,
    send_with_retries,
)
from stowline.operators.folders import (
    FOLDER_SETTINGS,
    new_folder_oid,
    with_destinations,
)
from stowline.operators.ranges import NO_SPLITTING, SplitSettings, plan_ranges
from stowline.operators.skew import (
    sparse_lookup_join,
    conditional_lookup_join,
    narrow_to,
)
from stowline.operators.write_requests import (
    metadata_document,
    nested_members,
    with_banner,
)
from stowline.sinks.content import ContentWriter
from stowline.sinks.held_pieces import HeldPieces
from stowline.sinks.outputs import Batch, JobOutput, Table
from stowline.sinks.reports import REPORTS, build_report_lines, format_report_path
from stowline.sinks.routing import AUDIT
from stowline.sinks.store import CATALOG, StoreView, to_catalog_events
from stowline.sources.ranges import CHANGED
from stowline.sources.tables import Store
from stowline.sources.uploads import UploadSource
from stowline.targets import Targets
from stowline.workspace import run_in_background, materialize

REQUESTS = Table("requests")

UPLOADED = "uploaded"
# Outcomes of files that exhausted their retries but may still succeed in a later run.
FAILED_OUTCOMES = SEND_FAILED, FETCH_FAILED, WRITE_FAILED = (
    "send_failed",
    "fetch_failed",
    "write_failed",
)

_FILE_KEY = ["source_id", "target"]
_ATTEMPT_KEY = [*_FILE_KEY, "retry"]
_PIECE_COLUMNS = ["piece", "total_pieces", "piece_name", "range_start", "range_length"]
_CONTENT_METADATA_COLUMNS = ["bytes", "sha256", "mimetype", "content_length"]
_REQUIRED_FIELDS = {
    "content": "content_length",
    "path": "path",
    "user": "user_folder",
    "name": "filename",
}
# Optional columns of ``UploadBatch.addressed`` and their types.
_OPTIONAL_COLUMN_TYPES = {
    "outcome": "string",
    "existing_oid": "string",
    "existing_time_ns": "bigint",
    "tries": "bigint",
    "last_error": "string",
    "first_piece": "bigint",
    "last_piece": "bigint",
}


@dataclass(frozen=True)
class UploadSettings:
    """Upload configuration: targets, output location, file splitting and retry limit.

    If ``indexes`` is set, folders are looked up in the path indexes stored at that location.
    """

    targets: Sequence[str]
    output: str
    splitting: SplitSettings = NO_SPLITTING
    retry_limit: int = RETRY_LIMIT
    indexes: str | None = None

    def refusal(self) -> Column:
        """Return the rejection reason for a file that lacks a required field or is too large."""
        return coalesce(
            missing_field_reason(), self.splitting.refusal(col("content_length"))
        )


def missing_field_reason(*fields: str) -> Column:
    """Return ``no_<field>`` for a file's first missing field, or null if none is missing.

    By default, checks ``content``, ``path``, ``user`` and ``name``, in that order.
    """
    checks = {
        f"no_{field}": isnull(_REQUIRED_FIELDS[field])
        for field in fields or _REQUIRED_FIELDS
    }
    return first_matching_label(checks, None)


def _with_json_parts(df: DataFrame) -> DataFrame:
    """Add the policy, banner and custom data fields of a write request to target or file rows."""
    normalized = df.withColumn("custom", null_if_empty("custom"))
    return with_banner(normalized).withColumn("nested", nested_members())


@dataclass(frozen=True)
class UploadBatch:
    """The input to a single upload run.

    ``addressed`` comes from ``Uploader.address``. Rows that already have an ``outcome`` are never
    fetched. For the rest, ``refusal`` is evaluated once ``content_length`` is known, and byte
    ranges are planned from the column named by ``planned_by``. A file inherits its target's policy
    unless it has an ``objectpolicy`` column, and is created as a new object unless it has an
    ``existing_oid`` and ``existing_time_ns`` to update. ``answers`` is a log of the targets'
    responses to each send attempt.

    Multiple updates to the same file must be marked as ``contested``. The last successful one gets
    the latest event, and only its content is retained. A file may be uploaded across several runs,
    each sending ``first_piece`` to ``last_piece``, provided they share the same ``lot``, from which
    its ids are derived. If ``held`` is set, the completed pieces of a file that exhausts its
    retries are checkpointed for the next run.
    """

    source: UploadSource
    addressed: DataFrame
    refusal: Column
    planned_by: str = "content_length"
    answers: DataFrame | None = None
    lot: str | None = None
    held: HeldPieces | None = None


class Uploader:
    """Runs the steps shared by all uploads, against the store's state at the start of the job."""

    def __init__(
        self, store: Store, settings: UploadSettings, output: JobOutput | None = None
    ) -> None:
        self.settings = settings
        self.targets = Targets.load_usable(
            _with_json_parts(store.targets), settings.targets
        )
        self.output = output or JobOutput(store.spark, settings.output)
        self.view = StoreView(store.events, self.targets, self.output, settings.indexes)
        self._users = store.users

    def address(self, files: DataFrame) -> DataFrame:
        """Return one row per listed file and target, with its destination folder."""
        return with_destinations(files, self._users, self.targets)

    def run(
        self, upload: UploadBatch, *extra_tables: tuple[Table, DataFrame]
    ) -> DataFrame:
        """Write the next batch and any extra tables. Return the union of stored and failed rows."""
        with self.output.batch(retries=self.settings.retry_limit) as batch:
            for table, df in extra_tables:
                batch.write(table, df)
            self.write(batch, upload)
        stored, failed = (
            self.output.read(table, [batch.number]) for table in (REQUESTS, AUDIT)
        )
        return stored.unionByName(failed, allowMissingColumns=True)

    def write(self, batch: Batch, upload: UploadBatch) -> tuple[DataFrame, DataFrame]:
        """Write eligible files to ``batch``. Return the stored objects and the failed files."""
        oid_seed = (
            f"{upload.source.name} {upload.lot or self.output.batch_path(batch.number)}"
        )
        new_oid = derive_file_oid(
            *_FILE_KEY, "folder_names", "filename", lit(oid_seed).alias("lot")
        )
        files_with_oids = self._offered(upload).withColumn(
            "file_oid", coalesce("existing_oid", new_oid)
        )
        routed_files = materialize(files_with_oids, "addressed")
        pending = routed_files.filter(isnull("outcome")).drop("outcome")
        writer = ContentWriter(batch)
        transferred, write_receipts = self._transfer(writer, pending, upload)

        was_attempted = col("outcome").isin(UPLOADED, *FAILED_OUTCOMES)
        attempt_columns = {
            "tries": when(was_attempted, col("tries") + col("retry")).otherwise(0),
            "last_error": when(was_attempted, col("last_error")),
        }
        unfetched = routed_files.filter(isnotnull("outcome"))
        outcomes = transferred.unionByName(unfetched, allowMissingColumns=True)
        outcomes = outcomes.withColumns(attempt_columns).drop("accepted", "route")
        uploaded = _with_superseded(outcomes.filter(col("outcome") == UPLOADED), upload)
        incomplete = transferred.filter(col("outcome") != UPLOADED)

        def commit_content() -> None:
            if upload.held and writer.any_failed:
                resumable = incomplete.filter(col("outcome").isin(*FAILED_OUTCOMES))
                upload.held.hold(
                    batch,
                    writer,
                    write_receipts.join(resumable, _FILE_KEY, "left_semi"),
                )
            superseded = uploaded.filter("superseded")
            writer.commit(
                without=incomplete.select(*_FILE_KEY).union(
                    superseded.select(*_FILE_KEY)
                )
            )

        batch.meanwhile(commit_content)
        failed = outcomes.filter(col("outcome") != UPLOADED).drop("file_oid", "retry")
        failed = failed.withColumn("piece", lit(0).cast("bigint"))
        batch.write(AUDIT, failed)

        folder_events = run_in_background(
            self.output.spark, lambda: self._folder_events(uploaded)
        )
        requests = batch.stage(REQUESTS, self._requests(uploaded, write_receipts))
        batch.write(REPORTS, self._report(requests, failed))
        batch.write(
            CATALOG, folder_events.result().unionByName(self._object_events(requests))
        )
        self.view.note_folders(batch, folder_events.result())
        return requests, failed

    def _offered(self, upload: UploadBatch) -> DataFrame:
        """Return the upload's files with the target's ``accepted`` flag and the attempt count."""
        routed_files = upload.addressed
        missing_columns = {
            name: dtype
            for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
            if name not in routed_files.columns
        }
        files = routed_files.withColumns(
            {name: lit(None).cast(missing_columns[name]) for name in missing_columns}
        )
        files = files.fillna(0, ["tries"])
        if upload.answers is None:
            return files.withColumns({"accepted": lit(True), "tries": col("tries") + 1})
        max_prior_attempts = (
            0
            if "tries" in missing_columns
            else files.agg(F.max("tries")).first()[0] or 0
        )
        file_targets = files.withColumnRenamed("source_id", "file_id")
        send_results = replay_send_attempts(
            file_targets, upload.answers, self.settings.retry_limit, max_prior_attempts
        )
        return send_results.withColumnRenamed("file_id", "source_id")

    def _transfer(
        self, writer: ContentWriter, files: DataFrame, upload: UploadBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Transfer content with retries. Return per-file outcomes and per-object write receipts."""
        write_receipts = []

        def all_succeeded() -> bool:
            return not (writer.any_failed or writer.any_refused)

        def attempt_transfer(pending: DataFrame) -> DataFrame:
            write_results = writer.write(self._blocks(pending, upload))
            write_receipts.append(
                write_results.filter(isnotnull("bytes") & ~col("failed"))
            )
            return _with_outcomes(
                pending, write_results.limit(0) if all_succeeded() else write_results
            )

        is_retryable = col("outcome").isin(FETCH_FAILED, WRITE_FAILED)
        unattempted = files.withColumn("failed_pieces", lit(None).cast("array<bigint>"))
        outcomes = send_with_retries(
            unattempted,
            attempt_transfer,
            self.settings.retry_limit,
            is_retryable,
            all_succeeded,
        )
        return outcomes.drop("failed_pieces"), reduce(DataFrame.union, write_receipts)

    def _blocks(self, files: DataFrame, upload: UploadBatch) -> DataFrame:
        """Read content in a single pass. Return each object's blocks and a row per rejected file."""
        rejection_reason = coalesce(upload.refusal, when(~col("accepted"), SEND_FAILED))
        opened = upload.source.open(files).withColumn("refusal", rejection_reason)
        is_accepted = isnull("refusal")
        length = when(is_accepted, col(upload.planned_by)).alias("length")
        source_columns = [name for name in opened.columns if name not in files.columns]
        passthrough_columns = (
            *_ATTEMPT_KEY,
            "file_oid",
            "filename",
            "first_piece",
            "last_piece",
        )
        version = lit(upload.source.version).cast("bigint").alias("listed_version")
        projected = opened.select(
            *passthrough_columns, "failed_pieces", length, version, *source_columns
        )
        piece_bytes = self.settings.splitting.piece_bytes
        ranges = plan_ranges(
            projected, col("length"), piece_bytes, only=col("failed_pieces")
        )
        in_piece_range = greatest("piece", lit(1)).between(
            col("first_piece"), col("last_piece")
        )
        ranges = ranges.filter(~in_piece_range.eqNullSafe(False)).drop("failed_pieces")
        ranges = ranges.withColumn("range_start", when(is_accepted, col("range_start")))
        checkpoint = upload.held
        fetch = upload.source.read
        return (checkpoint.read(ranges, fetch) if checkpoint else fetch(ranges)).select(
            coalesce(derive_part_oid("file_oid", "piece_name"), "file_oid").alias(
                "oid"
            ),
            *("block", "content", "bytes", "sha256"),
            mime_type(col("head"), coalesce("piece_name", "filename")).alias(
                "mimetype"
            ),
            *("content_length", "refusal", "error", *_PIECE_COLUMNS, *_ATTEMPT_KEY),
            *(("listed_version", "held_at") if checkpoint else ()),
        )

    def _folder_events(self, uploaded: DataFrame) -> DataFrame:
        planned_folders = self.view.plan_folders(uploaded)
        return materialize(self.view.folder_events(planned_folders), "new-folders")

    def _requests(self, uploaded: DataFrame, write_receipts: DataFrame) -> DataFrame:
        """Build one request per stored object. A split file's id becomes its pieces' folder id."""
        folder_names = col("folder_names")
        generated_oid = new_folder_oid(folder_names, self.view.generation)
        # Shuffle only the destinations by folder. Other columns shuffle once, in the receipts join.
        destinations = uploaded.select(*_FILE_KEY, "start", folder_names)
        destinations = self.view.index.resolve(
            destinations, folder_names, "existing_parentoid"
        )
        destinations = destinations.select(*_FILE_KEY, "existing_parentoid").dropna()
        files = (
            uploaded.drop("content_length")
            .hint("merge")
            .join(destinations, _FILE_KEY, "left")
        )
        files = files.withColumn(
            "folder_oid", coalesce("existing_parentoid", generated_oid)
        )
        has_own_policy = "objectpolicy" in files.columns
        if has_own_policy:
            files = _with_json_parts(
                files.withColumn("custom", self.targets.setting("custom"))
            )

        # Without splitting, declare the listed size. With splitting, use the measured byte count.
        use_listed_size = (
            self.settings.splitting == NO_SPLITTING and "listed_size" in files.columns
        )
        content_metadata = write_receipts.select(
            "oid", *_CONTENT_METADATA_COLUMNS, *_PIECE_COLUMNS, *_FILE_KEY
        )
        objects = files.hint("merge").join(content_metadata, _FILE_KEY).drop("retry")
        requests = objects.withColumns(
            {
                "action": when(isnull("existing_oid"), "C").otherwise("U"),
                "name": coalesce("piece_name", "filename"),
                "parentoid": nvl2("piece_name", "file_oid", "folder_oid"),
                "store_path": join_segments(folder_names, "filename", "piece_name"),
                "size": (
                    coalesce("listed_size", lit(0)) if use_listed_size else col("bytes")
                ),
                **({} if has_own_policy else self._target_defaults()),
            }
        )
        return requests.withColumn("metadata", metadata_document(col("nested"))).drop(
            "nested"
        )

    def _object_events(self, requests: DataFrame) -> DataFrame:
        """Build catalog events for the stored objects, plus one folder event per split file.

        When pieces share a path, readers pick the lowest timestamp and id. To ensure they get one
        complete set, a set with more pieces gets a slightly earlier timestamp, and ids break ties
        between two sets the same way for every piece.
        """
        conflict_offset_ns = col("superseded").eqNullSafe(False).cast("int")
        delay_ns = coalesce(MAX_PARTS + 1 - col("total_pieces"), conflict_offset_ns)
        after_ns = try_add("existing_time_ns", conflict_offset_ns)
        file_events = to_catalog_events(
            requests, is_file=True, after_ns=after_ns, delay_ns=delay_ns
        )
        folder_columns = {
            "oid": "file_oid",
            "parentoid": "folder_oid",
            "name": "filename",
        }
        folders = requests.filter(col("piece") == 1).withColumns(
            {name: col(column) for name, column in folder_columns.items()}
            | self._target_defaults()
        )
        return file_events.unionByName(to_catalog_events(folders, is_file=False))

    def _target_defaults(self) -> dict[str, Column]:
        defaults = {
            name: self.targets.setting(name) for name in ("custom", "banner", "nested")
        }
        return defaults | {
            name: null_if_empty(self.targets.setting(name)) for name in FOLDER_SETTINGS
        }

    def _report(self, requests: DataFrame, failed: DataFrame) -> DataFrame:
        piece = when(col("piece") > 0, col("piece").cast("string"))
        units = requests.unionByName(failed, allowMissingColumns=True).withColumns(
            {
                "uuid": concat_ws("#", col("source_id").cast("string"), piece),
                "route": when(col("outcome") == UPLOADED, "success").otherwise(
                    "failure"
                ),
            }
        )
        file_path = format_report_path(
            col("source_folder"), coalesce("filename", lit(""))
        )
        part = (
            None
            if self.settings.splitting == NO_SPLITTING
            else coalesce(piece, lit(""))
        )
        size = coalesce(
            *(name for name in ("size", "listed_size") if name in units.columns)
        )
        return build_report_lines(
            units, concat_ws("/", file_path, "piece_name"), size, part, file_path
        )


def _with_outcomes(files: DataFrame, write_results: DataFrame) -> DataFrame:
    """Add each file's outcome for one attempt. A file with any ``failed_pieces`` counts as failed.

    Only rejected or failed files are looked up. The rest get their length from the write receipts.
    """
    unsuccessful = write_results.filter(isnotnull("refusal") | col("failed"))
    errors_by_file = unsuccessful.groupBy(*_FILE_KEY).agg(
        F.max("content_length").alias("content_length"),
        F.max("refusal").alias("refusal"),
        bool_or(col("error") == CHANGED).alias("has_changed"),
        F.max("error").alias("error"),
        F.max("write_error").alias("write_error"),
        collect_set(when(col("failed"), col("piece"))).alias("failed_pieces"),
    )
    failure_conditions = {
        CHANGED: col("has_changed"),
        FETCH_FAILED: isnotnull("error"),
        WRITE_FAILED: isnotnull("write_error"),
    }
    outcome_columns = {
        "outcome": coalesce(
            "refusal", first_matching_label(failure_conditions, UPLOADED)
        ),
        "last_error": coalesce("error", "write_error", "last_error"),
    }
    attempted = files.drop("failed_pieces").dropna(subset=_FILE_KEY)
    outcomes = sparse_lookup_join(attempted, errors_by_file, _FILE_KEY).withColumns(
        outcome_columns
    )
    return outcomes.drop("refusal", "has_changed", "error", "write_error")


def _with_superseded(uploaded: DataFrame, upload: UploadBatch) -> DataFrame:
    """Flag all but the last conflicting update as ``superseded``; null if there is no conflict."""
    if "contested" not in upload.addressed.columns:
        return uploaded.withColumn("superseded", lit(None).cast("boolean"))
    join_keys = ["target", "existing_oid"]
    last_updates = (
        uploaded.filter("contested")
        .groupBy(*join_keys)
        .agg(F.max("source_id").alias("last"))
    )
    is_superseded = col("source_id") != col("last")
    joined = conditional_lookup_join(
        uploaded, col("contested"), last_updates, join_keys
    )
    return joined.withColumn("superseded", is_superseded).drop("last")


def _build_resumable_batch(
    uploader: Uploader,
    source: UploadSource,
    routed_files: DataFrame,
    send_attempts: DataFrame | None,
) -> UploadBatch:
    settings = uploader.settings
    has_ranges = source.version is not None and settings.splitting != NO_SPLITTING
    checkpoint = HeldPieces(uploader.output) if has_ranges else None
    return UploadBatch(
        source, routed_files, settings.refusal(), answers=send_attempts, held=checkpoint
    )


def upload_files(
    store: Store,
    source: UploadSource,
    settings: UploadSettings,
    send_attempts: DataFrame | None = None,
) -> DataFrame:
    """Upload files using each target's policy.

    ``send_attempts`` is a log of the targets' responses. Once retries are exhausted, a file is
    marked ``send_failed`` if the target rejected it, ``fetch_failed`` if it could not be read, or
    ``write_failed`` if it could not be written. Other files and other targets are not affected.
    """
    uploader = Uploader(store, settings)
    return uploader.run(
        _build_resumable_batch(
            uploader, source, uploader.address(source.files), send_attempts
        )
    )


def resume_upload(
    store: Store,
    source: UploadSource,
    settings: UploadSettings,
    send_attempts: DataFrame | None = None,
) -> DataFrame:
    """Like ``upload_files``, but only for file/target pairs that exhausted retries in the last run.

    For a split file that is unchanged on its file system, only the missing pieces are fetched.
    """
    uploader = Uploader(store, settings)
    if not uploader.output.batches(AUDIT):
        raise SettingsError(f"{settings.output} holds no upload to resume")
    resumable = uploader.output.read_last(AUDIT).filter(
        col("outcome").isin(*FAILED_OUTCOMES)
    )
    files = narrow_to(source.files, resumable, "source_id")
    routed_files = uploader.address(files).join(
        resumable.select(*_FILE_KEY, "tries", "last_error"), _FILE_KEY
    )
    if send_attempts is not None:
        file_id = (
            col("source_id")
            .cast(send_attempts.schema["file_id"].dataType)
            .alias("file_id")
        )
        send_attempts = narrow_to(send_attempts, resumable.select(file_id), "file_id")
    return uploader.run(
        _build_resumable_batch(uploader, source, routed_files, send_attempts)
    )


def upload_with_own_policies(
    store: Store,
    source: UploadSource,
    settings: UploadSettings,
    with_policies: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upload each file with a policy derived from its own permissions and security marking.

    ``with_policies`` adds a ``policy_outcome`` and the policy to the listing, as
    ``with_logged_policies`` and ``with_converted_policies`` do. A file without a policy is rejected
    and never stored under a fallback. New folders inherit the target's settings.
    """
    uploader = Uploader(store, settings)
    policy_error = nullif("policy_outcome", lit("ok"))
    rejection_reason = coalesce(
        missing_field_reason("content", "path", "user"),
        policy_error,
        settings.refusal(),
    )
    return uploader.run(
        UploadBatch(
            source, uploader.address(with_policies(source.files)), rejection_reason
        )
    )


def upload_listed_ranges(
    store: Store, source: UploadSource, settings: UploadSettings
) -> DataFrame:
    """Upload objects using byte ranges planned from their listed size.

    If no ranges can be planned from the listed size, the object is rejected without being fetched.
    If its actual size differs from the listed size, it is rejected as ``changed``.
    """
    uploader = Uploader(store, settings)
    planning_error = settings.splitting.refusal(col("listed_size"))
    if "outcome" in source.files.columns:
        planning_error = coalesce("outcome", planning_error)
    routed_files = uploader.address(source.files).withColumn("outcome", planning_error)
    size_mismatch = when(col("content_length") != col("listed_size"), CHANGED)
    rejection_reason = coalesce(
        missing_field_reason("content"), size_mismatch, missing_field_reason()
    )
    return uploader.run(
        UploadBatch(source, routed_files, rejection_reason, planned_by="listed_size")
    )
