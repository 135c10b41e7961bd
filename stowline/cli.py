"""Command-line interface, with one subcommand per manual or scheduled job."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowline.errors import SettingsError
from stowline.operators.conversion import read_banners, with_converted_policies
from stowline.operators.deliveries import RETRY_LIMIT
from stowline.operators.listing import Directory, FileFilter, find_directory
from stowline.operators.permissions import with_permissions
from stowline.operators.policy_service import with_logged_policies
from stowline.operators.ranges import NO_SPLITTING, SplitSettings
from stowline.plans import migration, upload
from stowline.plans.directory_upload import DirectoryUpload
from stowline.plans.download import ScheduledDownload, download_tree
from stowline.plans.incremental import IncrementalListing, Run
from stowline.plans.listing_import import import_listings
from stowline.plans.mirror import Mirror
from stowline.plans.range_transfer import RangeTransfer
from stowline.plans.reporting import requeue_failures
from stowline.plans.sync import sync_files
from stowline.queries.registry import all_queries
from stowline.session import build_session
from stowline.sinks.outputs import JobOutput
from stowline.sinks.reports import REPORTS
from stowline.sinks.store import CATALOG, get_path_index, with_writes
from stowline.sources import uploads
from stowline.sources.tables import Store, Tables
from stowline.streaming.backlog import Budget, BudgetedUpload
from stowline.targets import Targets
from stowline.workspace import scratch_scope


def _store(tables: Tables, options: Namespace) -> Store:
    store = tables.store
    for path in options.include:
        output = JobOutput(tables.spark, path)
        if not output.batches(CATALOG):
            raise SettingsError(f"{path} holds no upload")
        store = with_writes(store, output)
    return store


def _resolve_targets(store: Store, names: Sequence[str]) -> Targets:
    targets = Targets.load(store.targets, names)
    if unknown := sorted(set(names) - set(targets.names)):
        raise SettingsError(f"no settings for target {', '.join(unknown)}")
    return targets


def _build_upload_source(tables: Tables, options: Namespace) -> uploads.UploadSource:
    if options.buckets:
        return uploads.from_buckets(tables.bucket_objects)
    if options.origin:
        matches_origin = col("origin") == options.origin
        return uploads.from_fetched_files(tables.source_files.filter(matches_origin))
    if not options.user:
        raise SettingsError("--directory needs --user")
    return uploads.from_directory(tables.spark, options.directory, options.user)


def _build_upload_settings(store: Store, options: Namespace) -> upload.UploadSettings:
    should_split = options.split or options.piece_size or options.max_size
    sizes = (
        options.piece_size or SplitSettings.piece_size,
        options.max_size or SplitSettings.max_size,
    )
    return upload.UploadSettings(
        _resolve_targets(store, options.target).names,
        options.output,
        SplitSettings(*sizes) if should_split else NO_SPLITTING,
        options.retries,
        options.indexes,
    )


def _upload(tables: Tables, options: Namespace) -> DataFrame:
    per_file_policies = options.policies != "static"
    if per_file_policies and (
        options.buckets or (options.directory and not options.marking)
    ):
        raise SettingsError(
            "policies per file need --origin, or --directory with --marking"
        )
    if per_file_policies and options.resume:
        raise SettingsError("--resume works only with static policies")
    store = _store(tables, options)
    settings = _build_upload_settings(store, options)

    def with_policies(files: DataFrame) -> DataFrame:
        marked_files = (
            files.withColumn("acm", lit(options.marking)) if options.marking else files
        )
        files_with_permissions = with_permissions(marked_files, tables.principal_map)
        if options.policies == "logged":
            return with_logged_policies(files_with_permissions, tables.policy_replies)
        banner_overrides = {banner[0]: banner for banner in options.banner}
        return with_converted_policies(
            files_with_permissions,
            banner_overrides or read_banners(tables.marking_banners),
        )

    source = _build_upload_source(tables, options)
    if per_file_policies:
        result = upload.upload_with_own_policies(store, source, settings, with_policies)
    elif options.resume:
        result = upload.resume_upload(store, source, settings)
    elif options.buckets and settings.splitting != NO_SPLITTING:
        result = upload.upload_listed_ranges(store, source, settings)
    else:
        result = upload.upload_files(store, source, settings)
    return result.groupBy("target", "outcome").count()


def _pick_up(tables: Tables, options: Namespace) -> DataFrame:
    settings = upload.UploadSettings(
        [options.target], options.output, indexes=options.indexes
    )
    job = DirectoryUpload(tables.spark, options.directory, options.user, settings)
    return job.run(_store(tables, options)).groupBy("run", "change").count()


def _migrate(tables: Tables, options: Namespace) -> DataFrame:
    store = _store(tables, options)
    files = tables.source_files
    job = BudgetedUpload(
        store,
        _build_upload_settings(store, options),
        lambda period_filter: uploads.from_landing_table(files.filter(period_filter)),
        Budget(options.budget, options.max_pieces),
    )
    job.send_all(uploads.measured_listing(files))
    return (
        job.result()
        .groupBy("target")
        .agg(F.max("batch").alias("batches"), F.sum("size"))
    )


def _transfer(tables: Tables, options: Namespace) -> DataFrame:
    locations = options.directory, dict(options.to), options.output
    job = RangeTransfer(tables.spark, *locations, options.piece_size, options.retries)
    ranges = job.run(recheck_published=not options.trust_published)
    return ranges.groupBy("target", "found").agg(
        count("*"), count("error").alias("failed")
    )


def _index(tables: Tables, options: Namespace) -> DataFrame:
    targets = _resolve_targets(tables.store, [options.target])
    index = get_path_index(tables.spark, options.output, targets, options.target)
    index.catch_up(tables.store_events)
    return (
        index.changes().filter(col("run") == index.last_run).groupBy("change").count()
    )


def _import(tables: Tables, options: Namespace) -> DataFrame:
    catalog = import_listings(tables.spark, options.directory, options.output)
    return catalog.groupBy("salvaged").count()


def _verify(tables: Tables, options: Namespace) -> DataFrame:
    settings = _build_upload_settings(tables.store, options)
    source = _build_upload_source(tables, options)
    verified = migration.verify_migration(tables.store, source, settings)
    return verified.groupBy("target", "status").count()


def _replicate(tables: Tables, options: Namespace) -> DataFrame:
    store = _store(tables, options)
    _resolve_targets(store, [options.sender, options.target])
    copies = migration.replicate(store, options.sender, options.target, options.output)
    return copies.groupBy("outcome").count()


def _sync(tables: Tables, options: Namespace) -> DataFrame:
    store = _store(tables, options)
    settings = upload.UploadSettings(
        _resolve_targets(store, options.target).names, options.output
    )
    return (
        sync_files(store, tables.source_files, settings)
        .groupBy("target", "decision")
        .count()
    )


def _resolve_selection(
    tables: Tables, options: Namespace
) -> tuple[Store, FileFilter, Directory]:
    """Resolve what to list. With path indexes, prune the event log to the selected directory."""
    store = _store(tables, options)
    targets = _resolve_targets(store, [options.target])
    directory = Directory(
        *targets.namespaces, options.path, not options.flat, options.path_pattern
    )
    if options.indexes:
        index = get_path_index(tables.spark, options.indexes, targets, options.target)
        included_outputs = (JobOutput(tables.spark, path) for path in options.include)
        index.catch_up(
            tables.store_events,
            {output.path: output.read(CATALOG) for output in included_outputs},
        )
        store = replace(store, events=index.as_log(directory.names))
    if find_directory(store.events, directory) is None:
        raise SettingsError(f"target {options.target} has no directory {options.path}")
    bounds = options.since, options.before, options.min_size, options.max_size
    return store, FileFilter(options.name_pattern, *bounds), directory


def _download(tables: Tables, options: Namespace) -> DataFrame:
    store, file_filter, directory = _resolve_selection(tables, options)
    if options.incremental:
        job = ScheduledDownload(tables.spark, options.output, follow_uploads=True)
        job.update(store, Run(job.listing.last_run + 1, None, file_filter, directory))
        return job.outputs().groupBy("last_run", "outcome").count()
    outputs = download_tree(store, directory, options.output, file_filter)
    return outputs.groupBy("outcome").count()


def _list(tables: Tables, options: Namespace) -> DataFrame:
    store, *selection = _resolve_selection(tables, options)
    listing = IncrementalListing(tables.spark, options.output)
    run = Run(listing.last_run + 1, None, *selection)
    listing.perform(store.events, run)
    return (
        listing.summary()
        .filter(col("run") == run.number)
        .select("run", "listed", "mark_ns")
    )


def _mirror(tables: Tables, options: Namespace) -> DataFrame:
    store, *selection = _resolve_selection(tables, options)
    mirror = Mirror(tables.spark, options.output)
    run = Run(mirror.listing.last_run + 1, None, *selection)
    mirror.update(store.events, store.blobs, run)
    return mirror.files().groupBy("last_run", "outcome").count()


def _requeue(tables: Tables, options: Namespace) -> DataFrame:
    report_lines = JobOutput(tables.spark, options.reports).read(REPORTS)
    return requeue_failures(report_lines, options.output).groupBy("target").count()


def _query(tables: Tables, options: Namespace) -> DataFrame:
    all_queries()[options.name](tables.spark, tables.folder).write.parquet(
        options.output
    )
    return tables.spark.read.parquet(options.output)


def _add_source_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--directory", help="path or URL of real files")
    source.add_argument(
        "--origin", choices=("disk", "ftp"), help="rows of source_files"
    )
    source.add_argument("--buckets", action="store_true", help="rows of bucket_objects")
    parser.add_argument("--user", help="identity that uploads a directory")


def _add_part_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--piece-size", help=f"implies --split; default {SplitSettings.piece_size}"
    )
    parser.add_argument(
        "--max-size", help=f"implies --split; default {SplitSettings.max_size}"
    )
    parser.add_argument("--retries", type=int, default=RETRY_LIMIT)


def _add_upload_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--split", action="store_true", help="cut large files into pieces"
    )
    parser.add_argument(
        "--resume", action="store_true", help="send what the last run gave up"
    )
    parser.add_argument(
        "--policies", choices=("static", "logged", "converted"), default="static"
    )
    parser.add_argument("--marking", help="JSON access marking to give all files")
    parser.add_argument(
        "--banner",
        action="append",
        nargs=3,
        default=[],
        metavar=("LABEL", "FOREGROUND", "BACKGROUND"),
        help="a classification to use instead of marking_banners; may be repeated",
    )


def _add_selection_options(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True)
    parser.add_argument(
        "--path", default="/", help="directory below the target's namespace"
    )
    parser.add_argument("--flat", action="store_true", help="do not enter subfolders")
    parser.add_argument(
        "--path-pattern", help="enter only folders whose path holds this"
    )
    parser.add_argument("--name-pattern", default=FileFilter.name_pattern)
    parser.add_argument(
        "--since", type=int, default=0, help="seconds since 1970, inclusive"
    )
    parser.add_argument("--before", type=int, help="seconds since 1970, exclusive")
    parser.add_argument("--min-size", type=int, default=0, help="bytes, inclusive")
    parser.add_argument("--max-size", type=int, help="bytes, exclusive")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stowline", description="Jobs for a governed file store."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job: Callable, description: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
        subparser.add_argument(
            "--tables", default=".", help="folder of the input tables"
        )
        subparser.set_defaults(job=job)
        return subparser

    upload_cmd = add_command("upload", _upload, "upload files to one or more instances")
    verify_cmd = add_command(
        "verify", _verify, "upload in pieces, download again and compare hashes"
    )
    sync_cmd = add_command("sync", _sync, "upload only new and changed source files")
    replicate_cmd = add_command(
        "replicate", _replicate, "copy new and changed files between instances"
    )
    download_cmd = add_command(
        "download", _download, "save a directory of the store as real files"
    )
    read_cmds = (
        download_cmd,
        add_command("list", _list, "list the files that earlier runs have not listed"),
        add_command("mirror", _mirror, "fetch newly listed files into a mirror"),
    )
    pick_up_cmd = add_command(
        "pick-up", _pick_up, "upload what has changed in a real directory"
    )
    migrate_cmd = add_command(
        "migrate", _migrate, "upload all source files within a byte budget"
    )
    for cmd in (upload_cmd, verify_cmd):
        _add_source_options(cmd)
    for cmd in (upload_cmd, verify_cmd, migrate_cmd):
        _add_part_options(cmd)
    _add_upload_options(upload_cmd)
    verify_cmd.set_defaults(split=True, indexes=None)
    migrate_cmd.set_defaults(split=True)
    migrate_cmd.add_argument(
        "--budget", default=Budget.size, help="the most bytes in one batch"
    )
    migrate_cmd.add_argument(
        "--max-pieces", type=int, help="the most pieces in one batch"
    )
    for option in ("--directory", "--user", "--target"):
        pick_up_cmd.add_argument(option, required=True)
    for cmd in (upload_cmd, pick_up_cmd, migrate_cmd, *read_cmds):
        cmd.add_argument(
            "--indexes", help="folder of path indexes, to spare reading the old log"
        )
    for write_cmd in (upload_cmd, verify_cmd, sync_cmd, migrate_cmd):
        write_cmd.add_argument(
            "--target", action="append", required=True, help="may be repeated"
        )
    replicate_cmd.add_argument(
        "--from", dest="sender", required=True, help="instance to copy from"
    )
    replicate_cmd.add_argument(
        "--target", required=True, help="instance to bring up to date"
    )
    download_cmd.add_argument(
        "--incremental", action="store_true", help="take only what is new"
    )
    for read_cmd in read_cmds:
        _add_selection_options(read_cmd)
    for cmd in (
        upload_cmd,
        pick_up_cmd,
        migrate_cmd,
        sync_cmd,
        replicate_cmd,
        *read_cmds,
    ):
        cmd.add_argument(
            "--include",
            action="append",
            default=[],
            help="an upload's output to count as stored",
        )

    transfer_cmd = add_command(
        "transfer", _transfer, "copy large files by ranges, or finish doing so"
    )
    transfer_cmd.add_argument(
        "--directory", required=True, help="path or URL of the files"
    )
    transfer_cmd.add_argument(
        "--to", action="append", nargs=2, required=True, metavar=("NAME", "URL")
    )
    transfer_cmd.add_argument("--piece-size", default=SplitSettings.piece_size)
    transfer_cmd.add_argument("--retries", type=int, default=RETRY_LIMIT)
    transfer_cmd.add_argument(
        "--trust-published", action="store_true", help="skip finished copies"
    )
    index_cmd = add_command("index", _index, "bring a target's path index up to date")
    index_cmd.add_argument("--target", required=True)
    import_cmd = add_command(
        "import", _import, "build a catalog from listings saved as JSON files"
    )
    import_cmd.add_argument(
        "--directory", required=True, help="path or URL of the files"
    )
    requeue_cmd = add_command(
        "requeue", _requeue, "list the files that failed and never succeeded"
    )
    requeue_cmd.add_argument(
        "--reports", required=True, help="output folder of the earlier runs"
    )
    query_cmd = add_command(
        "query", _query, "run a ready-made query and save its result"
    )
    query_cmd.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its summary and return the exit code (2 for invalid settings)."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with scratch_scope(spark):
            options.job(Tables(spark, options.tables), options).show()
    except SettingsError as error:
        print(f"stowline: {error}", file=sys.stderr)
        return 2
    return 0
