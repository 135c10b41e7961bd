"""Tests for streaming jobs: micro-batch boundaries, batch replay, side outputs and state size."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.errors import SettingsError
from stowline.operators import high_water
from stowline.operators.events import get_file_changes
from stowline.plans.upload import UploadSettings
from stowline.queries.sql import expected_sql
from stowline.sinks.routing import AUDIT, QUARANTINE
from stowline.sinks.state import KeyedTable, StateTable
from stowline.sinks.store import CATALOG
from stowline.sources.tables import STAGED_FILES
from stowline.streaming.changes import LATE_CHANGES, ChangeFeed, FolderTotals
from stowline.streaming.listing import FolderWatcher
from stowline.streaming.pieces import (
    EXPIRED,
    BUFFERED_CONTENT,
    PieceJoiner,
    StallMonitor,
)
from stowline.streaming.replay import Feed, _row_bytes, replay
from stowline.streaming.transfers import (
    PENDING_DELIVERIES,
    DeliveryDeadlineMonitor,
    ThroughputAggregator,
)
from stowline.streaming.uploads import ContinuousUpload
from tests.builders import (
    ROOT,
    at,
    file_event,
    make_event_log,
    nanos,
    read_tree,
    source_files,
    make_store,
)
from tests.support import (
    assert_same_rows,
    make_df,
    rows_scanned,
    run_sql,
    collect_tuples,
)

ORDERED_STREAM_CASES = {
    "stream_listing_high_water": (FolderWatcher, "store_events", "arrived_at"),
    "stream_changes_with_lateness": (ChangeFeed, "store_events", "arrived_at"),
    "stream_join_pieces": (PieceJoiner, "staged_files", "arrived_at"),
    "stream_stalled_piece_sets": (StallMonitor, "staged_files", "arrived_at"),
    "stream_transfer_throughput": (ThroughputAggregator, "send_attempts", "logged_at"),
}


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(StateTable, "snapshot_every", 1)


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", ORDERED_STREAM_CASES)
def test_results_are_unaffected_by_batch_boundaries_and_crash_recovery(
    spark, awkward, output, query
):
    job_class, table, arrival_col = ORDERED_STREAM_CASES[query]
    feed = Feed(getattr(awkward, table), arrival_col, slices=4)
    feed.release()
    job_class(spark, output).start(feed.stream()).awaitTermination()
    delete_last_commit(output)

    restarted_job = job_class(spark, output)
    replay(restarted_job, [feed])
    expected = run_sql(expected_sql(query), awkward.folder)
    assert len(restarted_job.output.batches()) == 4
    assert_same_rows(
        restarted_job.result().select(*expected.column_names).toArrow(), expected
    )


def test_folder_totals_are_independent_of_arrival_order(spark, awkward, output):
    job = FolderTotals(spark, output)
    for batch_id, bucket in enumerate([2, 0, 2, 1]):
        job.apply(awkward.store_events.filter(col("event_id") % 3 == bucket), batch_id)
    expected = run_sql(expected_sql("stream_folder_totals"), awkward.folder)
    assert_same_rows(job.result().toArrow(), expected)
    validation_rows = run_sql(
        expected_sql("validate_store_events"), awkward.folder
    ).to_pylist()
    invalid_ids = {
        (row["event_id"],) for row in validation_rows if row["status"] != "ok"
    }
    assert set(collect_tuples(job.output.read(QUARANTINE), "event_id")) == invalid_ids


def test_clock_skew_does_not_drop_changes_or_grow_state(spark, output):
    def make_change(oid, event_minute, arrival_minute):
        return file_event(
            oid, ROOT, oid, nanos(event_minute), arrived_at=at(arrival_minute)
        )

    outliers = [
        make_change("early", 9000, 0),
        make_change("early", 9000, 5900),
        make_change("late", 0, 3000),
    ]
    events = make_event_log(
        spark, outliers + [make_change(f"f{n}", n * 60, n * 60 + 60) for n in range(99)]
    )
    job = ChangeFeed(spark, output)
    feed = Feed(events.union(events), "arrived_at", slices=5)
    while feed.release():
        query = job.start(feed.stream())
        query.awaitTermination()

    assert job.result().count() == 100
    assert (
        job.result()
        .join(get_file_changes(events), ["event_id", "oid", "time_ns"])
        .count()
        == 100
    )
    assert collect_tuples(job.output.read(LATE_CHANGES), "oid") == [("late",)]
    assert query.lastProgress.stateOperators[0].numRowsTotal < 30


def test_file_is_reassembled_in_the_batch_that_completes_it(spark, output):
    job = PieceJoiner(spark, output)
    pieces = [("zzz", b""), ("aab", b"cd"), ("aaa", b"ab"), ("aac", b"surplus")]
    for batch_id, (suffix, content) in enumerate(pieces):
        row = {"entry_id": batch_id, "base_dir": "/w", "path": "f", "totalparts": 3}
        row |= {
            "filename": f"filepart_{suffix}",
            "arrived_at": at(batch_id),
            "content": content,
        }
        job.apply(make_df(spark, STAGED_FILES, [row]), batch_id)
    assert collect_tuples(job.result(), "batch", "location") == [(2, "w/f")]
    assert read_tree(f"{output}/batch=2/files") == {"w/f": b"abcd"}


@pytest.mark.parametrize(
    "cuts", [(0, 9), (0, 2, 4, 5, 9)], ids=["one batch", "four batches"]
)
def test_incomplete_piece_sets_expire_and_buffered_content_is_written_once(
    spark, output, cuts
):
    def make_piece(entry_id, minute, path, suffix):
        row = {
            "entry_id": entry_id,
            "base_dir": "/w",
            "path": path,
            "totalparts": 2,
            "content": b"p",
        }
        return row | {"filename": f"filepart_{suffix}", "arrived_at": at(minute)}

    arrivals = [
        (0, "lost", "zzz"),
        (1, "slow", "aaa"),
        (2, "just", "zzz"),
        (62, "just", "aaa"),
    ]
    arrivals += [(62, "slow", "zzz"), (63, "open", "aaa"), (64, "lost", "aaa")]
    pieces = [
        make_piece(entry_id, *arrival) for entry_id, arrival in enumerate(arrivals)
    ]
    for batch_id, (start, end) in enumerate(pairwise(cuts)):
        job = PieceJoiner(spark, output, patience=timedelta(hours=1))
        job.apply(make_df(spark, STAGED_FILES, pieces[start:end]), batch_id)

    assert collect_tuples(job.result(), "path") == [("just",)]
    expected_expired = [("lost", "missing", 1), ("slow", "no_terminator", None)]
    assert (
        collect_tuples(job.output.read(EXPIRED), "path", "status", "missing")
        == expected_expired
    )
    assert collect_tuples(job.waiting(), "path", "held_in") == [("open", batch_id)]
    buffered_ids = [
        entry_id
        for (entry_id,) in collect_tuples(job.output.read(BUFFERED_CONTENT), "entry_id")
    ]
    assert buffered_ids == ([0, 1, 5] if batch_id else [5])
    state_files = Path(output).glob("*/table=waiting*/*.parquet")
    assert not any("content" in pq.read_schema(file).names for file in state_files)


def test_single_folder_micro_batch_reads_only_that_folders_state(
    spark, output, monkeypatch
):
    job = FolderWatcher(spark, output)
    states = []
    original_emit = high_water.emit_uncut

    def spy_emit(changes, state):
        states.append(state)
        return original_emit(changes, state)

    monkeypatch.setattr(high_water, "emit_uncut", spy_emit)
    job.apply(
        make_event_log(
            spark, [file_event(f"o{n}", f"d{n % 3000}", "f") for n in range(30_000)]
        ),
        0,
    )
    for batch_id in (1, 2):
        events = [file_event(oid, "d7", "f") for oid in ("o7", f"new{batch_id}")]
        job.apply(make_event_log(spark, events), batch_id)
        assert 10 <= rows_scanned(states[-1]) <= 2001
    new_entries = job.result().filter("position > 10")
    assert collect_tuples(new_entries, "oid", "position") == [
        ("new1", 11),
        ("new2", 12),
    ]


def test_moving_one_file_prunes_catalog_and_totals_scans(spark, output, monkeypatch):
    job = FolderTotals(spark, output)
    scan_stats = []
    original_matching = KeyedTable.matching

    def spy_matching(table, keys):
        matched_df = original_matching(table, keys)
        scan_stats.append((matched_df.count(), rows_scanned(matched_df)))
        return matched_df

    job.apply(
        make_event_log(
            spark, [file_event(f"o{n}", f"d{n}", "f", size=3) for n in range(30_000)]
        ),
        0,
    )
    monkeypatch.setattr(KeyedTable, "matching", spy_matching)
    job.apply(make_event_log(spark, [file_event("o7", "d8", "f", 2**62, size=4)]), 1)
    assert [matched for matched, _ in scan_stats] == [1, 2]
    assert all(scanned <= 4002 for _, scanned in scan_stats)
    assert collect_tuples(job.result().filter("parentoid in ('d7', 'd8')")) == [
        ("d8", 2, 7)
    ]


def test_feed_respects_max_bytes_without_changing_results(
    spark, awkward, output, monkeypatch
):
    events = awkward.store_events.drop("objectpolicy")
    total_bytes, max_row_bytes = events.agg(
        F.sum(_row_bytes(events)), F.max(_row_bytes(events))
    ).first()
    job = FolderWatcher(spark, output)
    batch_sizes = []
    original_process = FolderWatcher.process

    def spy_process(job, batch_df, batch):
        batch_sizes.append(batch_df.agg(F.sum(_row_bytes(batch_df))).first()[0])
        original_process(job, batch_df, batch)

    monkeypatch.setattr(FolderWatcher, "process", spy_process)
    replay(job, [Feed(events, "arrived_at", max_bytes=total_bytes // 4)])
    assert (
        sum(batch_sizes) == total_bytes
        and max(batch_sizes) <= total_bytes // 4
        and len(batch_sizes) == 5
    )
    expected = run_sql(expected_sql("stream_listing_high_water"), awkward.folder)
    assert_same_rows(job.result().toArrow(), expected)
    with pytest.raises(SettingsError):
        Feed(events, "arrived_at", max_bytes=max_row_bytes - 1)


@pytest.mark.parametrize("ahead", [0, 1])
def test_deadline_monitor_handles_either_stream_running_ahead(
    spark, awkward, output, ahead
):
    feeds = Feed(awkward.source_files, "listed_at", 2), Feed(
        awkward.send_attempts, "logged_at", 2
    )
    streams = [feed.stream() for feed in feeds]
    job = DeliveryDeadlineMonitor(spark, output, ["local", "remote"])
    while feeds[ahead].release() or feeds[1 - ahead].release():
        job.start(*streams).awaitTermination()

    expected = run_sql(expected_sql("stream_delivery_deadline"), awkward.folder)
    assert job.result().count() > expected.num_rows / 2
    assert (
        job.output.read_last(PENDING_DELIVERIES).count()
        < awkward.send_attempts.count() / 3
    )
    job.close()
    job.close()
    assert_same_rows(job.result().toArrow(), expected)
    with pytest.raises(SettingsError, match="closed"):
        job.start(*streams)


def test_continuous_upload_writes_each_file_and_folder_exactly_once(spark, output):
    names = "one", None, "two", "three"
    files = source_files(spark, *({"path": "a", "filename": name} for name in names))
    store = make_store(spark)
    settings = UploadSettings(["local"], output)
    job = ContinuousUpload(store, settings)
    job.apply(files.filter("file_id < 2"), 0)
    job.apply(files.filter("file_id < 3"), 1)
    restarted_job = ContinuousUpload(store, settings)
    restarted_job.apply(files.filter("file_id < 3"), 1)
    restarted_job.apply(files, 2)

    expected = [(0, "a"), (0, "ann"), (0, "in"), (0, "one"), (1, "two"), (2, "three")]
    assert collect_tuples(job.output.read(CATALOG), "batch", "name") == expected
    assert collect_tuples(job.output.read(AUDIT), "source_id", "outcome") == [
        (1, "no_name")
    ]


def test_retried_micro_batch_reuses_object_ids(spark, output, monkeypatch):
    files = source_files(spark, {"filename": "one"})
    store = make_store(spark)
    settings = UploadSettings(["local"], output)
    job = ContinuousUpload(store, settings)
    first_attempt_oids = []

    def process_and_crash(batch_df, batch):
        ContinuousUpload.process(job, batch_df, batch)
        first_attempt_oids.extend(
            collect_tuples(spark.read.parquet(f"{batch.path}/table=requests"), "oid")
        )
        raise OSError("made-up crash")

    monkeypatch.setattr(job, "process", process_and_crash)
    with pytest.raises(OSError, match="made-up"):
        job.apply(files, 0)
    ContinuousUpload(store, settings).apply(files, 0)
    assert (
        collect_tuples(job.output.read(CATALOG).filter("isfile"), "oid")
        == first_attempt_oids
    )
