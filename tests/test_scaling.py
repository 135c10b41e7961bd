"""Scalability tests that check query plans and slicing for large and skewed tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number, when

from stowline.functions.times import pushdown_since_filter
from stowline.operators import high_water, listing, skew, tree
from stowline.operators.events import get_live_files
from stowline.operators.listing import Directory, list_directory
from stowline.operators.policies import with_owners
from stowline.plans.pieces import reassemble_pieces
from stowline.queries.registry import all_queries
from stowline.session import sql_settings
from stowline.sources.tables import STAGED_FILES
from tests.builders import (
    ROOT,
    at,
    file_event,
    folder_event,
    make_event_log,
    read_tree,
    sha256,
)
from tests.support import evaluate, make_df, collect_tuples

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 997)
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key, "time": F.hash("id")}
    )


def test_live_files_deduplicate_before_shuffle_and_prune_columns(sample, capsys):
    plan = get_final_plan(
        get_live_files(sample.store_events).select("oid", "size"), capsys
    )
    assert "row_number(), 1, Partial" in plan
    assert "objectpolicy" not in plan


@pytest.mark.parametrize(
    "name", ["verify_content_hashes", "piece_set_completeness", "identify_mime_types"]
)
def test_content_is_not_shuffled_when_only_deriving_metadata(
    spark, sample_dir, capsys, name
):
    plan = get_final_plan(all_queries()[name](spark, sample_dir), capsys)
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert exchange_inputs
    assert not any(re.search(r"\bcontent#", columns) for columns in exchange_inputs)


def test_lookup_join_splits_skewed_partition(spark, capsys):
    with sql_settings(spark, LARGE_DATA_CONF):
        df = make_skewed_df(spark, 30_000)
        plan = get_final_plan(
            skew.lookup_join(df, df.groupBy("key").count(), "key"), capsys
        )
    assert "skew=true" in plan


def test_skew_join_keeps_reassembled_file_intact(spark, output):
    rng = random.Random(0)
    parts = {f"aa{letter}": rng.randbytes(9000) for letter in ascii_lowercase} | {
        "zzz": b""
    }
    common_fields = {
        "base_dir": "",
        "path": "big",
        "totalparts": len(parts),
        "arrived_at": at(0),
    }
    rows = [
        common_fields
        | {"entry_id": entry_id, "filename": f"filepart_{suffix}", "content": content}
        for entry_id, (suffix, content) in enumerate(parts.items())
    ]
    with sql_settings(spark, LARGE_DATA_CONF):
        reassembled_df = reassemble_pieces(make_df(spark, STAGED_FILES, rows), output)
    expected_content = b"".join(parts.values())
    assert collect_tuples(reassembled_df, "size", "sha256") == [
        (len(expected_content), sha256(expected_content))
    ]
    assert read_tree(f"{output}/files") == {"big": expected_content}


def test_sliced_row_number_lag_and_lead_match_plain_window(spark):
    df = make_skewed_df(spark, 6000).withColumn("time", col("time") % 50)
    order_by = ["time", "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = df.select(
        "id", row_number().over(window), lag("id").over(window), lead("id").over(window)
    )
    actual = skew.with_neighbours(df, "key", order_by, cut_points=60)
    actual = actual.select("id", "position", "previous.id", "next.id")
    assert sorted(map(tuple, actual.collect())) == sorted(
        map(tuple, expected.collect())
    )

    sliced_df = skew.assign_slices(
        df, skew.sample_cut_points(df, "key", order_by, 60), "key", order_by
    )
    (max_slice_size,) = (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()
    )
    assert max_slice_size < 2000 / 4


@pytest.mark.parametrize("rows_per_slice", [100, 10_000], ids=["cut", "whole"])
def test_sliced_running_totals_match_plain_window(spark, rows_per_slice):
    df = make_skewed_df(spark, 6000)
    order_by = ["time", "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = df.select(
        "id", F.sum("id").over(window), lead("id").over(window).isNull()
    )
    sliced_df = skew.slice_long(df, "key", order_by, rows_per_slice)
    actual = skew.with_running_totals(
        sliced_df, "key", order_by, total=skew.RunningTotal(col("id"))
    )
    assert collect_tuples(actual, "id", "total", "is_last") == collect_tuples(
        expected.toDF("id", "sum", "last")
    )
    assert collect_tuples(sliced_df.dropna().select("key").distinct()) == [(-1,)] * (
        rows_per_slice == 100
    )


def simulate_sequential_emission(events):
    high_water_marks = Counter()
    counts = Counter()
    seen_oids = defaultdict(set)
    for event_id, folder, oid, time_ns, _ in events:
        if (
            time_ns >= high_water_marks[folder]
            and oid not in seen_oids[folder, high_water_marks[folder]]
        ):
            high_water_marks[folder] = time_ns
            seen_oids[folder, time_ns].add(oid)
            counts[folder] += 1
            yield event_id, folder, oid, time_ns, counts[folder]


@pytest.mark.parametrize("objects", [4, 40, 4000])
def test_sliced_emission_matches_sequential_emission(spark, objects):
    rng = random.Random(objects)
    events = [
        (
            event_id,
            rng.choice(["hot", "hot", f"f{rng.randrange(20)}"]),
            f"o{rng.randrange(objects) + event_id // 50}",
            max(event_id // 10 + rng.randint(-2, 2), 0),
            at(event_id // 7),
        )
        for event_id in range(3000)
    ]
    schema = "event_id bigint, parentoid string, oid string, time_ns bigint, arrived_at timestamp"
    emitted = []
    for batch in (events[:1500], events[1500:]):
        state = high_water.frontier(
            make_df(spark, high_water.EMITTED_EVENT_SCHEMA, emitted)
        )
        changes = make_df(spark, schema, batch + batch[::9])
        emitted += collect_tuples(high_water.emit(changes, state, events_per_slice=25))
    assert sorted(emitted) == list(simulate_sequential_emission(events))


@pytest.mark.parametrize("first_ns", [5, 2**60], ids=["bulk load", "fast clock"])
def test_slices_stay_balanced_when_high_water_mark_does_not_advance(spark, first_ns):
    events = [
        (n, "hot", f"o{n % 1500}", 5 if n else first_ns, at(0)) for n in range(2000)
    ]
    schema = "event_id bigint, parentoid string, oid string, time_ns bigint, arrived_at timestamp"
    inputs = (
        make_df(spark, schema, events),
        make_df(spark, high_water.EMITTED_EVENT_SCHEMA, []),
        50,
    )
    (max_slice_size,) = (
        high_water.assign_event_slices(*inputs)
        .groupBy("slice")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_size < 2000 / 5
    assert sorted(collect_tuples(high_water.emit(*inputs))) == list(
        simulate_sequential_emission(events)
    )


def test_small_folders_are_not_sliced(spark):
    events = [
        (n, f"f{n % 100}" if n % 10 else "hot", f"o{n}", n, at(n)) for n in range(3000)
    ]
    schema = "event_id bigint, parentoid string, oid string, time_ns bigint, arrived_at timestamp"
    inputs = (
        make_df(spark, schema, events),
        make_df(spark, high_water.EMITTED_EVENT_SCHEMA, []),
        30,
    )
    slices = (
        high_water.assign_event_slices(*inputs)
        .select("parentoid", "slice")
        .dropna()
        .distinct()
    )
    assert sorted(collect_tuples(slices)) == [
        ("hot", slice_id) for slice_id in range(11)
    ]


def test_top_n_per_key_handles_large_limit_on_hot_key(spark):
    page = skew.top_n_per_key(
        make_skewed_df(spark, 6000), ["key"], [desc("id")], 1500
    ).filter("key = -1")
    assert sorted(collect_tuples(page, "position", "id")) == list(
        enumerate(range(5997, 1497, -3), 1)
    )


def test_incremental_listing_pushes_down_timestamp_filter(sample, capsys):
    plan = get_final_plan(
        get_live_files(sample.store_events, 0x17BCC709021C7B80).select("oid"), capsys
    )
    assert re.search(r"PushedFilters.*tstamp", plan)


def test_pushdown_filter_keeps_newer_timestamps_regardless_of_hex_case(spark):
    rng, since = random.Random(0), 0x17BCC709021C7B80
    offsets = (
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(61)) for _ in range(3000)
    )
    times = [since + offset for offset in offsets]
    mixed_case_hex = [
        "".join(rng.choice([c, c.upper()]) for c in f"{time:016x}") for time in times
    ]
    predicate = pushdown_since_filter(col("x"), since)
    assert all(
        ok
        for ok, time in zip(evaluate(spark, predicate, mixed_case_hex), times)
        if time >= since
    )
    assert not any(
        evaluate(spark, predicate, [f"{t:016x}" for t in times if t < since - 2**40])
    )


def test_small_directory_is_listed_without_full_tree_traversal(spark, monkeypatch):
    folder_chain = [
        folder_event(f"d{n}", f"d{n - 1}" if n else ROOT, f"n{n}") for n in range(20)
    ]
    files = [file_event(f"f{n}", f"d{n}", "f") for n in range(20)]
    small_dir_events = [folder_event("s", ROOT, "small"), file_event("f", "s", "f")]
    events = make_event_log(spark, folder_chain + files + small_dir_events)
    pruned_df = list_directory(events, Directory(ROOT, "n0", path_pattern="(?<!n17/)$"))
    assert sorted(collect_tuples(pruned_df, "depth", "oid")) == [
        (n, f"f{n}") for n in range(17)
    ]

    for module in (listing, tree):
        monkeypatch.delattr(module, "paths_below")
    assert collect_tuples(list_directory(events, Directory(ROOT, "small")), "oid") == [
        ("f",)
    ]
