"""Filter events in arrival order against a per-folder high watermark.

An event is *emitted* if its timestamp is at or above its folder's watermark and its object is not
in the *seen set* (the ``remembered`` column). A greater timestamp advances the watermark and resets
the seen set to that object; an equal one adds the object to the set. Other events leave the state
unchanged.

Each decision depends on all earlier ones, but a hot folder can still be split across tasks. Take
the first event to arrive with the maximum timestamp before a given position. If its object cannot
have been in the seen set on arrival, the watermark at that position is its timestamp, and the seen
set holds all objects that have had an event at that timestamp. A slice can start from that state,
even in the middle of a bulk load that shares one timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stowline.operators.skew import (
    CUT_POINTS,
    sample_cut_points,
    lookup_join,
    assign_slices,
    repartition_and_sort,
)
from stowline.workspace import materialize, materialize_with_metrics

EMITTED_EVENT_SCHEMA = (
    "event_id bigint, parentoid string, oid string, time_ns bigint, position bigint"
)

EVENTS_PER_SLICE = 10_000

_FOLDER_COLUMN = "parentoid"
_SLICE_KEY = [_FOLDER_COLUMN, "slice"]
_ARRIVAL_ORDER = ["arrived_at", "event_id"]


def frontier(emitted: DataFrame) -> DataFrame:
    """Return the emitted events at their folder's watermark, the only state needed to resume."""
    watermarks = emitted.groupBy(_FOLDER_COLUMN).agg(F.max("time_ns").alias("time_ns"))
    return lookup_join(emitted, watermarks, [_FOLDER_COLUMN, "time_ns"], "left_semi")


def _join_folder_state(events: DataFrame, emitted: DataFrame) -> DataFrame:
    """Join events to their folder's state and drop those below the watermark."""
    folder_state = emitted.groupBy(_FOLDER_COLUMN).agg(
        F.max("time_ns").alias("mark_ns"), F.max("position").alias("emitted")
    )
    seen_objects = emitted.selectExpr(
        _FOLDER_COLUMN, "oid", "time_ns as mark_ns", "true as remembered"
    )
    return (
        lookup_join(events, folder_state, _FOLDER_COLUMN)
        .fillna(0, ["mark_ns", "emitted"])
        .filter(col("time_ns") >= col("mark_ns"))
        .join(seen_objects, [_FOLDER_COLUMN, "oid", "mark_ns"], "left")
    )


def _cuts(events: DataFrame, events_per_slice: int) -> DataFrame:
    """Sample slice boundaries, allocating all cut points to folders that exceed one slice."""
    event_counts = (
        events.groupBy(_FOLDER_COLUMN).count().filter(col("count") > events_per_slice)
    )
    hot_folders, metrics = materialize_with_metrics(
        event_counts, "busy-folders", events=F.sum("count")
    )
    num_cut_points = min((metrics["events"] or 0) // events_per_slice, CUT_POINTS)
    return sample_cut_points(
        events.join(hot_folders, _FOLDER_COLUMN, "left_semi"),
        _FOLDER_COLUMN,
        _ARRIVAL_ORDER,
        num_cut_points,
    )


def _find_known_watermarks(sliced_events: DataFrame) -> DataFrame:
    """For each slice, find the latest slice at or before it whose initial watermark is known.

    That slice is returned in ``start`` and its watermark in ``start_ns``.
    """
    arrival_key = struct(*_ARRIVAL_ORDER)
    event = struct(
        (-col("time_ns")).alias("age"), arrival_key.alias("place"), "oid", "remembered"
    )
    latest_per_slice = sliced_events.groupBy(*_SLICE_KEY, "mark_ns").agg(
        F.min(event).alias("peak")
    )
    latest_per_slice = latest_per_slice.select(*_SLICE_KEY, "mark_ns", "peak.*")

    # For each slice's latest event, find the greatest timestamp at which its object could
    # already have been in the seen set.
    earlier_ns = F.max(when(arrival_key < col("place"), col("time_ns")))
    stored_ns = when(col("remembered"), col("mark_ns"))
    latest_per_slice = (
        sliced_events.select(_FOLDER_COLUMN, "oid", "time_ns", *_ARRIVAL_ORDER)
        .join(broadcast(latest_per_slice), [_FOLDER_COLUMN, "oid"])
        .groupBy(*_SLICE_KEY, "age", "mark_ns", "remembered")
        .agg(greatest(earlier_ns, stored_ns).alias("remembered_ns"))
    )

    slice_window = Window.partitionBy(_FOLDER_COLUMN).orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    time_ns = -col("age")
    is_new = isnull("remembered_ns")
    is_evicted = col("remembered_ns") < F.max(when(is_new, time_ns)).over(
        preceding_window
    )
    known_watermark_ns = when(
        is_new | is_evicted | (time_ns == col("mark_ns")), time_ns
    )
    start_ns = F.min(struct("age", "slice", "sure_ns")).over(preceding_window)[
        "sure_ns"
    ]
    start = when(isnotnull("start_ns"), struct(col("slice").alias("start"), "start_ns"))
    return (
        latest_per_slice.withColumn("sure_ns", known_watermark_ns)
        .withColumn("start_ns", start_ns)
        .withColumn("last", F.max(start).over(slice_window))
        .select(*_SLICE_KEY, "last.*")
    )


def assign_event_slices(
    changes: DataFrame, emitted: DataFrame, events_per_slice: int = EVENTS_PER_SLICE
) -> DataFrame:
    """Assign each candidate change a ``slice`` and attach that slice's initial state.

    The slice is null for folders that are not split. The broadcast tables have one row per
    slice of a split folder, so at most twice ``CUT_POINTS`` rows.
    """
    events = _join_folder_state(
        changes.select(_FOLDER_COLUMN, "oid", "time_ns", *_ARRIVAL_ORDER), emitted
    )
    events = materialize(events, "events")
    sliced_events = assign_slices(
        events, _cuts(events, events_per_slice), _FOLDER_COLUMN, _ARRIVAL_ORDER
    )
    split_folder_events = sliced_events.filter(isnotnull("slice"))

    first_occurrences = split_folder_events.groupBy(
        _FOLDER_COLUMN, "oid", col("time_ns").alias("start_ns")
    )
    first_occurrences = first_occurrences.agg(F.min("slice").alias("debut"))
    start_ns = coalesce("start_ns", "mark_ns")
    is_still_seen = col("remembered") & (start_ns == col("mark_ns"))
    with_watermarks = sliced_events.join(
        broadcast(_find_known_watermarks(split_folder_events)), _SLICE_KEY, "left"
    )
    return lookup_join(
        with_watermarks, first_occurrences, [_FOLDER_COLUMN, "oid", "start_ns"]
    ).withColumns(
        {
            "slice": when(isnotnull("slice"), coalesce("start", lit(0))),
            "mark_ns": start_ns,
            "remembered": is_still_seen | (col("debut") < col("start")),
        }
    )


def _filter_emitted_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply the watermark filter to events sorted by folder, slice and arrival order."""
    columns = (*_SLICE_KEY, "oid", "time_ns", "mark_ns", "emitted", "remembered")
    current_key = None
    watermark = 0
    position = 0
    seen_oids = set()
    for batch in batches:
        positions = []
        rows = zip(*(batch[name].to_pylist() for name in columns), strict=True)
        for (
            folder,
            slice_id,
            oid,
            time_ns,
            initial_watermark,
            emitted,
            initially_seen,
        ) in rows:
            if (folder, slice_id) != current_key:
                current_key = (folder, slice_id)
                watermark = initial_watermark
                position = emitted
                seen_oids = set()
            if (
                time_ns < watermark
                or oid in seen_oids
                or (initially_seen and watermark == initial_watermark)
            ):
                positions.append(None)
                continue
            if time_ns > watermark:
                watermark, seen_oids = time_ns, set()
            seen_oids.add(oid)
            position += 1
            positions.append(position)
        position_array = pa.array(positions, pa.int64())
        events = batch.select(["slice", "event_id", _FOLDER_COLUMN, "oid", "time_ns"])
        yield events.append_column("position", position_array).filter(
            position_array.is_valid()
        )


def _renumber_across_slices(filtered_events: DataFrame) -> DataFrame:
    running_total = F.sum("rows").over(
        Window.partitionBy(_FOLDER_COLUMN).orderBy("slice")
    )
    offsets = (
        filtered_events.filter(isnotnull("slice"))
        .groupBy(*_SLICE_KEY)
        .agg(count("*").alias("rows"))
        .select(*_SLICE_KEY, (running_total - col("rows")).alias("offset"))
    )
    position = col("position") + coalesce("offset", lit(0))
    with_offsets = filtered_events.join(broadcast(offsets), _SLICE_KEY, "left")
    return with_offsets.withColumn("position", position).select(
        *filtered_events.columns
    )


def _judged(sliced_events: DataFrame) -> DataFrame:
    sorted_events = repartition_and_sort(sliced_events, _SLICE_KEY, _ARRIVAL_ORDER)
    return sorted_events.mapInArrow(
        _filter_emitted_events, f"slice int, {EMITTED_EVENT_SCHEMA}"
    )


def emit_uncut(changes: DataFrame, emitted: DataFrame) -> DataFrame:
    """Compute ``emit`` in a single query plan, for when each folder's changes fit in one slice."""
    events = _join_folder_state(
        changes.select(_FOLDER_COLUMN, "oid", "time_ns", *_ARRIVAL_ORDER), emitted
    )
    return _judged(events.withColumn("slice", lit(0))).drop("slice")


def emit(
    changes: DataFrame, emitted: DataFrame, events_per_slice: int = EVENTS_PER_SLICE
) -> DataFrame:
    """Return the next changes to emit, continuing each folder's ``position`` sequence.

    ``emitted`` must contain the previously emitted events, or at least their ``frontier``.
    """
    filtered_events = _judged(assign_event_slices(changes, emitted, events_per_slice))
    return _renumber_across_slices(materialize(filtered_events, "emitted")).drop(
        "slice"
    )
