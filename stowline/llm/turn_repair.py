"""Detect faults in conversations and repair them with minimum-cost edits.

A valid conversation is empty, or an optional system turn followed by user/assistant turn pairs;
roles are identified by their first letter. Each turn is labelled with its first matching fault:
``blank``, ``duplicate`` (same role and text as an earlier turn), or ``truncated`` (not ending in
``.``, ``!`` or ``?``). Blank and duplicate turns must be deleted. Any turn may be deleted or
assigned another role, and empty turns may be inserted.

Spark detects the faults and applies the edits; ``repair_tables`` receives only one symbol per turn.
Long conversations are split into *parts* that are repaired in parallel: each part is summarised as
a single block, then the summaries are chained to determine every part's exact boundary conditions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stowline.functions.outcomes import first_matching_label
from stowline.llm.conversations import (
    distinct_conversation_ids,
    turn_digest,
    extract_turns,
)
from stowline.llm.relational import integer_divide, get_shuffle_partitions
from stowline.llm.repair_tables import (
    END,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    BlockTables,
    EditCosts,
)
from stowline.operators.skew import RunningTotal, slice_long, with_running_totals
from stowline.workspace import materialize, materialize_with_metrics

PART_BYTES = 2 * 1024**2
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Per-part metrics that sum to the conversation's totals.
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_DEFAULT_COSTS = EditCosts()
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = ["conv_id", "part"]
_TURN_OVERHEAD_BYTES = 64

_REPAIRED_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_REPAIRED_TURN_TYPE)}
)
_SUMMARY_TYPE = pa.struct(
    {"vectors": pa.list_(pa.int32()), "exits": pa.list_(pa.list_(pa.int8()))}
)


@dataclass(frozen=True)
class RepairedConversations:
    """Repair results: ``whole`` has one row per unsplit conversation, ``parts`` one per part.

    Each row has ``conv_id``, ``part``, the repaired ``turns`` (role and text), an ``audit`` string
    with one letter per edit, and the ``COUNTS``: ``gaps`` in the turn numbers, turns per fault,
    ``illegal`` role transitions, and the total edit ``cost``.
    """

    whole: DataFrame
    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations in the input format, with turns numbered from 0."""
        sizes = self.parts.select(*_PART_KEY, array_size("turns").alias("size"))
        offset = F.sum("size").over(
            Window.partitionBy("conv_id").orderBy("part")
        ) - col("size")
        rows = self.parts.join(
            sizes.select(*_PART_KEY, offset.alias("offset")), _PART_KEY
        )
        rows = rows.unionByName(self.whole.withColumn("offset", lit(0)))
        rows = rows.select("conv_id", "offset", posexplode("turns"))
        return rows.selectExpr(
            "conv_id", "offset + pos as turn", "col.role", "col.text"
        )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("role").cast("bigint")
        + octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect each part's turns into a sorted ``rows`` array. Requires ``part`` and ``repeated``."""
    text = col("text")
    initial = substring("role", 1, 1)
    fault_conditions = {
        BLANK: ~text.rlike(r"[^\x20\x09-\x0D]"),
        DUPLICATE: col("repeated"),
        TRUNCATED: ~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"),
    }
    role_index = pmod(
        array_position(lit(list(ROLE_INITIALS)), initial) - 1,
        lit(len(ROLE_INITIALS) + 1),
    )
    usable_symbol = 2 * role_index + isnotnull("fault").cast("int")
    symbol = (
        when(col("fault").isin(BLANK, DUPLICATE), UNUSABLE)
        .otherwise(usable_symbol)
        .cast("byte")
    )
    row = struct(
        *_SORT_COLUMNS,
        "repeated",
        "fault",
        initial.alias("initial"),
        symbol.alias("symbol"),
    )
    parts = turns.withColumn(
        "fault", first_matching_label(fault_conditions, None)
    ).groupBy(*_PART_KEY)
    return parts.agg(sort_array(collect_list(when(isnotnull(text), row))).alias("rows"))


def _whole(turns: DataFrame) -> DataFrame:
    """Group each conversation into a single part with one shuffle, skipping rows with null text."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    new_columns = {
        "part": lit(0).cast("bigint"),
        "repeated": row_number().over(duplicate_window) > 1,
    }
    return _group_turns_by_part(
        turns.repartition("conv_id").withColumns(new_columns)
    ).withColumns(
        {
            "previous": lit(None).cast("struct<turn: bigint, initial: string>"),
            "state": lit(START),
            "behind": lit(None).cast("int"),
        }
    )


def _propagate_part_states(parts: pa.Table) -> pa.Table:
    """Chain a conversation's summaries into each part's start ``state`` and end vector (``behind``)."""
    parts = parts.sort_by("part")
    vectors, states = [END], [START]
    for index in range(len(parts) - 1, 0, -1):
        vectors.append(parts["summary"][index]["vectors"][vectors[-1]].as_py())
    vectors.reverse()
    for index, vector in enumerate(vectors[:-1]):
        states.append(parts["summary"][index]["exits"][vector][states[-1]].as_py())
    part_states = parts.select(_PART_KEY).append_column(
        "state", pa.array(states, pa.int32())
    )
    return part_states.append_column(
        "behind", pa.array([*vectors[:-1], None], pa.int32())
    )


def _placed(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` and flag it ``repeated`` if its role and text occurred earlier.

    Identical rows have no tie-breaker, so they are deduplicated into one row with a count. They are
    exploded again only after their copies have been allocated to parts.
    """
    copies = col("copies")
    turn_bytes = _estimate_turn_bytes()
    part = col("part")
    distinct_turns = turns.groupBy("conv_id", *_SORT_COLUMNS).agg(
        count("*").alias("copies")
    )
    sliced = slice_long(
        materialize(distinct_turns, "distinct-turns"), "conv_id", _SORT_COLUMNS
    )
    with_totals = with_running_totals(
        sliced, "conv_id", _SORT_COLUMNS, passed=RunningTotal(turn_bytes * copies)
    )
    with_totals = materialize(with_totals, "turns")
    first_occurrences = with_totals.groupBy("conv_id", turn_digest()).agg(
        F.min("passed").alias("passed")
    )
    first_occurrences = first_occurrences.select(
        "conv_id", "passed", lit(True).alias("is_first")
    )

    offset = col("passed") - turn_bytes * copies
    part_ids = sequence(
        integer_divide(offset + turn_bytes, part_bytes),
        integer_divide(col("passed"), part_bytes),
    )
    first_copy = (
        integer_divide(greatest(part * part_bytes - offset - 1, lit(0)), turn_bytes) + 1
    )
    last_copy = least(
        integer_divide((part + 1) * part_bytes - offset - 1, turn_bytes), copies
    )
    assigned = with_totals.join(
        first_occurrences, ["conv_id", "passed"], "left"
    ).withColumn("part", explode(part_ids))
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    assigned = assigned.where(first_copy <= last_copy).repartition(
        num_partitions, *_PART_KEY
    )
    is_duplicate = (isnull("is_first") | (col("copy") > 1)).alias("repeated")
    exploded = assigned.withColumn("copy", explode(sequence(first_copy, last_copy)))
    return exploded.select(*_PART_KEY, *_SORT_COLUMNS, is_duplicate)


def _split_into_parts(turns: DataFrame, part_bytes: int, costs: EditCosts) -> DataFrame:
    """Split long conversations into parts, with the boundary state to repair each independently."""

    def summarise_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = BlockTables(costs)
        for batch in batches:
            summaries = map(tables.summarise, batch.to_pylist())
            yield pa.array(
                [(vectors, exits.tolist()) for vectors, exits in summaries],
                _SUMMARY_TYPE,
            )

    parts = materialize(_group_turns_by_part(_placed(turns, part_bytes)), "parts")

    summary = arrow_udf(summarise_batches, from_arrow_type(_SUMMARY_TYPE))(
        "rows.symbol"
    ).alias("summary")
    part_states = parts.select(*_PART_KEY, summary).groupBy("conv_id")
    part_states = part_states.applyInArrow(
        _propagate_part_states, "conv_id bigint, part bigint, state int, behind int"
    )
    last_turn = element_at("rows", -1)
    last_turns = parts.select(
        *_PART_KEY,
        last_turn["turn"].alias("turn"),
        last_turn["initial"].alias("initial"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    previous = lag(struct("turn", "initial")).over(part_window).alias("previous")
    return parts.join(
        part_states.join(last_turns.select(*_PART_KEY, previous), _PART_KEY), _PART_KEY
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def repair_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tables = BlockTables(costs)
        for columns in batches:
            repairs = map(tables.repair, *(column.to_pylist() for column in columns))
            yield pa.array(list(map(tuple, repairs)), _REPAIR_TYPE)

    def build_repaired_turn(turn: Column) -> Column:
        source = get("rows", turn["source"])
        role = coalesce(turn["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def is_illegal_transition(row: Column, index: Column) -> Column:
        previous_initial = coalesce(
            get("rows", index - 1)["initial"], "previous.initial"
        )
        return ~concat(previous_initial, row["initial"]).isin(*_VALID_ROLE_TRANSITIONS)

    def count_faults(fault: str) -> Column:
        return array_size(F.filter("rows.fault", lambda label: label == fault)).cast(
            "bigint"
        )

    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("previous.turn")))
    )
    span = array_max(turn_numbers).cast("decimal(20, 0)") - array_min(turn_numbers) + 1
    gaps = coalesce(span - array_size(turn_numbers), lit(0)).try_cast("bigint")
    edits = arrow_udf(repair_batches, from_arrow_type(_REPAIR_TYPE))(
        "rows.symbol", "state", "behind"
    )
    return parts.withColumn("edits", edits).select(
        *_PART_KEY,
        gaps.alias("gaps"),
        *(count_faults(fault).alias(fault) for fault in FAULTS),
        array_size(F.filter("rows", is_illegal_transition))
        .cast("bigint")
        .alias("illegal"),
        *("edits.cost", "edits.audit"),
        transform("edits.turns", build_repaired_turn).alias("turns"),
    )


def repair_conversations(
    conversations: DataFrame,
    expected_ids: DataFrame | None = None,
    costs: EditCosts = _DEFAULT_COSTS,
    part_bytes: int = PART_BYTES,
) -> RepairedConversations:
    """Repair conversations in the ``llm.conversations`` format, ordered by turn, role and text.

    Cost ties are broken by the ASCII order of the audit string. A ``conv_id`` found only in
    ``expected_ids`` gets zero counts, an empty audit and no turns. ``gaps`` is null on 64-bit
    overflow. ``part_bytes`` only affects how the result is split into rows.
    """
    turns = extract_turns(conversations)
    sizes = turns.groupBy("conv_id").agg(F.sum(_estimate_turn_bytes()).alias("bytes"))
    oversized = sizes.where(col("bytes") > part_bytes)
    oversized, metrics = materialize_with_metrics(
        oversized, "long-conversations", count=count("*")
    )
    rows = (
        turns
        if expected_ids is None
        else turns.unionByName(
            distinct_conversation_ids(expected_ids), allowMissingColumns=True
        )
    )
    whole = _repair_parts(_whole(rows.join(oversized, "conv_id", "left_anti")), costs)
    if not metrics["count"]:
        return RepairedConversations(whole, whole.limit(0))
    parts = _split_into_parts(
        turns.join(oversized, "conv_id", "left_semi"), part_bytes, costs
    )
    return RepairedConversations(
        whole, materialize(_repair_parts(parts, costs), "repaired-parts")
    )
