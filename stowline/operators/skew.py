"""Per-key operations that stay parallel under heavy data skew."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from stowline.workspace import materialize, materialize_with_metrics

# Number of cut points sampled to slice hot keys. Each slice then holds about 1/1000 of the
# table, and the slice summary tables have at most twice this many rows.
CUT_POINTS = 1000
ROWS_PER_SLICE = 10_000

_PARTIAL_LIMIT = 1000
# A string prefix is as good a cut point as the full string, and keeps the cut points small.
_CUT_TEXT_LENGTH = 256
# The bitmap of ``split_by`` has at most this many rows of 64 bits.
_BITMAP_ROWS = 2**18


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``position``.

    Spark applies a limit of up to 1,000 inside every map task before the shuffle (a partial
    ``WindowGroupLimit``), so even the hottest key sends only ``n`` rows per task. For a larger
    ``n``, the key is salted and the partial limit is applied explicitly to each salt bucket.
    """
    if n > _PARTIAL_LIMIT:
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_window = Window.partitionBy(
            *key, pmod(xxhash64(*rows.columns), lit(num_salts))
        )
        rows = rows.withColumn(
            "position", row_number().over(salted_window.orderBy(*order_by))
        )
        rows = rows.filter(col("position") <= n)
    position = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with a map-side limit as in ``top_n_per_key``."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has just been grouped by the join key.

    A plain join would reuse the aggregation's partitioning, so adaptive query execution could
    neither measure that side nor split a hot key against it. After a rebalance it can do both: the
    table is broadcast if it turns out small, and otherwise hot keys are spread over many tasks.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def conditional_lookup_join(
    rows: DataFrame, condition: Column, lookup: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Apply ``lookup_join`` to rows that meet a condition. Others get nulls and skip the shuffle.

    Rows with a null key would otherwise all go to one task, and stay there if Spark finds the
    lookup table empty.
    """
    needs_lookup = condition.eqNullSafe(True)
    joined = lookup_join(rows.filter(needs_lookup), lookup, on)
    return joined.unionByName(rows.filter(~needs_lookup), allowMissingColumns=True)


def split_by(
    rows: DataFrame, filter_keys: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``filter_keys`` and non-matches, without shuffling them.

    This is a Bloom filter to apply before a join, so possible matches include false positives. Its
    size is fixed, so it can be broadcast however large ``filter_keys`` is; with tens of millions of
    keys it merely stops being selective. The key must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    slot = pmod(shiftright(key_hash, 6), lit(_BITMAP_ROWS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        filter_keys.groupBy(slot.alias("_slot")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (slot == col("_slot")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def narrow_to(rows: DataFrame, filter_keys: DataFrame, *key: str) -> DataFrame:
    """Return the rows that pass the ``split_by`` Bloom filter, including false positives."""
    return split_by(rows, filter_keys, *key)[0]


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join with a Bloom filter so that most unmatched rows skip the shuffle.

    Intended for joins in which few rows match. Reads both sides twice.
    """
    candidates, unmatched = split_by(rows, lookup, *on)
    return candidates.join(lookup, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def repartition_and_sort(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Co-locate and sort each key's rows in one partition so a task can stream through them.

    The shuffle is on a hash of the key. Spark would skip a shuffle on the key itself after a join
    on that key, and could then still split the join's partitions, spreading a group across tasks.
    """
    return rows.repartition(xxhash64(*key)).sortWithinPartitions(*key, *order_by)


def sample_cut_points(
    rows: DataFrame, key: str, order_by: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` boundaries (``cut``) for slicing the keys' ordered rows.

    Sampling is uniform over all rows, so each key gets cut points in proportion to its size.
    """
    candidates = rows.select(key, struct(*order_by).alias("cut"))
    return candidates.orderBy(xxhash64(key, "cut"), key, "cut").limit(sample_size)


def assign_slices(
    rows: DataFrame, boundaries: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``slice``, the number of the key's cut points at or before the row.

    ``slice`` is null for keys without cut points. ``boundaries`` is broadcast, so it must be no
    larger than the output of ``sample_cut_points``.
    """
    boundaries_by_key = boundaries.groupBy(key).agg(collect_list("cut").alias("_cuts"))
    preceding_boundaries = F.filter(
        "_cuts", lambda boundary: boundary <= struct(*order_by)
    )
    joined = rows.join(broadcast(boundaries_by_key), key, "left")
    return joined.withColumn("slice", array_size(preceding_boundaries)).drop("_cuts")


def slice_long(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Apply ``assign_slices`` to the keys that have more than ``rows_per_slice`` rows.

    If there are none, ``slice`` is a null literal and Spark optimizes away all slicing steps.
    """
    hot_key_counts = rows.groupBy(key).count().filter(col("count") > rows_per_slice)
    hot_keys, metrics = materialize_with_metrics(
        hot_key_counts, "long-keys", rows=F.sum("count")
    )
    if not metrics["rows"]:
        return rows.withColumn("slice", lit(None).cast("int"))
    string_columns = [
        name for name, dtype in rows.select(*order_by).dtypes if dtype == "string"
    ]
    hot_rows = rows.join(hot_keys, key, "left_semi")
    hot_rows = hot_rows.withColumns(
        {name: substring(name, 1, _CUT_TEXT_LENGTH) for name in string_columns}
    )
    boundaries = sample_cut_points(
        hot_rows, key, order_by, min(metrics["rows"] // rows_per_slice, CUT_POINTS)
    )
    return assign_slices(rows, materialize(boundaries, "cuts"), key, order_by)


class RunningTotal(NamedTuple):
    """A running aggregate of ``value``, by default a sum. Its identity element must be 0."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = operator.add


def with_running_totals(
    sliced: DataFrame, key: str, order_by: Sequence[str], **totals: RunningTotal
) -> DataFrame:
    """Add running totals per key, including the current row, and an ``is_last`` flag.

    ``sliced`` comes from ``slice_long``. Each slice is sorted independently, and only its totals
    are carried forward to later slices.
    """
    key_window = Window.partitionBy(key).orderBy("slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_totals = (
        total.aggregate(name).over(preceding_window).alias(name)
        for name, total in totals.items()
    )
    slice_summaries = (
        sliced.filter(isnotnull("slice"))
        .groupBy(key, "slice")
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
        .withColumns(
            {
                "_carried": struct(*carried_totals),
                "_next": lead("slice").over(key_window),
            }
        )
        .drop(*totals)
    )

    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    new_columns = {
        "is_last": coalesce(lead(lit(1)).over(slice_window), "_next").isNull()
    }
    for name, (value, aggregate, combine) in totals.items():
        carried_total = coalesce(col("_carried")[name], lit(0))
        new_columns[name] = combine(
            aggregate(value).over(running_window), carried_total
        )
    joined = sliced.join(broadcast(slice_summaries), [key, "slice"], "left")
    return joined.withColumns(new_columns).drop("_carried", "_next")


def with_neighbours(
    rows: DataFrame, key: str, order_by: Sequence[str], cut_points: int = CUT_POINTS
) -> DataFrame:
    """Add each row's ``position`` within its key and the ``previous`` and ``next`` row.

    This is ``row_number``, ``lag`` and ``lead`` without sorting a whole key in one task. Hot keys
    are split into independently sorted slices, and per-slice summaries supply the row offsets and
    the neighbours across slice boundaries. ``order_by`` must be unique within a key.
    """
    row_struct = struct(
        *order_by, *(name for name in rows.columns if name not in (key, *order_by))
    )
    sliced = assign_slices(
        rows, sample_cut_points(rows, key, order_by, cut_points), key, order_by
    )

    key_window = Window.partitionBy(key).orderBy("slice")
    slice_summaries = (
        sliced.filter(col("slice").isNotNull())
        .groupBy(key, "slice")
        .agg(
            count("*").alias("rows"),
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
        )
        .select(
            key,
            "slice",
            (F.sum("rows").over(key_window) - col("rows")).alias("_earlier"),
            lag("tail").over(key_window).alias("_before"),
            lead("head").over(key_window).alias("_after"),
        )
    )

    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    return sliced.join(broadcast(slice_summaries), [key, "slice"], "left").select(
        *rows.columns,
        (row_number().over(slice_window) + coalesce("_earlier", lit(0))).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(slice_window), "_before").alias("previous"),
        coalesce(lead(row_struct).over(slice_window), "_after").alias("next"),
    )
