"""Joins and prefix sums that stay efficient on wide rows and parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stowline.operators.skew import narrow_to as narrow_to
from stowline.operators.skew import split_by as split_by

_MAX_SALTS = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact even beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: str, **values: Column
) -> DataFrame:
    """Add per-key aggregates to each row without shuffling all of a key's rows to one task.

    Aggregates are combined map-side and joined back with a salt hashed from ``salt_by``. They are
    replicated only for the salts that occur for their key. Keys must not be null.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )
    agg_exprs = (value.alias(name) for name, value in values.items())
    aggregates = salted.groupBy(*key).agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    aggregates = aggregates.withColumn("_salt", explode("_salt"))
    return salted.join(aggregates.hint("merge"), [*key, "_salt"]).drop("_salt")


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each key.

    Rows are ordered by ``bucket``, which must have bounded cardinality, and then by ``order_by``.
    Each bucket is sorted independently, and only the totals are combined across buckets.
    Keys must not be null.
    """
    bucket_key = [*key, "_stretch"]
    bucketed = rows.withColumn("_stretch", bucket)
    key_window = Window.partitionBy(*key).orderBy("_stretch")
    offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *bucket_key,
            (F.sum("_total").over(key_window) - col("_total")).alias("_earlier"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_earlier") + F.sum(amount).over(bucket_window) - amount
    return bucketed.join(offsets, bucket_key).select(
        *rows.columns, prefix_sum.alias(output_col)
    )


def with_shuffled_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    key: Sequence[str],
    sort_hash: Column,
    *tiebreakers: str,
) -> DataFrame:
    """Apply ``with_prefix_sum`` ordered by the 64-bit ``sort_hash`` and bucketed by its top bits.

    The bucket count scales with the number of shuffle partitions and does not affect the result.
    """
    bits = (4 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    return with_prefix_sum(
        rows,
        output_col,
        amount,
        key,
        shiftright(sort_hash, 64 - bits),
        [sort_hash, *tiebreakers],
    )
