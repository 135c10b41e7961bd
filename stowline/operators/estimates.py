"""Migration planning estimates, built on sketches and aggregates that merge across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from stowline.functions.outcomes import is_http_success
from stowline.functions.times import nanos_to_timestamp, utc_day
from stowline.operators.buckets import listed_versions
from stowline.operators.events import filter_valid_events

# A quantile's rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A connection may stay open for an hour, so each chunk must transfer within that time.
TRANSFER_LIMIT_MS = 3_600_000

_LARGEST_EXACT_DOUBLE = 2**53


def estimate_size_quantiles(
    objects: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the file size per bucket and percentile (``pct``). Each size occurs in its bucket."""
    sizes = listed_versions(objects).select("bucket", "file_size").dropna()
    rounded_size = col("file_size").cast("double")
    quantiles = percentile_approx(
        rounded_size, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    # The sketch stores doubles, so look up the exact value for the rare sizes that lose precision.
    exact_sizes = (
        sizes.filter(col("file_size") > _LARGEST_EXACT_DOUBLE)
        .groupBy("bucket", rounded_size.alias("rounded"))
        .agg(F.min("file_size").alias("exact"))
    )
    return (
        sizes.groupBy("bucket")
        .agg(count("*").alias("objects"), quantiles.alias("quantiles"))
        .select("bucket", "objects", by_percentile.alias("pct", "rounded"))
        .join(exact_sizes, ["bucket", "rounded"], "left")
        .withColumn("size_bytes", coalesce("exact", col("rounded").cast("bigint")))
        .select("bucket", "pct", "objects", "size_bytes")
    )


def estimate_daily_changes(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return the log row count and approximate distinct object and folder counts per UTC day.

    The log is scanned once: the trailing-window count is computed by merging the daily sketches.
    """
    daily = (
        filter_valid_events(events)
        .groupBy(utc_day(nanos_to_timestamp("time_ns")).alias("day"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("oid", SKETCH_BITS).alias("sketch"),
            hll_sketch_estimate(hll_sketch_agg("parentoid", SKETCH_BITS)).alias(
                "folders"
            ),
        )
    )
    day_metrics = struct(
        "log_rows", hll_sketch_estimate("sketch").alias("objects"), "folders"
    )
    trailing_col = f"objects_{trailing_days}d"
    return (
        daily.withColumn("ahead", explode(lit(list(range(trailing_days)))))
        .groupBy(date_add("day", "ahead").alias("day"))
        .agg(
            F.max(when(col("ahead") == 0, day_metrics)).alias("own"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(trailing_col),
        )
        .filter(col("own").isNotNull())
        .select("day", "own.*", trailing_col)
    )


def find_busiest_folders(events: DataFrame, min_fraction: float) -> DataFrame:
    """Return the folders that account for at least ``min_fraction`` of all log rows.

    Map-side aggregation reduces the log to one count per folder and task, which costs no more than
    a sketch and its second pass would. The counts are therefore exact.
    """
    return (
        events.groupBy("parentoid")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", events.select(count("*")).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * min_fraction)
    )


def fit_transfer_time(
    attempts: DataFrame, limit_ms: int = TRANSFER_LIMIT_MS
) -> DataFrame:
    """Linearly regress duration on bytes per target and estimate the bytes sent in ``limit_ms``."""
    samples = (
        attempts.filter(is_http_success(col("status_code")))
        .select("attempt_id", "target", "bytes_sent", "duration_ms")
        .dropna()
        .distinct()
    )
    x, y = "bytes_sent", "duration_ms"
    sizes_vary = F.min(x) < F.max(x)
    durations_vary = F.min(y) < F.max(y)
    slope = when(sizes_vary, when(durations_vary, regr_slope(y, x)).otherwise(0.0))
    ms_per_byte = col("ms_per_byte")
    return (
        samples.groupBy("target")
        .agg(
            count("*").alias("samples"),
            (avg(y) - slope * avg(x)).alias("base_ms"),
            slope.alias("ms_per_byte"),
            when(sizes_vary & durations_vary, regr_r2(y, x)).alias("r_squared"),
        )
        .withColumn(
            "bytes_per_hour",
            when(ms_per_byte > 0, (limit_ms - col("base_ms")) / ms_per_byte),
        )
    )
