"""Estimates and fitted models for planning a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.operators import estimates
from stowline.operators.events import get_live_files
from stowline.plans.mime_model import predict_mime_types
from stowline.queries.deployment import new_output_dir
from stowline.sources.tables import Tables

SIZE_PERCENTS = (50, 90, 95, 99)
BUSY_FOLDER_MIN_SHARE = 0.0015
HOLDOUT_SUFFIXES = ("0", "1", "2")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate object size quantiles per bucket, for choosing a piece size and disk budget."""
    return estimates.estimate_size_quantiles(
        Tables(spark, data_dir).bucket_objects, SIZE_PERCENTS
    )


def approx_daily_changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate changed object counts per day and per trailing week, for sizing listing runs."""
    return estimates.estimate_daily_changes(Tables(spark, data_dir).store_events)


def approx_busiest_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot folders whose share of all writes is large enough to slow down listings."""
    return estimates.find_busiest_folders(
        Tables(spark, data_dir).store_events, BUSY_FOLDER_MIN_SHARE
    )


def learn_mime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict MIME types for files that lack one, and for a holdout set to evaluate the model."""
    tables = Tables(spark, data_dir)
    is_holdout = col("oid").substr(-1, 1).isin(*HOLDOUT_SUFFIXES)
    files = get_live_files(tables.store_events)
    predictions = predict_mime_types(
        files, tables.store_blobs, is_holdout, new_output_dir(spark)
    )
    return predictions.select("oid", "role", "declared", "predicted")


def learn_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of transfer time vs. bytes per target and estimate hourly capacity."""
    return estimates.fit_transfer_time(Tables(spark, data_dir).send_attempts)
