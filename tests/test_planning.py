"""Tests for approximate aggregates against exact results, and the MIME model on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from stowline.operators.estimates import estimate_size_quantiles
from stowline.operators.events import get_live_files
from stowline.plans import mime_model
from stowline.queries import planning
from stowline.queries.sql import with_definitions
from stowline.sinks.outputs import JobOutput
from stowline.sources.tables import BUCKET_OBJECTS
from tests.support import make_df, run_sql, collect_tuples


def run_exact_query(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(with_definitions(query), data_dir).to_pylist()
    ]


def assert_quantiles_within_tolerance(quantiles, sizes_by_bucket):
    assert len(quantiles) == len(planning.SIZE_PERCENTS) * len(sizes_by_bucket)
    for bucket, pct, object_count, size in quantiles:
        sizes = sorted(sizes_by_bucket[bucket])
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        tolerance = 0.002 * len(sizes) + 1
        assert object_count == len(sizes)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= pct * len(sizes) / 100 <= max_rank + tolerance


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_size_quantiles_are_within_rank_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    sizes_query = "SELECT bucket, list(listed_size) FROM versions WHERE listed_size >= 0 GROUP BY bucket"
    quantiles = planning.approx_size_quantiles(spark, data_dir).collect()
    assert_quantiles_within_tolerance(
        quantiles, dict(run_exact_query(sizes_query, data_dir))
    )


def test_size_quantiles_are_accurate_beyond_sketch_capacity_and_double_precision(spark):
    sizes_by_bucket = {
        "many": [n * n % 100_003 for n in range(60_000)],
        "huge": [10**18 - 1, 10**17 + 1],
    }
    objects = [
        {"bucket": bucket, "length": str(size)}
        for bucket, sizes in sizes_by_bucket.items()
        for size in sizes
    ]
    rows = (row | {"object_id": object_id} for object_id, row in enumerate(objects))
    quantiles_df = estimate_size_quantiles(
        make_df(spark, BUCKET_OBJECTS, rows), planning.SIZE_PERCENTS
    )
    assert_quantiles_within_tolerance(quantiles_df.collect(), sizes_by_bucket)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_daily_counts_are_within_five_percent(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    oids_by_day = defaultdict(list)
    parents_by_day = defaultdict(set)
    for oid, parent_oid, time_ns in run_exact_query(
        "SELECT oid, parentoid, time_ns FROM typed_events", data_dir
    ):
        if oid is not None and time_ns is not None:
            day = date(1970, 1, 1) + timedelta(time_ns // (86_400 * 10**9))
            oids_by_day[day].append(oid)
            parents_by_day[day].add(parent_oid)

    estimates = planning.approx_daily_changed_objects(spark, data_dir).collect()
    assert sorted(row.day for row in estimates) == sorted(oids_by_day)
    for day, event_count, *approx_counts in estimates:
        trailing_week_oids = {
            oid
            for days_ago in range(7)
            for oid in oids_by_day[day - timedelta(days_ago)]
        }
        exact_counts = [
            len(set(oids_by_day[day])),
            len(parents_by_day[day]),
            len(trailing_week_oids),
        ]
        assert event_count == len(oids_by_day[day])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_mime_model_is_accurate_on_held_out_files(spark, sample_dir):
    predictions = planning.learn_mime_types(spark, sample_dir).collect()
    roles_query = """
        SELECT oid, if(mimetype IS NULL, 'unlabelled', 'held_out')
        FROM live_files JOIN store_blobs USING (oid)
        WHERE content IS NOT NULL AND (mimetype IS NULL OR oid[-1] IN ('0', '1', '2'))"""
    assert sorted(row[:2] for row in predictions) == sorted(
        run_exact_query(roles_query, sample_dir)
    )
    is_correct = [
        row.predicted == row.declared for row in predictions if row.role == "held_out"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_saved_model(spark, awkward, output):
    files_df = get_live_files(awkward.store_events)
    blobs_df = awkward.store_blobs
    is_held_out = col("oid") < "f2"
    predictions_df = mime_model.predict_mime_types(
        files_df, blobs_df, is_held_out, output
    )
    wrong_labels = when(is_held_out, "wrong").otherwise(col("mimetype"))
    mime_model.predict_mime_types(
        files_df.withColumn("mimetype", wrong_labels), blobs_df, is_held_out, output
    )

    job_output = JobOutput(spark, output)
    model_df = job_output.read_last(mime_model.MODEL)
    assert collect_tuples(model_df) == collect_tuples(
        job_output.read(mime_model.MODEL, [0]).drop("batch")
    )
    rescored_df = mime_model.predict(
        mime_model.extract_file_features(files_df, blobs_df), model_df
    )
    assert set(collect_tuples(predictions_df, "oid", "predicted")) < set(
        collect_tuples(rescored_df, "oid", "predicted")
    )
    assert rescored_df.count() == files_df.join(blobs_df.dropna(), "oid").count()


def test_empty_training_set_yields_no_predictions(awkward, output):
    files_df = get_live_files(awkward.store_events)
    assert (
        mime_model.predict_mime_types(
            files_df, awkward.store_blobs, lit(True), output
        ).count()
        == 0
    )
