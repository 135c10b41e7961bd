"""Tests for uploads and feeds limited by a byte budget."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from stowline.plans.upload import UploadSettings
from stowline.queries.streams import migrate_within_disk_budget
from stowline.workspace import materialize
from tests.builders import at, source_files


def make_landed_files(spark, **contents):
    files = (
        {"filename": name, "content": content, "listed_at": at(minute)}
        for minute, (name, content) in enumerate(contents.items())
    )
    files_df = source_files(spark, *files)
    return materialize(files_df.union(files_df), "landed")


def test_batches_are_ordered_within_budget_and_not_mergeable(spark, awkward_dir):
    listing_df = spark.read.parquet(f"{awkward_dir}/source_files.parquet")[
        "file_id", "listed_at"
    ]
    migrated_df = migrate_within_disk_budget(spark, awkward_dir).join(
        listing_df.distinct(), "file_id"
    )
    rows = migrated_df.orderBy("listed_at", "file_id", "piece").collect()
    batch_sizes = Counter()
    for row in rows:
        batch_sizes[row.batch] += row.size
    budget = max(-(-batch_sizes.total() // 8), 1024)
    assert [row.batch for row in rows] == sorted(row.batch for row in rows)
    assert (
        list(batch_sizes) == list(range(1, len(batch_sizes) + 1))
        and max(batch_sizes.values()) <= budget
    )
    assert all(
        size + next_size > budget for size, next_size in pairwise(batch_sizes.values())
    )
