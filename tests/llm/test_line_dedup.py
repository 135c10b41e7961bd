"""Tests for line deduplication against a pure-Python reference. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import avg, col, when, xxhash64

from stowline.llm import screens
from stowline.llm.line_dedup import drop_duplicate_lines
from stowline.llm.queries import DUPLICATE_LINES_SQL, duplicate_lines
from stowline.llm.screens import (
    MAX_BROADCAST_BYTES,
    BloomPair,
    CountMin,
    build_bitmap_filter,
)
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, collect_tuples


def reference_line_dedup(rows):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for key in map(normalize_line, (text or "").split("\n")):
            first_doc_ids.setdefault(key, doc_id if len(key) >= 10 else None)
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        kept_lines = {
            n: line
            for n, line in lines.items()
            if first_doc_ids[normalize_line(line)] in (None, doc_id)
        }
        yield doc_id, "\n".join(kept_lines.values()), len(lines), sorted(
            lines.keys() - kept_lines.keys()
        )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DUPLICATE_LINES_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(duplicate_lines(spark, sample_dir).toArrow(), expected)


def test_keys_normalize_only_ascii_and_measure_length_in_characters(spark):
    first = "All Rights Reserved\nÉcole normale\nééééééééé\nall rights reserved"
    second = (
        " \tall rights RESERVED\r\nécole normale\nééééééééé\n\xa0all rights reserved\n"
    )
    texts = [
        first,
        second,
        "ALL RIGHTS RESERVED",
        None,
        "",
        {"doc_id": None, "text": first},
    ]
    assert collect_tuples(drop_duplicate_lines(documents(spark, texts))) == [
        (0, first, 4, []),
        (1, second.partition("\n")[2], 5, [0]),
        (2, "", 1, [0]),
        (3, "", 1, []),
        (4, "", 1, []),
    ]


@pytest.mark.parametrize(
    "max_broadcast", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_line_dedup_matches_reference(spark, max_broadcast):
    rng = random.Random(5)
    shared_lines = (
        ["Accept all cookies"] * 30
        + [random_text(rng, 3) for _ in range(60)]
        + ["", "short"]
    )

    def make_text(line_count):
        lines = (
            rng.choice([random_text(rng, 4), rng.choice(shared_lines)])
            for _ in range(line_count)
        )
        return "\n".join(
            rng.choice([line, line.upper(), f" {line}\r"]) for line in lines
        )

    # IDs are sampled with replacement, so different texts can share a doc_id.
    rows = [
        (rng.randrange(-50, 2000), make_text(rng.randint(1, 9))) for _ in range(600)
    ]
    rows += [*rows[:20], (3000, make_text(30_000)), (3001, None)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduplicated = drop_duplicate_lines(
        docs.repartition(5), max_broadcast=max_broadcast
    )
    assert collect_tuples(deduplicated) == sorted(reference_line_dedup(rows), key=repr)


@pytest.mark.parametrize("texts", [[], ["tiny", None]])
def test_drops_nothing_without_eligible_lines(spark, texts):
    deduplicated = drop_duplicate_lines(documents(spark, texts))
    assert deduplicated.columns == ["doc_id", "text", "n_lines", "dropped"]
    assert collect_tuples(deduplicated, "dropped") == [([],)] * len(texts)


@pytest.mark.parametrize("kind", [BloomPair, CountMin])
def test_bitmap_filter_flags_all_duplicates_with_few_false_positives(
    spark, kind, monkeypatch
):
    monkeypatch.setattr(screens, "_SHARD_BLOCKS", 50)
    monkeypatch.setattr(screens, "_HASHES_PER_PART", 10_000)
    number = when(col("id") < 100_000, col("id")).otherwise(col("id") % 1000 * 100)
    df = spark.range(101_500, numPartitions=4).select(number.alias("number"))
    df = df.withColumn("hash", xxhash64("number"))
    flagged = build_bitmap_filter(df.select("hash"), 101_500, kind).mark(
        df, "hash", "suspect"
    )
    positive_rate = avg(col("suspect").cast("int"))
    rates = dict(flagged.groupBy(col("number") % 100 == 0).agg(positive_rate).collect())
    assert rates[True] == 1 and 0 < rates[False] < 0.02
