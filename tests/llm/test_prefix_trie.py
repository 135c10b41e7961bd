"""Tests for the prefix trie against a pure-Python reference. All conversations are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if

from stowline.llm import prefix_trie
from stowline.llm.prefix_trie import NODE_KEY, build_trie
from stowline.llm.queries import trie_report
from stowline.operators.skew import slice_long
from tests.llm.dialogues import (
    make_conversations,
    digest,
    group_ordered_turns,
    reference_trie_report,
    random_rows,
)
from tests.support import make_df, collect_tuples


def test_small_trie_matches_expected_nodes(spark):
    texts_by_conv = {
        7: ["hi", "héllo"],
        10: ["hi", "héllo"],
        3: ["hi"],
        9: ["hi", "no", "ok"],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for n, text in enumerate(texts)
    ]
    conversations = make_conversations(spark, rows)
    trie = build_trie(
        conversations, make_df(spark, "conv_id bigint", [(1,), (1,), (None,)])
    )
    assert sorted(collect_tuples(trie_report(trie))) == [
        (1, 0, None, 5, 1, 2, 12, digest("1")),
        (3, 1, 1, 4, 2, 2, 12, digest("3")),
        (7, 2, 3, 2, 0, 1, 6, digest("7,10")),
        (9, 2, 3, 1, 1, 1, 0, digest("")),
        (9, 3, 9, 1, 0, 1, 0, digest("9")),
    ]
    texts = [
        text
        for *_, text in sorted(
            collect_tuples(trie.with_texts(conversations), *NODE_KEY, "text")
        )
    ]
    assert texts == [None, "hi", "héllo", "no", "ok"]


@pytest.mark.parametrize(
    "limits", [{}, {"turns_per_slice": 20, "max_broadcast": 0}], ids=str
)
def test_trie_matches_reference(spark, limits):
    turns_by_conv = group_ordered_turns(
        random_rows(1, 400, 7, ["a", "a", "a", "bé", "", None])
    )
    shared_turns = [(0, "user", "x" * 5000), (1, "assistant", "y")]
    turns_by_conv |= dict.fromkeys(range(10_000, 10_300), shared_turns)
    long_conv = [(turn, "user", f"t{turn % 7}") for turn in range(300)]
    turns_by_conv |= {
        20_000: long_conv,
        20_001: long_conv[:170],
        20_002: [*long_conv[:250], (250, "user", "other")],
    }
    rows = [
        (conv_id, position or None, role or None, text or None)
        for conv_id, turns in turns_by_conv.items()
        for position, (_, role, text) in enumerate(turns)
    ]
    trie = build_trie(
        make_conversations(spark, [*rows, (None, 0, "user", "a")]), **limits
    )
    assert collect_tuples(trie_report(trie)) == reference_trie_report(turns_by_conv)


def test_keeps_tied_and_duplicate_turns_in_deterministic_order(spark):
    turns = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b"), (0, "use", "ra")]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    nodes = build_trie(make_conversations(spark, rows)).nodes
    assert collect_tuples(nodes, "depth", "n_convs") == [
        (depth, 2) for depth in range(5)
    ]


def test_heavily_duplicated_turns_are_split_across_slices(spark, monkeypatch):
    def spy_slice_long(*args):
        sliced = slice_long(*args)
        slice_sizes.extend(
            collect_tuples(sliced.groupBy("conv_id", "slice").count(), "count")
        )
        return sliced

    slice_sizes = []
    monkeypatch.setattr(prefix_trie, "slice_long", spy_slice_long)
    rows = [(1, 0, "user", "again")] * 600 + [(2, 0, "user", "again")] * 400
    trie = build_trie(make_conversations(spark, rows), turns_per_slice=20)
    assert collect_tuples(trie_report(trie)) == reference_trie_report(
        group_ordered_turns(rows)
    )
    assert max(slice_sizes) < (200,)


def test_prefilter_flags_shared_prefixes_with_few_false_positives(spark):
    rows = [(n // 10, n % 10, "user", f"t{n if n % 10 else 0}") for n in range(20_000)]
    prefixes = build_trie(make_conversations(spark, rows)).prefixes
    candidate_counts = dict(
        prefixes.groupBy(col("depth") > 1).agg(count_if("suspect")).collect()
    )
    assert candidate_counts[False] == 4000 and candidate_counts[True] < 18_000 * 0.02


def test_empty_input_yields_no_root_node(spark):
    report = trie_report(build_trie(make_conversations(spark, [])))
    assert report.count() == 0 and report.columns[-1] == "ends_sha256"
