"""Tests for conversation repair against reference implementations. All data is synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest

from stowline.llm import turn_repair
from stowline.llm.queries import repair_report
from stowline.llm.repair_tables import UNUSABLE, BlockTables, EditCosts
from stowline.llm.turn_repair import repair_conversations
from stowline.operators.skew import slice_long
from tests.llm.dialogues import (
    find_min_cost_repair,
    make_conversations,
    digest,
    group_ordered_turns,
    reference_repair_report,
    random_rows,
)
from tests.support import make_df, collect_tuples

TEXTS = [
    *(f"Line {n}{end}" for n in range(40) for end in (".", "?\n", "!", "")),
    " \t",
    "",
    None,
]


def enumerate_repairs(symbols, costs, consecutive_inserts=0, role_prefix=""):
    """Yield the cost and audit string of each edit sequence that produces a valid conversation."""
    if not re.fullmatch("s?(ua)*u?", role_prefix):
        return
    choices = [("I", costs.insert, role) for role in "ua" if consecutive_inserts < 3]
    if symbols:
        truncation_cost = costs.truncated * (symbols[0] % 2)
        choices.append(("D", costs.delete, ""))
        if symbols[0] != UNUSABLE:
            choices.append(("K", truncation_cost, "suax"[symbols[0] // 2]))
            choices += [("R", costs.rerole + truncation_cost, role) for role in "ua"]
    elif re.fullmatch("(s?(ua)+)?", role_prefix):
        yield 0, ""
    for edit, cost, role in choices:
        remaining, next_inserts = (
            (symbols, consecutive_inserts + 1) if edit == "I" else (symbols[1:], 0)
        )
        for remaining_cost, audit in enumerate_repairs(
            remaining, costs, next_inserts, role_prefix + role
        ):
            yield cost + remaining_cost, edit + audit


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=1)]
)
def test_block_tables_find_min_cost_repair(costs):
    tables = BlockTables(costs)
    for length in range(4):
        for symbols in product((0, 2, 3, 4, 7, UNUSABLE), repeat=length):
            assert tables.repair(symbols)[:2] == min(enumerate_repairs(symbols, costs))


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "It was cut"),
        (1, 5, "assistant", None),
        (1, 6, "user", "Bye! "),
    ]
    conv_ids_df = make_df(spark, "conv_id bigint", [(1,), (2,), (2,)])
    repairs = repair_conversations(make_conversations(spark, rows), conv_ids_df)
    expected_lines = ["system:Be brief.", "user:Hello?", "assistant:Bye! "]
    assert collect_tuples(repair_report(repairs)) == [
        (1, 2, 1, 1, 1, 2, 15, "KKDDDR", digest("\n".join(expected_lines))),
        (2, 0, 0, 0, 0, 0, 0, "", digest("")),
    ]


@pytest.mark.parametrize("part_bytes", [10**6, 400], ids=["whole", "in parts"])
def test_repairs_match_reference_search(spark, part_bytes):
    rows = random_rows(2, 300, 12, TEXTS)
    rows += [(-99, *row[1:]) for row in random_rows(3, 40, 30, TEXTS)]
    rows += [(-98, turn, "user", " ") for turn in range(20)] + [
        (-97, 0, "user", "long " * 10**5)
    ]
    turns_df = make_conversations(spark, [*rows, (None, 0, "user", "a")])
    repairs = repair_conversations(turns_df, part_bytes=part_bytes)
    turns_by_conv = group_ordered_turns(rows)
    assert collect_tuples(repair_report(repairs)) == reference_repair_report(
        turns_by_conv
    )
    assert (repairs.parts.filter("conv_id = -99").count() > 50) == (part_bytes == 400)
    assert sorted(collect_tuples(repairs.turns())) == sorted(
        (conv_id, turn_index, *line.split(":", 1))
        for conv_id, turns in turns_by_conv.items()
        for turn_index, line in enumerate(find_min_cost_repair(turns)[2])
    )


def test_duplicate_turns_are_collapsed_before_sorting_and_spread_across_parts(
    spark, monkeypatch
):
    def slice_long_spy(df, *args):
        sorted_row_counts.append(df.count())
        return slice_long(df, *args)

    sorted_row_counts = []
    monkeypatch.setattr(turn_repair, "slice_long", slice_long_spy)
    rows = [
        (1, 0, "user", "Hello?"),
        *[(1, 1, "assistant", "Yes.")] * 300,
        (1, 5, "user", "So"),
    ]
    rows += [(1, 6, "assistant", "Yes.")] * 2 + [(1, 7, "assistant", "long " * 200)] * 3
    rows += [(2, None, None, None)] * 50
    repairs = repair_conversations(make_conversations(spark, rows), part_bytes=385)
    assert collect_tuples(repair_report(repairs)) == reference_repair_report(
        group_ordered_turns(rows)
    )
    assert sorted_row_counts == [6]
    assert max(collect_tuples(repairs.parts, "duplicate")) == (5,)


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "a."), (1, 2**63 - 1, "assistant", "b.")]
    report_df = repair_report(repair_conversations(make_conversations(spark, rows)))
    assert collect_tuples(report_df, "gaps", "audit") == [(None, "KK")]
    assert (
        repair_report(repair_conversations(make_conversations(spark, []))).count() == 0
    )
