"""Synthetic conversations and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bytes depth digest fault low owner part position repeated rows slice".split()
)
WHITESPACE = " \t\n\v\f\r"

Turn = tuple[int | None, str, str]


def make_conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    extra_cols = {name: lit("extra") for name in CLASHING_COLUMNS}
    return make_df(spark, CONVERSATIONS, rows).withColumns(extra_cols)


def random_rows(
    seed: int, count: int, max_turns: int, texts: Sequence[str | None]
) -> list[tuple]:
    """Generate conversations with invalid roles, gaps, tied and null turns, and duplicate rows."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-20, 20 * count), count):
        for turn in range(rng.randint(1, max_turns)):
            role = ("user", "assistant")[turn % 2]
            if rng.random() < 0.2:
                role = rng.choice(
                    ["system", "user", "assistant", "agent", "tool", "", None]
                )
            turn_number = rng.choice([turn] * 12 + [turn + 1, turn + 3, None])
            rows += [(conv_id, turn_number, role, rng.choice(texts))] * rng.choice(
                [1] * 15 + [2]
            )
    rng.shuffle(rows)
    return rows


def group_ordered_turns(
    rows: Iterable[tuple], conv_ids: Iterable[int] = ()
) -> dict[int, list[Turn]]:
    conversations: dict[int, list[Turn]] = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie_report(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Compute the expected ``trie_report`` rows with a depth-first traversal of the trie."""
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth][1:]] if depth < len(turns) else terminal_ids).append(
                conv_id
            )
        subtrees = [
            visit(ids, depth + 1, conv_ids[0], msg)
            for (_, msg), ids in children.items()
        ]
        num_leaves = sum(count for count, _ in subtrees) or 1
        saved_bytes = (len(conv_ids) - 1) * len(text.encode()) + sum(
            size for _, size in subtrees
        )
        stats = len(conv_ids), len(children), num_leaves, saved_bytes
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                *stats,
                digest(",".join(map(str, terminal_ids))),
            )
        )
        return num_leaves, saved_bytes

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return sorted(nodes, key=repr)


def find_turn_errors(turns: Sequence[Turn]) -> list[str | None]:
    errors, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(WHITESPACE)
        if not stripped:
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_repair(turns: Sequence[Turn]) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, edit sequence and output lines of the minimum-cost repair.

    Uses forward dynamic programming, keeping the cheapest path that ends in each role.
    """

    def extend_paths(
        paths: Iterable[tuple], edit: str, cost: int, roles: Sequence[str], text: str
    ):
        for path_cost, edits, lines in paths:
            for role in roles:
                transition = (lines[-1][0] if lines else "^") + role[:1]
                if transition in ("^s", "^u", "su", "ua", "au"):
                    yield path_cost + cost, edits + edit, (*lines, f"{role}:{text}")

    def expand_insertions(paths: list[tuple]) -> list[tuple]:
        for _ in range(3):
            paths = list(
                {*paths, *extend_paths(paths, "I", 3, ("user", "assistant"), "")}
            )
        by_last_role = defaultdict(list)
        for path in paths:
            by_last_role[path[2][-1][0] if path[2] else ""].append(path)
        return [min(candidates) for candidates in by_last_role.values()]

    paths = expand_insertions([(0, "", ())])
    for (_, role, text), error in zip(turns, find_turn_errors(turns), strict=True):
        next_paths = [
            (path_cost + 4, edits + "D", lines) for path_cost, edits, lines in paths
        ]
        if error not in ("blank", "duplicate"):
            penalty = 3 if error else 0
            next_paths += extend_paths(paths, "K", penalty, [role], text)
            next_paths += extend_paths(
                paths, "R", 3 + penalty, ("user", "assistant"), text
            )
        paths = expand_insertions(next_paths)
    role_initials = {path: "".join(line[0] for line in path[2]) for path in paths}
    return min(
        path for path in paths if re.fullmatch("(s?(ua)+)?", role_initials[path])
    )


def reference_repair_report(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Compute the expected ``repair_report`` rows."""
    rows = []
    for conv_id, turns in conversations.items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(find_turn_errors(turns).count, ("blank", "duplicate", "truncated"))
        transitions = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
        num_invalid = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, edits, lines = find_min_cost_repair(turns)
        rows.append(
            (conv_id, gaps, *counts, num_invalid, cost, edits, digest("\n".join(lines)))
        )
    return sorted(rows, key=repr)
