"""Minimum-cost edits that make conversation roles alternate, using Four Russians lookup tables.

Each turn is encoded as a *symbol*. At any position, a cost vector holds the minimum cost of
completing the conversation from each grammar state. With its minimum subtracted, that vector takes
only a few dozen values, so its transition can be precomputed for every possible block of symbols.
A backward pass over the conversation does one lookup per block. Each block is then expanded
backward from its own vector, and edits are chosen in a forward pass, which breaks ties in favour
of the lexicographically smallest audit string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# symbol = 2 * index of the role's initial (one past the end for other roles), plus 1 if truncated.
ROLE_INITIALS = "sua"
UNUSABLE = 2 * (len(ROLE_INITIALS) + 1)
_PADDING = UNUSABLE + 1
_NUM_SYMBOLS = _PADDING + 1
_BLOCK_SIZE = 4

# DFA for (s?(ua)+)?: each state's transitions by role initial, and the role that an edit assigns.
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_ACCEPTING_STATES = (START, _AFTER_ASSISTANT)

# Id of the cost vector at the end of a conversation.
END = 0

CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """The cost of each edit, as small positive integers, and the penalty for keeping truncated text."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Repair(NamedTuple):
    """A repair result. ``audit`` has one letter per edit. ``turns`` has one ``(source, role)`` per
    output turn: its original index (None if inserted) and its new role (None if unchanged).
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


def _next_state(state: int) -> int:
    return _TRANSITIONS[state][_NEXT_ROLE[state][0]]


def _candidate_edits(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edits, cost, next state)`` candidates for a turn, including preceding inserts."""
    if symbol == _PADDING:
        yield "", 0, state
        return
    initial = ROLE_INITIALS[symbol // 2 : symbol // 2 + 1]
    is_truncated = symbol % 2
    # More than two inserts would only revisit a state.
    for num_inserts in range(3):
        prefix = INSERT * num_inserts
        base_cost = costs.insert * num_inserts
        yield prefix + DELETE, base_cost + costs.delete, state
        if symbol != UNUSABLE:
            base_cost += costs.truncated * is_truncated
            yield prefix + REROLE, base_cost + costs.rerole, _next_state(state)
            if initial in _TRANSITIONS[state]:
                yield prefix + KEEP, base_cost, _TRANSITIONS[state][initial]
        state = _next_state(state)


def _closing(state: int) -> str:
    """Return the inserts needed to reach an accepting state."""
    return "" if state in _ACCEPTING_STATES else INSERT + _closing(_next_state(state))


class BlockTables:
    """Three lookup tables, indexed by block and by the cost vector of the suffix that follows it.

    They store the cost vector before the block, the cost subtracted to normalize that vector, and
    the exit state that the minimum-cost edits reach from each entry state.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._vectors = [
            tuple(costs.insert * len(_closing(state)) for state in _STATES)
        ]
        # [suffix vector id][symbol] -> (preceding vector id, cost, best edits per state).
        self._steps: list[list[tuple[int, int, list[tuple[str, int]]]]] = []
        for vector in self._vectors:
            self._steps.append(
                [self._step(vector, symbol, costs) for symbol in range(_NUM_SYMBOLS)]
            )

        prev_ids = np.array(
            [[step[0] for step in row] for row in self._steps], np.int32
        ).T
        cost = np.array([[step[1] for step in row] for row in self._steps], np.int32).T
        exits = [
            [[state for _, state in step[2]] for step in row] for row in self._steps
        ]
        exits = np.array(exits, np.uint8).swapaxes(0, 1)
        self._before = prev_ids
        self._cost = cost
        self._exits = exits
        for _ in range(_BLOCK_SIZE - 1):
            # Extend the tables by prepending every symbol to every existing block.
            suffix_ids = self._before
            num_vectors = len(self._vectors)
            composed_exits = np.take_along_axis(
                self._exits[None], exits[:, suffix_ids], axis=-1
            )
            self._exits = composed_exits.reshape(-1, num_vectors, len(_STATES))
            self._cost = (cost[:, suffix_ids] + self._cost).reshape(-1, num_vectors)
            self._before = prev_ids[:, suffix_ids].reshape(-1, num_vectors)

    def _step(
        self, suffix: CostVector, symbol: int, costs: EditCosts
    ) -> tuple[int, int, list]:
        best = [
            min(
                (cost + suffix[dst], edits, dst)
                for edits, cost, dst in _candidate_edits(symbol, src, costs)
            )
            for src in _STATES
        ]
        min_cost = min(best)[0]
        vector = tuple(total - min_cost for total, _, _ in best)
        if vector not in self._vectors:
            self._vectors.append(vector)
        return self._vectors.index(vector), min_cost, [choice[1:] for choice in best]

    def summarise(self, symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol sequence's preceding vector id and exit states for each suffix vector."""
        vector_ids = np.arange(len(self._vectors))
        exits = np.tile(np.array(_STATES, np.uint8), (len(vector_ids), 1))
        for block in reversed(_blocks(symbols)):
            code = _encode_block(block)
            exits = np.take_along_axis(exits, self._exits[code, vector_ids], axis=1)
            vector_ids = self._before[code, vector_ids]
        return vector_ids, exits

    def repair(
        self, symbols: Sequence[int], state: int = START, suffix_id: int | None = None
    ) -> Repair:
        """Repair a conversation, or a part followed by vector ``suffix_id``, at minimum cost."""
        blocks = _blocks(symbols)
        vector_ids = [END if suffix_id is None else suffix_id]
        cost = 0
        for code in map(_encode_block, reversed(blocks)):
            cost += self._cost.item(code, vector_ids[-1])
            vector_ids.append(self._before.item(code, vector_ids[-1]))
        cost += self._vectors[vector_ids[-1]][state]

        edit_script, current_state = [], state
        for block, vector_id in zip(blocks, reversed(vector_ids[:-1]), strict=True):
            for choices in reversed(list(self._expanded(block, vector_id))):
                edits, current_state = choices[current_state]
                edit_script.append(edits)
        if suffix_id is None:
            edit_script.append(_closing(current_state))
        else:
            cost -= self._vectors[suffix_id][current_state]
        audit = "".join(edit_script)
        return Repair(cost, audit, list(_apply_edits(symbols, audit, state)))

    def _expanded(
        self, block: Sequence[int], vector_id: int
    ) -> Iterator[list[tuple[str, int]]]:
        """Yield the best edits per state for each turn of a block, in reverse order."""
        for symbol in reversed(block):
            vector_id, _, choices = self._steps[vector_id][symbol]
            yield choices


def _blocks(symbols: Sequence[int]) -> list[Sequence[int]]:
    return [
        symbols[start : start + _BLOCK_SIZE]
        for start in range(0, len(symbols), _BLOCK_SIZE)
    ]


def _encode_block(block: Sequence[int]) -> int:
    code = 0
    for symbol in (*block, *[_PADDING] * (_BLOCK_SIZE - len(block))):
        code = code * _NUM_SYMBOLS + symbol
    return code


def _apply_edits(
    symbols: Sequence[int], audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    source_indices = iter(range(len(symbols)))
    for edit in audit:
        source_idx = None if edit == INSERT else next(source_indices)
        if edit == KEEP:
            yield source_idx, None
            state = _TRANSITIONS[state][ROLE_INITIALS[symbols[source_idx] // 2]]
        elif edit != DELETE:
            yield source_idx, _NEXT_ROLE[state]
            state = _next_state(state)
