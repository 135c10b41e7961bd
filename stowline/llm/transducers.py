"""Weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# The output symbol, the next state, and the multiplier applied to the path weight.
Arc = tuple[int, Hashable, float]
Lattice = Sequence[Sequence[tuple[int, float]]]


class PathWeights(NamedTuple):
    """The sum and maximum of the lattice weights over a group of paths."""

    total: float
    best: float


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by its start state, transition function and final-weight function."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def compose_arcs(state: tuple, symbol: int) -> Iterable[Arc]:
            for intermediate, self_state, self_weight in self.arcs(state[0], symbol):
                for output, other_state, other_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield output, (self_state, other_state), self_weight * other_weight

        def get_final_weight(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), compose_arcs, get_final_weight)

    def compile(self, n_symbols: int) -> Acceptor:
        """Build the transition table for all states reachable on inputs in ``range(n_symbols)``."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append([[] for _ in range(n_symbols)])
            for symbol in range(n_symbols):
                for _, target, weight in self.arcs(state, symbol):
                    if state_ids.setdefault(target, len(states)) == len(states):
                        states.append(target)
                    table[-1][symbol].append((state_ids[target], weight))
        return Acceptor(table, [self.final(state) for state in states])


@dataclass(frozen=True)
class Acceptor:
    """A transducer without outputs, stored as a transition table indexed by state and symbol."""

    table: list[list[list[tuple[int, float]]]]
    finals: list[float]

    def paths(self, lattice: Lattice) -> dict[float, PathWeights]:
        """Aggregate the accepted paths through a lattice of weighted symbol choices per position.

        Paths are grouped by their transducer weight, which has few distinct values.
        """
        frontier = {(0, 1.0): PathWeights(1.0, 1.0)}
        for choices in lattice:
            next_frontier: dict[tuple[int, float], PathWeights] = {}
            for (state, factor), (total, best) in frontier.items():
                for symbol, symbol_weight in choices:
                    for target, arc_weight in self.table[state][symbol]:
                        _accumulate_weights(
                            next_frontier,
                            (target, factor * arc_weight),
                            total * symbol_weight,
                            best * symbol_weight,
                        )
            frontier = next_frontier
        accepted: dict[float, PathWeights] = {}
        for (state, factor), path_weights in frontier.items():
            if self.finals[state]:
                _accumulate_weights(
                    accepted, factor * self.finals[state], *path_weights
                )
        return accepted


def _accumulate_weights(groups: dict, key: Hashable, total: float, best: float) -> None:
    previous_total, previous_best = groups.get(key, (0.0, 0.0))
    groups[key] = PathWeights(previous_total + total, max(previous_best, best))
