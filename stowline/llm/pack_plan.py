"""Plan sequence packing from a histogram of chunk lengths.

Lengths are bucketed into classes, and all patterns of a few classes that fill a sequence are
enumerated. Non-negative least squares finds the repeat count of each pattern that best reproduces
the histogram. The counts are rounded down, the patterns are filled with actual lengths, and the
remaining chunks are packed with best-fit decreasing. See Krell et al., "Efficient sequence packing
without cross-contamination".

Planning time and plan size depend on the capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pack(NamedTuple):
    """A layout shared by ``count`` sequences, with ``parts`` as (length, occurrences) pairs."""

    space: int
    parts: tuple[tuple[int, int], ...]
    count: int


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using Lawson-Hanson.

    An active-set method suits packing: it uses no more patterns than there are classes, so little
    is lost when their counts are rounded.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-10 * np.abs(matrix).max(initial=0) * np.abs(target).max()
    for _ in range(10 * matrix.shape[0]):
        # Use einsum: multithreaded BLAS is slower for products this small, especially under load.
        residual = target - np.einsum("ij,j", matrix[:, active], solution[active])
        gain = np.where(active, 0, np.einsum("i,ij", residual, matrix))
        if gain.max(initial=0) <= tolerance:
            break
        active[gain.argmax()] = True
        while active.any():
            current = solution[active]
            unconstrained = np.linalg.lstsq(matrix[:, active], target)[0]
            if (unconstrained > 0).all():
                solution[active] = unconstrained
                break
            steps = np.where(
                unconstrained > 0,
                np.inf,
                current / np.maximum(current - unconstrained, 1e-100),
            )
            current += steps.min() * (unconstrained - current)
            current[steps.argmin()] = 0
            solution[active] = np.maximum(current, 0)
            active &= solution > 0
    return solution


def generate_patterns(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield integer partitions of ``total``: at most ``depth`` descending parts up to ``max_part``."""
    if total <= max_part:
        yield (total,)
    if depth > 1:
        for first in range(min(max_part, total - 1), (total - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in generate_patterns(total - first, depth - 1, first)
            )


def fit_patterns(
    histogram: np.ndarray, length_to_class: np.ndarray, depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Fit length-class patterns to the histogram and return them with rounded repeat counts.

    A pattern is a candidate if its classes' mean lengths sum to within half a class width of the
    capacity.
    """
    capacity = len(histogram) - 1
    classes = int(length_to_class[-1])
    class_counts = np.bincount(length_to_class, histogram)
    class_width = capacity / classes
    tokens = np.bincount(length_to_class, histogram * np.arange(capacity + 1))
    means = np.divide(
        tokens, class_counts, out=np.arange(classes + 1) * class_width, where=tokens > 0
    )
    candidates = [
        pattern
        for total in range(max(classes - 1, 1), classes + 2)
        for pattern in generate_patterns(total, depth, classes)
        if abs(sum(means[c] for c in pattern) - capacity) <= class_width / 2
    ]
    matrix = np.zeros((classes + 1, len(candidates)))
    for column, pattern in enumerate(candidates):
        np.add.at(matrix[:, column], list(pattern), 1)
    # Weight residuals by token count, since short leftover chunks are easy to place.
    weights = np.arange(classes + 1) / classes
    repeats = nonnegative_least_squares(
        matrix * weights[:, None], class_counts * weights
    )
    counts = np.floor(repeats + 1e-6).astype(np.int64)
    return [
        (candidates[column], int(counts[column])) for column in np.flatnonzero(counts)
    ]


def _fill_pattern(
    pattern: tuple[int, ...],
    count: int,
    remaining: np.ndarray,
    length_to_class: np.ndarray,
) -> Iterator[Pack]:
    """Fill up to ``count`` sequences of a pattern, consuming lengths from ``remaining`` in place.

    Each class contributes its most frequent length. The last slot takes the longest length that
    still fits, which compensates for rounding in the other slots.
    """
    while count:
        space = len(remaining) - 1
        used = np.zeros_like(remaining)
        for position, length_class in enumerate(pattern, 1):
            available = (remaining - used)[: space + 1]
            if position < len(pattern) or position == 1:
                available = np.where(
                    length_to_class[: space + 1] == length_class, available, 0
                )
                length = space - int(available[::-1].argmax())
            else:
                length = space - int((available[::-1] > 0).argmax())
            if not available[length]:
                return
            used[length] += 1
            space -= length
        lengths = np.flatnonzero(used)[::-1]
        repeats = min(count, int((remaining[lengths] // used[lengths]).min()))
        remaining -= repeats * used
        count -= repeats
        yield Pack(space, tuple(zip(lengths.tolist(), used[lengths].tolist())), repeats)


def best_fit_decreasing(packs: list[Pack], histogram: np.ndarray) -> list[Pack]:
    """Assign each chunk, longest first, to the fullest sequence that has room, or to a new one."""
    capacity = len(histogram) - 1
    packs = sorted(packs)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(packs, (length,))
            target = (
                packs.pop(index)
                if index < len(packs)
                else Pack(capacity, (), remaining)
            )
            per_seq = min(remaining, target.space // length)
            count = min(target.count, remaining // per_seq)
            insort(
                packs,
                Pack(
                    target.space - per_seq * length,
                    (*target.parts, (length, per_seq)),
                    count,
                ),
            )
            if target.parts and count < target.count:
                insort(packs, target._replace(count=target.count - count))
            remaining -= per_seq * count
    return packs


def plan_packs(histogram: np.ndarray, depth: int = 4, classes: int = 64) -> list[Pack]:
    """Plan sequences that hold exactly ``histogram[n]`` chunks of each length ``n >= 1``.

    The capacity is the histogram's last index. A pattern has at most ``depth`` chunks.
    """
    capacity = len(histogram) - 1
    classes = min(classes, capacity)
    length_to_class = np.rint(np.arange(capacity + 1) * classes / capacity).astype(
        np.int64
    )
    remaining = histogram.astype(np.int64)
    fitted = fit_patterns(remaining, length_to_class, depth)
    packs = [
        pack
        for pattern, count in fitted
        for pack in _fill_pattern(pattern, count, remaining, length_to_class)
    ]

    # Repacking underfilled sequences together with the remaining chunks may give a better plan.
    repack_histogram = remaining.copy()
    for pack in packs:
        for length, occurrences in pack.parts if pack.space else ():
            repack_histogram[length] += occurrences * pack.count
    plans = best_fit_decreasing(packs, remaining), best_fit_decreasing(
        [pack for pack in packs if not pack.space], repack_histogram
    )
    return min(plans, key=lambda plan: sum(pack.count for pack in plan))
