"""Split large files into pieces: size-based routing, byte range planning and content slicing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from stowline.errors import SettingsError
from stowline.functions.identifiers import MAX_PARTS, TERMINATOR, piece_name
from stowline.functions.outcomes import first_matching_label
from stowline.functions.sizes import byte_count, parse_size

# Sentinel range start and length for a terminator, which has no content.
NO_RANGE = -1


def piece_count(length: Column, piece_bytes: Column | int) -> Column:
    """Return the number of pieces needed for a positive length, excluding the terminator."""
    return call_function("div", length - 1, lit(piece_bytes)) + 1


def route_by_size(length: Column, piece_bytes: Column, max_bytes: Column) -> Column:
    """Return a file's route: ``whole``, ``split`` or a rejection reason."""
    return first_matching_label(
        {
            "bad_length": length.isNull(),
            "too_large": length >= max_bytes,
            "bad_piece_size": piece_bytes <= 0,
            "whole": length <= piece_bytes,
            "too_many_pieces": piece_count(length, piece_bytes) > MAX_PARTS,
        },
        "split",
    )


@dataclass(frozen=True)
class SplitSettings:
    """Piece size and exclusive maximum file size, given as size strings or byte counts."""

    piece_size: str | int = "4G"
    max_size: str | int = "1TB"

    def __post_init__(self) -> None:
        for size in (self.piece_size, self.max_size):
            if not 0 < parse_size(size) < 2**63:
                raise SettingsError(f"{size!r} is no usable size")

    @property
    def piece_bytes(self) -> int:
        """The size of a piece in bytes."""
        return parse_size(self.piece_size)

    def refusal(self, length: Column) -> Column:
        """Return the rejection reason for a file of this length, or null if it is accepted."""
        route = route_by_size(
            length, lit(self.piece_bytes), lit(parse_size(self.max_size))
        )
        return when(~route.isin("whole", "split"), route)


NO_SPLITTING = SplitSettings(2**63 - 1, 2**63 - 1)


def plan_ranges(
    files: DataFrame, length: Column, piece_bytes: int, only: Column | None = None
) -> DataFrame:
    """Return one row per file and ``piece``, with ``piece_name``, ``total_pieces`` and byte range.

    A file that fits in one piece stays whole, as an unnamed piece 0. Larger files get pieces
    numbered from 1, followed by a terminator that lets readers verify completeness. If the array
    ``only`` is not null, the plan is restricted to the piece numbers it lists.
    """
    piece = col("piece")
    total_pieces = col("total_pieces")
    is_terminator = piece == total_pieces
    start = greatest(piece - 1, lit(0)) * piece_bytes
    piece_numbers = when(total_pieces.isNull(), array(lit(0))).otherwise(
        sequence(lit(1), total_pieces)
    )
    range_length = when(length - start > piece_bytes, piece_bytes).otherwise(
        length - start
    )
    count_with_terminator = when(
        length > piece_bytes, piece_count(length, piece_bytes) + 1
    )
    return (
        files.withColumn("total_pieces", count_with_terminator)
        .withColumn(
            "piece",
            explode(piece_numbers if only is None else coalesce(only, piece_numbers)),
        )
        .withColumns(
            {
                "piece_name": when(is_terminator, TERMINATOR).when(
                    piece > 0, piece_name(piece)
                ),
                "range_start": when(is_terminator, NO_RANGE).otherwise(start),
                "range_length": when(is_terminator, NO_RANGE).otherwise(range_length),
            }
        )
    )


def slice_content_range() -> Column:
    """Extract the planned byte range from a row's ``content``."""
    start = col("range_start").cast("int")
    length = col("range_length").cast("int")
    return when(start == NO_RANGE, b"").otherwise(
        col("content").substr(start + 1, length)
    )


def split_content(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Apply ``plan_ranges`` and replace each row's ``content`` with the bytes of its piece."""
    plan = plan_ranges(files, byte_count("content"), piece_bytes)
    return plan.withColumn("content", slice_content_range())


def with_content(plan: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """Join ``content`` to each plan row on ``key``, from a table that may contain duplicates.

    Content is shuffled once, for both the deduplication and the join. If the plan is small, Spark
    pushes the semi join below that shuffle, so unneeded content is never shuffled.
    """
    required_contents = (
        contents.select(key, "content")
        .dropDuplicates([key])
        .join(plan, key, "left_semi")
    )
    return required_contents.join(plan.hint("merge"), key)
