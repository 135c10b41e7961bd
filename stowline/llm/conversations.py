"""Shared helpers for conversation operators.

A conversation is the rows of one ``conv_id``, with ``role`` and ``text``, ordered by ``turn`` with
nulls first. A null role or text is treated as empty, and rows with a null id are dropped. Rows that
tie on ``turn``, including duplicates, are all kept and ordered deterministically by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from stowline.session import configure


def extract_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, handling nulls as described above."""
    configure(conversations.sparkSession)
    return conversations.filter(isnotnull("conv_id")).select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )


def distinct_conversation_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``conv_id`` values."""
    return df.select(col("conv_id").cast("bigint")).dropna().distinct()


def turn_digest() -> Column:
    """Hash a turn's role and text with SHA-256, truncated to 128 bits."""
    length_prefixed = concat_ws(
        ":", octet_length("role").cast("string"), "role", "text"
    )
    return unhex(substring(sha2(length_prefixed, 256), 1, 32))
