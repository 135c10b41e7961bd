"""Build a prefix trie of conversations and measure the savings from deduplicating shared prefixes.

Every distinct prefix of turns is a node, and the conversations that start with it are its
*members*. A count-min sketch of the prefix digests acts as a prefilter: an estimate of one proves
that a prefix has a single member, so unique conversation suffixes become nodes without a shuffle.
Only prefixes that may be shared are shuffled and grouped exactly. Texts are never shuffled.

Subtree totals need no trie traversal. A node's *owner* is its member with the smallest id, which
also owns all later nodes on its path. Each conversation thus has one *fork*, the last node on its
path owned by another conversation, and every total is aggregated from the forks of a node's members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

from stowline.llm.conversations import (
    distinct_conversation_ids,
    turn_digest,
    extract_turns,
)
from stowline.llm.relational import with_group_aggregates
from stowline.llm.screens import MAX_BROADCAST_BYTES, CountMin, build_bitmap_filter
from stowline.operators.skew import (
    ROWS_PER_SLICE,
    RunningTotal,
    slice_long,
    with_running_totals,
)
from stowline.workspace import materialize, materialize_with_metrics

NODE_KEY = ["conv_id", "depth"]

_SORT_COLUMNS = ["is_turn", "turn", "digest", "read_at"]
_PREFIX_KEY = ["high", "low"]


@dataclass(frozen=True)
class Trie:
    """A trie stored as DataFrames. Nodes are keyed by smallest member ``conv_id`` and ``depth``.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_leaves``
    and ``saved_bytes`` (both subtree totals), and ``n_ends`` and ``first_end`` for the members that
    end there. ``ends`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame
    prefixes: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        turns = (
            extract_turns(conversations)
            .drop("turn")
            .withColumn("digest", turn_digest())
        )
        nodes_with_digests = self.nodes.join(
            self.prefixes.select(*NODE_KEY, "digest"), NODE_KEY
        )
        return nodes_with_digests.join(
            turns.distinct(), ["conv_id", "digest"], "left"
        ).drop("digest")


def _running_xor(value: Column) -> RunningTotal:
    return RunningTotal(value, bit_xor, lambda left, right: left.bitwiseXOR(right))


def _hash_prefixes(steps: DataFrame, ids: DataFrame, turns_per_slice: int) -> DataFrame:
    """Return one row per conversation and ``depth`` from 0, with the prefix digest as two longs.

    The digest is the XOR of the hashes of each (turn, depth) pair. Unlike a hash chain, it can be
    computed in parallel across the slices of a long conversation.
    """
    roots = ids.withColumns({"is_turn": lit(0), "bytes": lit(0)})
    rows = steps.withColumn("is_turn", lit(1)).unionByName(
        roots, allowMissingColumns=True
    )
    sliced = slice_long(rows, "conv_id", _SORT_COLUMNS, turns_per_slice)
    running_totals = {
        "depth": RunningTotal(col("is_turn")),
        "bytes_so_far": RunningTotal(col("bytes")),
    }
    with_depth = with_running_totals(sliced, "conv_id", _SORT_COLUMNS, **running_totals)
    turn_hash = sha2(concat("digest", col("depth").cast("string").cast("binary")), 256)
    high, low = (
        coalesce(conv(substring("hashed", start, 16), 16, -10).cast("bigint"), lit(0))
        for start in (1, 17)
    )
    running_xors = {"high": _running_xor(high), "low": _running_xor(low)}
    prefixes = with_running_totals(
        with_depth.withColumn("hashed", turn_hash), "conv_id", ["depth"], **running_xors
    )
    parent_low = col("low").bitwiseXOR(low).alias("parent_low")
    return prefixes.select(
        *NODE_KEY,
        "digest",
        "bytes",
        "bytes_so_far",
        "is_last",
        *_PREFIX_KEY,
        parent_low,
    )


def _build_singleton_nodes(prefixes: DataFrame, parent_conv_id: Column) -> DataFrame:
    """Build the nodes for prefixes that have a single member."""
    one = lit(1).cast("bigint")
    n_ends = col("is_last").cast("bigint")
    return prefixes.select(
        *NODE_KEY,
        parent_conv_id.alias("parent_conv_id"),
        one.alias("n_convs"),
        (one - n_ends).alias("n_children"),
        one.alias("n_leaves"),
        lit(0).cast("bigint").alias("saved_bytes"),
        n_ends.alias("n_ends"),
        when(col("is_last"), col("conv_id")).alias("first_end"),
    )


def _with_forks(rows: DataFrame) -> DataFrame:
    """Add each conversation's ``fork`` and ``has_leaf`` (whether it ends in a leaf that it owns)."""
    has_other_owner = col("owner") != col("conv_id")
    ends_without_own_leaf = col("is_last") & (has_other_owner | ~col("childless"))
    fork = F.max(when(has_other_owner, struct("depth", "bytes_so_far", "owner")))
    has_leaf = count_if(ends_without_own_leaf) == 0
    return with_group_aggregates(
        rows, ["conv_id"], "stretch", fork=fork, has_leaf=has_leaf
    )


def _parent_conv_id() -> Column:
    """Return the parent node's owner, for a node owned by the row's conversation."""
    parent_is_fork = col("fork.depth") == col("depth") - 1
    return when(parent_is_fork, col("fork.owner")).when(
        col("depth") > 0, col("conv_id")
    )


def _build_grouped_nodes(members: DataFrame) -> DataFrame:
    is_owner = col("owner") == col("conv_id")
    owns_child = ~col("is_last") & (is_owner | (col("fork.depth") == col("depth")))
    shared_subtree_bytes = col("fork.bytes_so_far") - col("bytes_so_far") + col("bytes")
    nodes = members.groupBy("owner", "depth").agg(
        F.max(when(is_owner, _parent_conv_id())).alias("parent_conv_id"),
        count("*").alias("n_convs"),
        count_if(owns_child).alias("n_children"),
        count_if("has_leaf").alias("n_leaves"),
        F.sum(when(is_owner, 0).otherwise(shared_subtree_bytes)).alias("saved_bytes"),
        count_if("is_last").alias("n_ends"),
        F.min(when(col("is_last"), col("conv_id"))).alias("first_end"),
    )
    return nodes.withColumnRenamed("owner", "conv_id")


def build_trie(
    conversations: DataFrame,
    known_ids: DataFrame | None = None,
    turns_per_slice: int = ROWS_PER_SLICE,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> Trie:
    """Build the trie of conversations parsed by ``llm.conversations``, matching on role and full text.

    Conversations without turns are members of the root if their ``conv_id`` is in ``known_ids``.
    Empty input produces no nodes, not even a root. ``saved_bytes`` counts the UTF-8 size of each
    node's last text once per member beyond the first. ``turns_per_slice`` and ``max_broadcast``
    affect only the query plan, not the result.
    """
    text_bytes = octet_length("text").cast("bigint").alias("bytes")
    turns = extract_turns(conversations).select(
        "conv_id", "turn", turn_digest().alias("digest"), text_bytes
    )
    # Duplicate rows may be in any order. A unique tiebreaker lets slice boundaries fall between them.
    turns = turns.withColumn("read_at", monotonically_increasing_id())
    turns = materialize(turns, "turn-digests")
    ids = (
        turns
        if known_ids is None
        else turns.select("conv_id").union(known_ids.select("conv_id"))
    )
    prefixes = _hash_prefixes(turns, distinct_conversation_ids(ids), turns_per_slice)
    prefixes, metrics = materialize_with_metrics(prefixes, "prefixes", rows=count("*"))

    prefilter = build_bitmap_filter(
        prefixes.select("low"), metrics["rows"], CountMin, max_broadcast
    )
    flagged = prefilter.mark(
        prefilter.mark(prefixes, "low", "suspect"), "parent_low", "near_suspect"
    )
    if not prefilter.is_broadcast:
        flagged = materialize(flagged, "screened")
    maybe_shared = col("suspect")
    parent_maybe_shared = col("near_suspect")
    columns = [*NODE_KEY, "bytes", "bytes_so_far", "is_last"]
    aggregates = {"owner": F.min("conv_id"), "childless": bool_and("is_last")}
    candidates = flagged.filter(maybe_shared).select(*columns, *_PREFIX_KEY)
    members = with_group_aggregates(
        candidates, _PREFIX_KEY, "conv_id", **aggregates
    ).drop(*_PREFIX_KEY)
    members = materialize(members, "members")

    # The first node of a unique suffix is a known singleton, but its parent's owner is still unknown.
    suffix_starts = flagged.filter(~maybe_shared & parent_maybe_shared).select(*columns)
    fork_rows = members.unionByName(suffix_starts, allowMissingColumns=True)
    fork_rows = _with_forks(
        fork_rows.withColumn("stretch", floor(col("depth") / turns_per_slice))
    )
    fork_rows = materialize(fork_rows, "forks")
    nodes = (
        _build_grouped_nodes(fork_rows.filter(isnotnull("owner")))
        .union(
            _build_singleton_nodes(fork_rows.filter(isnull("owner")), _parent_conv_id())
        )
        .union(
            _build_singleton_nodes(
                flagged.filter(~maybe_shared & ~parent_maybe_shared), col("conv_id")
            )
        )
    )
    singletons = flagged.filter(~maybe_shared).select(
        *columns, col("conv_id").alias("owner")
    )
    ends = members.drop("childless").unionByName(singletons).filter("is_last")
    return Trie(
        nodes,
        ends.selectExpr("owner as conv_id", "depth", "conv_id as member"),
        flagged,
    )
