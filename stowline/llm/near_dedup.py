"""Near-duplicate document detection with bottom-k MinHash sketches.

A document's sketch is the k smallest values of one hash function over its word shingles. The
search has four stages:

1. Documents with identical shingle sets are deduplicated.
2. An inverted index of sketch values generates candidate pairs. Similar documents share many
   values, so each is indexed only under its rarest ones (prefix filtering). Boilerplate therefore
   generates few candidates.
3. The bottom-k sketch of a pair's union estimates its Jaccard similarity to prune unlikely pairs.
4. The remaining pairs are verified against their full shingle sets.

Pairs exist only inside tasks, which receive blocks of bounded size and return a spanning forest. A
first pass over blocks of related documents connects a large group of near duplicates in linear
time. A second pass compares documents that share a posting list but are still in different
components, so no required edge is lost and no posting list is truncated.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stowline.llm.chance import binomial_lower_bound
from stowline.llm.components import connected_components, with_component
from stowline.llm.relational import narrow_to, integer_divide
from stowline.llm.tables import select_texts
from stowline.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    mix64,
    split_batches,
    split_on_whitespace,
)
from stowline.operators.skew import first_per_key, lookup_join
from stowline.workspace import materialize

# Per-document overhead added to the text size, which limits the short documents in a block.
_ROW_BYTES = 2048
# Sending a whole block may shuffle up to this many times the text that a tile needs from it.
_WHOLE_BLOCK_FACTOR = 10
# A posting list is kept together when its family is split, if this many of its size fit in a block.
_GROUPS_PER_BLOCK = 8
# A component's shingles are pooled per block, which bounds the size of each pool.
_POOL_KEY = ["component", "block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``risk`` bounds the sketches' false negative probability for a pair exactly at the threshold;
    above it the probability falls steeply. ``block_bytes`` affects task size but never the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    sketch_size: int = 64
    risk: float = 1e-7
    block_bytes: int = 2 * 1024**2

    @property
    def least_overlap(self) -> int:
        """The minimum number of values in a full union sketch that must belong to both sets."""
        return max(
            1, binomial_lower_bound(self.sketch_size, float(self.threshold), self.risk)
        )

    def least_shared(self, set_size: Column) -> Column:
        """Return the minimum number of sketch values that a set shares with any near duplicate."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_set_overlap = integer_divide(
            set_size * numerator + denominator - 1, denominator
        )
        max_differing = integer_divide(set_size * (denominator - numerator), numerator)
        min_sketch_overlap = greatest(
            lit(self.least_overlap), self.sketch_size - max_differing
        )
        return least(min_set_overlap, min_sketch_overlap)


def _shingle_words(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[list, np.ndarray]:
    """Return an array of word values for each shingle position, and each text's shingle offsets.

    ``values`` holds a nonzero number for each vocabulary entry. A text with fewer than ``width``
    words produces one zero-padded shingle.
    """
    counts = words.counts
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(values[words.codes], np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = np.maximum(counts + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(counts + padding)[:-1], shingle_counts)
    return [padded[position:][starts] for position in range(width)], lengths_to_offsets(
        shingle_counts
    )


def _shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes_by_position, offsets = _shingle_words(
        words, hash_strings(words.vocabulary), width
    )
    hashes = hashes_by_position[0]
    for word_hashes in hashes_by_position[1:]:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    return mix64(hashes).view(np.int64), offsets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def sketch(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``bytes``, ``n_shingles``, the shingle set's ``digest`` and ``sketch``."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_on_whitespace(pc.ascii_lower(batch["text"]))
            hashes, offsets = _shingle_hashes(words, similarity.shingle_words)
            shingle_sets = [
                _sorted_unique(hashes[start:end]) for start, end in pairwise(offsets)
            ]
            sketches = [values[: similarity.sketch_size] for values in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id bigint, bytes bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    return select_texts(docs).mapInArrow(compute_sketches, schema)


class _Tile:
    """The shingle sets, sketches and inverted index of the documents compared in one task."""

    def __init__(
        self, texts: pa.Array, index_values: pa.Array, similarity: SimilarityConfig
    ) -> None:
        self.similarity = similarity
        self._number_shingles(split_on_whitespace(pc.ascii_lower(texts)))
        self.sizes = np.diff(self.bounds)
        positions = np.arange(similarity.sketch_size)
        bottom_k = self.shingles.take(self.bounds[:-1, None] + positions, mode="clip")
        self.sketches = np.where(positions < self.sizes[:, None], bottom_k, self.absent)
        self.marked = np.zeros(self.absent + 1, bool)

        self.listed_bounds = lengths_to_offsets(
            pc.list_value_length(index_values).to_numpy()
        )
        self.lists = np.unique(index_values.flatten().to_numpy(), return_inverse=True)[
            1
        ]
        self.list_sizes = np.bincount(self.lists)
        self.list_starts = lengths_to_offsets(self.list_sizes)
        self.members = pc.list_parent_indices(index_values).to_numpy()[
            np.argsort(self.lists)
        ]

    def _number_shingles(self, words: TokenizedTexts) -> None:
        """Dictionary-encode shingles by their words into collision-free ids, ordered by hash."""
        width = self.similarity.shingle_words
        word_ids = np.arange(1, len(words.vocabulary) + 1, dtype=np.int32)
        ids_by_position, offsets = _shingle_words(words, word_ids, width)
        buffers = [None, pa.py_buffer(np.column_stack(ids_by_position))]
        packed_shingles = pa.Array.from_buffers(
            pa.binary(4 * width), offsets[-1], buffers
        )
        encoded = packed_shingles.dictionary_encode()
        codes, self.absent = encoded.indices.to_numpy(), len(encoded.dictionary)
        hashes = np.empty(self.absent, np.int64)
        ranks = np.empty(self.absent, np.int64)
        hashes[codes] = _shingle_hashes(words, width)[0]
        ranks[np.argsort(hashes)] = np.arange(self.absent)
        doc_indices = np.arange(len(offsets))
        doc_shingles = _sorted_unique(
            np.repeat(doc_indices[:-1], np.diff(offsets)) << 32 | ranks[codes]
        )
        self.shingles, self.bounds = doc_shingles.astype(np.int32), np.searchsorted(
            doc_shingles >> 32, doc_indices
        )

    def listed_with(self, doc_idx: int) -> np.ndarray:
        """Return the indices of later documents that share a posting list with ``doc_idx``."""
        list_ids = self.lists[
            self.listed_bounds[doc_idx] : self.listed_bounds[doc_idx + 1]
        ]
        is_candidate = np.zeros(len(self.sizes), bool)
        is_candidate[
            self.members[
                concat_ranges(self.list_starts[list_ids], self.list_sizes[list_ids])
            ]
        ] = True
        return np.flatnonzero(is_candidate[doc_idx + 1 :]) + doc_idx + 1

    def near_copies(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that meet the threshold by size, sketch and then exact Jaccard."""
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        size = self.sizes[doc_idx]
        sizes = self.sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) * denominator >= np.maximum(size, sizes) * numerator
        ]
        if len(candidates):
            candidates = candidates[self._is_promising(doc_idx, candidates)]
        if not len(candidates):
            return candidates
        shingles = self.shingles[self.bounds[doc_idx] : self.bounds[doc_idx + 1]]
        sizes = self.sizes[candidates]
        self.marked[shingles] = True
        is_shared = self.marked[
            self.shingles[concat_ranges(self.bounds[candidates], sizes)]
        ]
        self.marked[shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[overlap * denominator >= (size + sizes - overlap) * numerator]

    def _is_promising(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether the Jaccard estimate from each union's bottom-k sketch is high enough."""
        k = self.similarity.sketch_size
        other_sketches = self.sketches[candidates]
        merged = np.sort(
            np.hstack(
                (
                    other_sketches,
                    np.broadcast_to(self.sketches[doc_idx], other_sketches.shape),
                )
            )
        )
        is_valid = merged != self.absent
        is_duplicate = is_valid & (np.diff(merged, prepend=-1) == 0)
        rank = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
        overlap = (is_duplicate & (rank <= k)).sum(axis=1)
        return overlap * k >= self.similarity.least_overlap * np.minimum(rank[:, -1], k)


def _link_tiles(tiled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between the components connected by near duplicates within each ``tile``."""

    def find_edges(rows: pa.Table) -> pa.Table:
        tile = _Tile(
            rows["text"].combine_chunks(), rows["listed"].combine_chunks(), similarity
        )
        old_components = rows["component"].to_numpy()
        component_ids, labels = np.unique(old_components, return_inverse=True)
        for doc_idx in range(len(labels)):
            candidates = tile.listed_with(doc_idx)
            matches = tile.near_copies(
                doc_idx, candidates[labels[candidates] != labels[doc_idx]]
            )
            if len(matches):
                merge_mask = np.zeros(len(component_ids), bool)
                merge_mask[labels[doc_idx]] = merge_mask[labels[matches]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
        changed = component_ids[labels] != old_components
        return pa.table(
            {
                "node": old_components[changed],
                "component": component_ids[labels][changed],
            }
        )

    groups = tiled.select("tile", "component", "listed", "text").groupBy("tile")
    return groups.applyInArrow(find_edges, "node bigint, component bigint")


def _build_prefix_index(
    distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that may have a near duplicate, with their index values in ``listed``.

    Two sketches that share ``n`` values share one outside the ``n - 1`` most common of either.
    ``family`` is the blocking key: the smallest id in a document's posting lists, which near
    duplicates usually share. ``company`` is the key for splitting large families: the document's
    rarest index value if its posting list is short, and otherwise the document's id.
    """
    postings = distinct_sketches.select(
        "doc_id", "bytes", "n_shingles", explode("sketch").alias("value")
    )
    list_stats = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    list_stats = materialize(list_stats.filter(col("size") > 1), "inverted-lists")
    rarest_first = sort_array(collect_list(struct("size", "value", "head")))
    prefix_length = F.size("shared") - similarity.least_shared(col("n_shingles")) + 1
    cost = col("bytes") + _ROW_BYTES
    rarest = col("rare")[0]
    is_short = rarest["size"] * cost * _GROUPS_PER_BLOCK <= similarity.block_bytes
    return (
        narrow_to(postings, list_stats, "value")
        .join(list_stats, "value")
        .groupBy("doc_id", "bytes", "n_shingles")
        .agg(rarest_first.alias("shared"))
        .filter(prefix_length > 0)
        .withColumn("rare", F.slice("shared", 1, prefix_length))
        .select(
            "doc_id",
            cost.alias("cost"),
            col("rare.value").alias("listed"),
            array_min("rare.head").alias("family"),
            when(is_short, rarest["value"]).otherwise(col("doc_id")).alias("company"),
        )
    )


def _pool_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct shingle ``value`` in each ``component`` and ``block``."""
    pooled = array_distinct(flatten(collect_list("sketch"))).alias("pooled")
    return (
        shingle_sets.groupBy(*_POOL_KEY)
        .agg(pooled)
        .select(*_POOL_KEY, explode("pooled").alias("value"))
    )


def _count_unshared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Add ``count``, the number of each document's shingles that occur in no other component."""
    # Near-duplicate sets compress so well that their file size would wrongly trigger a broadcast.
    shingle_sets = materialize(
        shingle_sets.select("doc_id", "n_shingles", "sketch", *_POOL_KEY), "sets"
    ).hint("merge")
    occurrences = _pool_shingles(shingle_sets)
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared = occurrences.groupBy("value").agg(is_shared).filter("is_shared")
    shared_by_pool = lookup_join(occurrences, shared, "value", "left_semi").groupBy(
        *_POOL_KEY
    )
    shared_by_pool = shared_by_pool.agg(collect_list("value").alias("shared"))
    unshared = coalesce(array_except("sketch", "shared"), "sketch")
    return shingle_sets.join(shared_by_pool, _POOL_KEY, "left").withColumn(
        "count", F.size(unshared)
    )


def _find_unmatchable_candidates(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    doc_components: DataFrame | None,
) -> DataFrame:
    """Return the candidates with too many unshared shingles to meet the threshold with any other.

    Sketches cannot rule out pages that are half shared template, which would otherwise need an
    all-pairs comparison. Counting over the full shingle sets can, in linear time. If
    ``doc_components`` is given, shingles confined to one ``component`` also count as unshared.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    shingle_sets = sketch(candidates, replace(similarity, sketch_size=sys.maxsize))
    if doc_components is None:
        occurrences = shingle_sets.withColumn("value", explode("sketch")).drop("sketch")
        doc_aggs = F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias(
            "n_shingles"
        )
        unshared = (
            occurrences.groupBy("value")
            .agg(count("*").alias("uses"), *doc_aggs)
            .filter("uses = 1")
        )
        unshared_counts = unshared.groupBy("doc_id", "n_shingles").count()
    else:
        pools = doc_components.join(candidates.select("doc_id", "block"), "doc_id")
        unshared_counts = _count_unshared_shingles(
            shingle_sets.hint("merge").join(pools, "doc_id")
        )
    unmatchable = unshared_counts.filter(
        col("count") * denominator > col("n_shingles") * (denominator - numerator)
    )
    return materialize(unmatchable.select("doc_id"), "loners")


def _with_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``block`` and ``second_block``. Small families share blocks; large ones are split.

    The two splits are independent, so that the blocks of a large family overlap each other.
    """
    costs = documents.groupBy("family").agg(F.sum("cost").alias("cost"))
    (small_family_bytes,) = (
        costs.filter(col("cost") <= block_bytes).agg(F.sum("cost")).first()
    )
    num_shared_blocks = ceil((small_family_bytes or 1) / block_bytes)
    part_counts = costs.select(
        "family", F.ceil(col("cost") / block_bytes).alias("parts")
    )

    def assign_block(salt: int) -> Column:
        part = pmod(xxhash64("company", lit(salt)), col("parts"))
        shared_block = pmod(xxhash64("family"), lit(num_shared_blocks))
        return when(col("parts") > 1, xxhash64("family", lit(salt), part)).otherwise(
            shared_block
        )

    blocks = {"block": assign_block(0), "second_block": assign_block(1)}
    return (
        lookup_join(documents, part_counts, "family")
        .withColumns(blocks)
        .drop("family", "company", "parts")
    )


def _find_unresolved_postings(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of lists that span multiple blocks and multiple components.

    ``main`` is the component with the most documents in the list.
    """
    labelled = with_component(candidates.drop("text"), components, "doc_id")
    postings = labelled.select(
        "doc_id", "cost", "block", "component", explode("listed").alias("value")
    )
    unresolved = (
        postings.groupBy("value", "component")
        .agg(
            count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("value")
        .agg(
            F.max(struct("size", "component"))["component"].alias("main"),
            ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    return lookup_join(postings, unresolved, "value", "inner").drop("block", "is_open")


def _assign_remaining_tiles(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Assign second-pass tiles, returning ``doc_id``, ``component`` and ``tile``.

    Each document outside a posting list's main component shares a tile with every document in that
    list. Members of a main component get their own blocks, which need not be compared with each
    other. If enough of a block is in the list, it is sent to the tile whole instead of list by list.
    """
    family = xxhash64(F.min("main"), F.min("main") == col("component")).alias("family")
    documents = materialize(
        postings.groupBy("doc_id", "cost", "component").agg(family), "strays"
    )
    blocks = _with_blocks(documents.withColumn("company", col("doc_id")), block_bytes)
    blocks = blocks.select("doc_id", "component", "block")
    block_postings = materialize(
        postings.join(blocks.drop("component"), "doc_id"), "placed-postings"
    )

    is_sparse = F.sum("cost") * _WHOLE_BLOCK_FACTOR < block_bytes
    segments = block_postings.groupBy("value", "block").agg(
        F.max(col("component") != col("main")).alias("has_strays"),
        struct("block", when(is_sparse, col("value")).alias("value")).alias("side"),
    )
    minority_segments = segments.filter("has_strays").select(
        "value", col("side").alias("other")
    )
    tile = xxhash64(sort_array(array("side.block", "other.block"))).alias("tile")
    tile_blocks = lookup_join(segments, minority_segments, "value", "inner")
    tile_blocks = tile_blocks.select(tile, inline(array("side", "other"))).distinct()
    tile_blocks = materialize(tile_blocks, "meetings")

    by_list = block_postings.join(tile_blocks, ["value", "block"]).select(
        "doc_id", "component", "tile"
    )
    by_block = blocks.join(tile_blocks.filter(isnull("value")), "block").select(
        *by_list.columns
    )
    return by_list.union(by_block).distinct()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents whose shingle sets meet the Jaccard threshold, directly or transitively.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle produces one shingle. A text without words has no shingles and matches nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    for each row. Rows that share an id count as one member of a group.
    """
    sketches = materialize(sketch(docs, similarity), "sketches")
    distinct_sketches = first_per_key(
        sketches.filter(col("n_shingles") > 0), ["digest"], ["doc_id"]
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-sketches")

    indexed_docs = materialize(
        _build_prefix_index(distinct_sketches, similarity), "listed-documents"
    )
    texts = narrow_to(select_texts(docs), indexed_docs, "doc_id").filter(
        col("text").rlike(WORD_PATTERN)
    )
    texts = texts.dropDuplicates(["doc_id"])
    candidates = _with_blocks(indexed_docs, similarity.block_bytes).join(
        texts, "doc_id"
    )
    candidates = materialize(candidates, "candidates")
    candidates = candidates.join(
        _find_unmatchable_candidates(candidates, similarity, None),
        "doc_id",
        "left_anti",
    )

    tile = explode(array_distinct(array("block", "second_block")))
    first_pass = candidates.withColumn("component", col("doc_id")).withColumn(
        "tile", tile
    )
    components = connected_components(_link_tiles(first_pass, similarity))

    unresolved = materialize(
        _find_unresolved_postings(candidates, components), "unsettled-lists"
    )
    if not unresolved.isEmpty():
        doc_components = unresolved.select("doc_id", "component").distinct()
        unmatchable = _find_unmatchable_candidates(
            candidates.join(doc_components, "doc_id", "left_semi"),
            similarity,
            doc_components,
        )
        unresolved = unresolved.join(unmatchable, "doc_id", "left_anti")
        second_pass = _assign_remaining_tiles(unresolved, similarity.block_bytes).join(
            candidates, "doc_id"
        )
        components = connected_components(
            components.union(_link_tiles(second_pass, similarity))
        )

    representatives = distinct_sketches.select("digest", col("doc_id").alias("first"))
    doc_components = with_component(representatives, components, "first")
    component_id = coalesce("component", "doc_id")
    return sketches.join(doc_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
