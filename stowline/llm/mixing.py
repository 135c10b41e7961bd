"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are reshuffled every epoch and split into blocks of equal word count, up to
the source's target. Slots in the mix are assigned by the van der Corput sequence: slot ``i`` goes
to the source whose cumulative weight interval contains the bit reversal of ``i``. In any run of
slots, each source is then much closer to its share than with random sampling. The ``n``-th slot of
a source gets its ``n``-th block.

Only document sizes are shuffled, and neither they nor the sources are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    conv,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stowline.llm.relational import (
    integer_divide,
    get_shuffle_partitions,
    with_shuffled_prefix_sum,
    with_prefix_sum,
)
from stowline.llm.tables import select_texts
from stowline.llm.words import WORD_PATTERN
from stowline.operators.skew import first_per_key
from stowline.workspace import materialize


@dataclass(frozen=True)
class MixPlan:
    """The documents and block schedule of a data mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``schedule`` has one row per fragment: ``length`` words of ``doc_id``, beginning at word
    ``start``, are placed at word ``offset`` of the block in ``slot``, in the source's ``epoch``.
    Slot numbers define the order and may have gaps.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words scheduled, including repeats."""
        scheduled_words = self.schedule.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(scheduled_words, "doc_id", "left").fillna(
            0, ["taken"]
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as the mix samples it.

        Only the last document of a source can be partial. It counts if at least half is sampled.
        """
        num_copies = F.round(col("taken") / col("size")).cast("int").alias("times")
        repeat_counts = (
            self.usage().filter(col("taken") > 0).select("doc_id", num_copies)
        )
        rows = docs.select("doc_id", struct("*").alias("row")).dropDuplicates(
            ["doc_id"]
        )
        copy = explode(array_repeat("times", "times"))
        copies = rows.join(repeat_counts, "doc_id").select("row", copy)
        return copies.select("row.*")


def _rank_sources(sizes: DataFrame) -> DataFrame:
    """Compute each ``source_size`` and 0-based ``source_rank``, in code point order, nulls last."""
    order = col("source").asc_nulls_last()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    partitioned = totals.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "sources")
    return with_prefix_sum(
        partitioned, "source_rank", lit(1), [], col("range"), [order]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing the excess of sources at their epoch cap."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each source's blocks to slots, returning ``slot``, ``source_rank`` and ``block``.

    Bit reversal permutes a power-of-two number of slots, so each source gets exactly as many
    slots as it has blocks. Slots whose point lies beyond the last source's interval are unused.
    """
    spark = sources.sparkSession
    num_sources, num_blocks = sources.agg(count("*"), F.sum("blocks")).first()
    slot_bits = (num_blocks or 1).bit_length()
    bin_bits = max(
        0, slot_bits - max(num_sources, 4 * get_shuffle_partitions(spark)).bit_length()
    )

    point = conv(reverse(lpad(F.bin("id"), slot_bits, "0")), 2, 10).cast("bigint")
    points = spark.range(2**slot_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    # Bin the points and intervals to turn the range join into an equi-join.
    first = col("first_point")
    last = col("first_point") + col("blocks") - 1
    bins = explode(sequence(shiftright(first, bin_bits), shiftright(last, bin_bits)))
    intervals = sources.filter(col("blocks") > 0).withColumn("cell", bins)
    assigned = (
        points.withColumn("cell", shiftright("point", bin_bits))
        .join(intervals.hint("shuffle_hash"), "cell")
        .filter(col("point").between(first, last))
        .select("slot", "source_rank")
    )
    slot_bin = shiftright("slot", bin_bits)
    return with_prefix_sum(
        assigned, "block", lit(1), ["source_rank"], slot_bin, ["slot"]
    )


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into block fragments, up to its quota."""
    last_epoch = integer_divide(col("quota") - 1, col("source_size"))
    doc_epochs = documents.filter((col("size") > 0) & (col("quota") > 0)).select(
        *("doc_id", "size", "source_rank", "source_size", "quota"),
        explode(sequence(lit(0), last_epoch)).alias("epoch"),
    )
    shuffle_key = xxhash64(lit(seed), "epoch", "doc_id")
    with_offsets = with_shuffled_prefix_sum(
        doc_epochs,
        "before",
        col("size"),
        ["source_rank", "epoch"],
        shuffle_key,
        "doc_id",
    )
    start = col("epoch") * col("source_size") + col("before")
    end = least(start + col("size"), col("quota"))
    blocks = sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    fragment_start = greatest(start, block_start)
    return (
        with_offsets.filter(start < col("quota"))
        .withColumn("block", explode(blocks))
        .select(
            *("source_rank", "block", "doc_id", "epoch"),
            (fragment_start - block_start).alias("offset"),
            (fragment_start - start).alias("start"),
            (least(end, block_start + block_words) - fragment_start).alias("length"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total words, using documents at most ``max_epochs`` times.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``; null and
    negative weights count as 0. Each source is sampled up to its target, rounded to a whole word.
    Null is treated as a separate source, documents without words are never sampled, and rows are
    deduplicated by id. The result depends on the seed but not on the partitioning.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = select_texts(docs, "source").select("doc_id", "source", word_count)
    sizes = materialize(
        first_per_key(sizes, ["doc_id"], [desc("size"), "source"]), "sizes"
    )

    weight = greatest(weight.cast("double"), lit(0.0))
    sources = materialize(_rank_sources(sizes).withColumn("weight", weight), "weights")
    sources = (
        _with_targets(sources, budget, max_epochs)
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "blocks", integer_divide(col("quota") + block_words - 1, block_words)
        )
    )
    sources = with_prefix_sum(
        sources, "first_point", col("blocks"), [], col("range"), ["source_rank"]
    )
    sources = materialize(sources.withColumnRenamed("source", "name"), "targets")

    documents = sizes.join(sources, col("source").eqNullSafe(col("name")))
    schedule = _blocks(documents, block_words, seed).join(
        _assign_slots(sources), ["source_rank", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select("slot", "offset", "doc_id", "epoch", "start", "length"),
    )
