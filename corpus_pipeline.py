"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``, including extra columns with any name. Texts are
never truncated, and empty input produces an empty DataFrame with the expected schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.llm.language import filter_identified
from stowline.llm.near_dedup import find_near_duplicates
from stowline.llm.queries import (
    deduplicate_corpus,
    build_language_model,
    pack_corpus,
    build_training_mix,
)
from stowline.llm.tables import filter_by_doc_ids, read_documents
from stowline.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or are not mostly in one of the corpus's languages.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are kept.
    """
    return filter_identified(docs, build_language_model(read_documents(spark, sf_dir)))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null and empty texts compare equal. Duplicate rows are kept once; null ids are dropped.
    """
    return filter_by_doc_ids(docs, deduplicate_corpus(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words never count as near-duplicates and are all kept. Duplicate rows are kept
    once, and rows with a null id are dropped.
    """
    return filter_by_doc_ids(docs, find_near_duplicates(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Upsampling produces identical rows.

    A null source is treated as a separate source. Duplicate input rows count once, and rows with
    no words or a null id are dropped.
    """
    return build_training_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk a position in a sequence.

    A null or empty text yields only the EOS token, and a long one is split into full-length chunks.
    Duplicate rows are each packed, and rows with a null id are dropped.
    """
    return pack_corpus(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
