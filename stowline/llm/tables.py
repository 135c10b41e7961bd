"""Helpers for reading, filtering and sampling the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from stowline.hadoop import Folder
from stowline.session import configure

# Default Parquet row group size. A smaller file is unlikely to be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Also applies the library's SQL settings."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is one file too small to split."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and Folder(spark, f"{data_dir}/documents.parquet").size() < _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null ids are dropped; null text becomes "".

    This is the operators' entry point, so it also applies the library's SQL settings.
    """
    configure(docs.sparkSession)
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``doc_ids`` and deduplicate on ``doc_id``, keeping all columns."""
    matched = docs.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    return matched.dropDuplicates(["doc_id"]).to(docs.schema.toNullable())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its id. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` documents as ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a 0/1 ``label``. Null labels are ignored, and conflicting labels
    resolve to 1. Ids are sampled first, so that only the sampled texts are shuffled.
    """
    texts = select_texts(docs)
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.max(col("label").cast("int")).alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = texts.join(broadcast(sampled_labels), "doc_id").repartition(
        num_partitions, "doc_id"
    )
    return sample.dropDuplicates(["doc_id"])
