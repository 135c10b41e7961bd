"""Queries that run each operator on full tables with production settings.

A query takes a session and a directory of Parquet tables: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Conversation
reports are based on turn rows (conv_id, turn, role, text). The SQL constants are DuckDB reference
implementations that the tests compare with the Spark results.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from stowline.llm.digests import concat_in_chunks, sha256_by_key
from stowline.llm.embedding_dedup import find_near_duplicate_vectors
from stowline.llm.exact_dedup import DigestIndex, deduplicate
from stowline.llm.language import LanguageModel, train_language_model
from stowline.llm.line_dedup import drop_duplicate_lines
from stowline.llm.mixing import MixPlan, mix_sources
from stowline.llm.near_dedup import find_near_duplicates
from stowline.llm.packing import pack_documents
from stowline.llm.personal_data import DETECTORS, TERM, find_spans
from stowline.llm.prefix_trie import NODE_KEY, Trie
from stowline.llm.quality import train_quality_model
from stowline.llm.tables import in_fold, read_documents, read_table, select_texts
from stowline.llm.token_records import TokenRecords
from stowline.llm.tokens import Vocabulary, get_tokenizer_path
from stowline.llm.toxicity import train_toxicity_model
from stowline.llm.turn_repair import COUNTS, RepairedConversations
from stowline.workspace import materialize, scratch_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
DECISION_THRESHOLD = 0.3
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

DUPLICATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicate_corpus(docs: DataFrame) -> DataFrame:
    """Load a corpus into a new digest index, newer half first, and return the dedup decisions."""
    spark = docs.sparkSession
    with closing(DigestIndex(spark, scratch_folder(spark, "digest-index"))) as index:
        return deduplicate(docs, index, steps=2)


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model, holding out a quarter of the corpus."""
    return train_language_model(docs.filter(~in_fold(4, 2)))


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix weighted by ``SOURCE_WEIGHTS``: 1.5x the corpus size, capped at two epochs."""
    weight = lit(list(SOURCE_WEIGHTS))[col("source_rank") % len(SOURCE_WEIGHTS)]
    return mix_sources(docs, weight, budget=1.5, max_epochs=2)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack a corpus into training sequences (EOS id 0) and return each chunk's placement."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(TOKENIZER), end_id=0)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS).placement


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the largest id among those with identical text."""
    return deduplicate_corpus(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, and its spans as ``kind:start:end``.

    ``base_sha256`` is the digest of the entity spans only, excluding sensitive terms.
    """
    docs = read_documents(spark, data_dir)
    kinds = [detector.kind for detector in DETECTORS]
    kind_rank = array_position(lit([*kinds, TERM]), col("kind"))
    span = struct(
        kind_rank, "start", concat_ws(":", "kind", "start", "end").alias("text")
    )

    def concat_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["text"], ",")

    counts = {f"n_{kind}": count_if(col("kind") == kind) for kind in kinds}
    spans_by_doc = find_spans(docs).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_spans(when(col("kind") != TERM, span)).alias("base"),
        concat_spans(span).alias("spans"),
    )
    report = (
        select_texts(docs).join(spans_by_doc, "doc_id", "left").fillna(0).fillna("")
    )
    return report.select(
        "doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"))


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records (EOS id 1), then read them back and summarize them."""
    records = TokenRecords(spark, scratch_folder(spark, "token-records"))
    vocabulary = Vocabulary.from_file(get_tokenizer_path(TOKENIZER), end_id=1)
    records.write(read_documents(spark, data_dir), vocabulary)
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, and its duplicate cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its training sequence and its offset in that sequence."""
    return pack_corpus(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its monolingual spans."""
    docs = read_documents(spark, data_dir)
    predictions = docs.select(
        "doc_id", build_language_model(docs).identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 on 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    usage = build_training_mix(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return drop_duplicate_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        array_size("dropped").cast("bigint").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def trie_report(trie: Trie) -> DataFrame:
    """Return each node's stats (bytes count as tokens) and a digest of the member ids ending there.

    The ids are decimal, ascending and comma-separated. Only nodes with multiple ids need a shuffle.
    """
    has_multiple_ends = col("n_ends") > 1
    multi_end_nodes = materialize(trie.nodes.filter(has_multiple_ends), "crowded-nodes")
    ids = trie.ends.join(multi_end_nodes, NODE_KEY, "left_semi")
    ids = ids.selectExpr(*NODE_KEY, "member as position", "string(member) as text")
    digests = sha256_by_key(concat_in_chunks(ids, NODE_KEY, ","), NODE_KEY, ",")
    single_end_digest = sha2(coalesce(col("first_end").cast("string"), lit("")), 256)
    other_nodes = trie.nodes.filter(~has_multiple_ends).withColumn(
        "sha256", single_end_digest
    )
    return other_nodes.unionByName(multi_end_nodes.join(digests, NODE_KEY)).selectExpr(
        *(*NODE_KEY, "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        *("saved_bytes as saved_tokens", "sha256 as ends_sha256"),
    )


def repair_report(repairs: RepairedConversations) -> DataFrame:
    """Return each conversation's defects, edits and digest of its repaired ``role:text`` lines."""
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    text = array_join(lines, "\n")
    unsplit = repairs.whole.select(
        "conv_id", *COUNTS, "audit", sha2(text, 256).alias("sha256")
    )

    audits = sort_array(collect_list(struct("part", "audit")))["audit"]
    totals = repairs.parts.groupBy("conv_id").agg(
        *(try_sum(name).alias(name) for name in COUNTS),
        array_join(audits, "").alias("audit"),
    )
    texts = repairs.parts.select(
        "conv_id", col("part").alias("position"), text.alias("text")
    )
    digests = sha256_by_key(texts.filter(col("text") != ""), ["conv_id"], "\n")
    multipart = totals.join(digests, "conv_id", "left")
    multipart = multipart.withColumn("sha256", coalesce("sha256", sha2(lit(""), 256)))
    return unsplit.unionByName(multipart).withColumnRenamed("sha256", "repaired_sha256")
