"""Train a MIME type classifier on the store's labelled files.

The model is naive Bayes over a few filename and content features. Training is a single counting
pass and tolerates a small amount of label noise. The model is saved as a plain table of weights
that is easy to inspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    decode,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    log2,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring,
    try_divide,
    try_validate_utf8,
    when,
)

from stowline.functions.mime import get_extension
from stowline.operators.skew import lookup_join
from stowline.sinks.outputs import JobOutput, Table
from stowline.workspace import materialize

MODEL = Table("model", "clue string, label string, weight double")

SMOOTHING = 0.1

# Bias feature present in every file. Its weight is a label's score before any other features.
_BASELINE = "baseline"
# Characters whose frequencies distinguish tabular data, markup, JSON and prose.
_PUNCTUATION = ',<{"\n '
_SIGNATURE_LENGTHS = (1, 2, 3)


def _format_feature(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value.cast("string"))


def _extract_content_features(blobs: DataFrame) -> DataFrame:
    """Extract file signature and character frequency features from the full content at scan time."""
    text = col("text")
    length = octet_length(text)

    def density_feature(character: str) -> Column:
        count = length - octet_length(replace(text, lit(character)))
        return _format_feature(
            f"density of {character!r}", floor(log2(try_divide(count, length)) / 2)
        )

    def signature_feature(size: int) -> Column:
        prefix = decode(substring("content", 1, size), "ISO-8859-1")
        return _format_feature(
            f"first {size} bytes", F.hex(regexp_replace(prefix, "[0-9]", "0"))
        )

    features = [
        _format_feature("is text", text.isNotNull()),
        *map(signature_feature, _SIGNATURE_LENGTHS),
        *map(density_feature, _PUNCTUATION),
    ]
    return (
        blobs.filter(isnotnull("content"))
        .withColumn("text", try_validate_utf8(col("content").cast("string")))
        .select("oid", array(*features).alias("clues"))
    )


def extract_file_features(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the ``declared`` MIME type and the features (``clues``) of each file with content."""
    extension_feature = _format_feature("extension", get_extension(col("name")))
    features = concat(array(lit(_BASELINE), extension_feature), "clues")
    return files.join(_extract_content_features(blobs), "oid").select(
        "oid", col("mimetype").alias("declared"), features.alias("clues")
    )


def train(examples: DataFrame) -> DataFrame:
    """Compute a weight for each observed (feature, label) pair.

    A weight is the feature's log-likelihood relative to an unseen feature, so unseen pairs need no
    row. The baseline weight scores every feature as unseen and adds the label's prior.
    """
    file_count = col("files")
    num_features = col("clues_per_file") - 1
    feature_weight = log(file_count / SMOOTHING + 1)
    baseline = log(file_count) - num_features * feature_weight
    return (
        examples.withColumn("clue", explode("clues"))
        .groupBy("clue", "declared", array_size("clues").alias("clues_per_file"))
        .agg(F.count("*").alias("files"))
        .select(
            "clue",
            col("declared").alias("label"),
            when(col("clue") == _BASELINE, baseline)
            .otherwise(feature_weight)
            .alias("weight"),
        )
    )


def predict(file_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` label. Each distinct feature vector is scored only once."""
    predictions = (
        file_features.select("clues")
        .distinct()
        .withColumn("clue", explode("clues"))
        .join(model, "clue")
        .groupBy("clues", "label")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
        .groupBy("clues")
        .agg(F.max(struct("score", "label"))["label"].alias("predicted"))
    )
    return lookup_join(file_features, predictions, "clues", "inner")


def predict_mime_types(
    files: DataFrame, blobs: DataFrame, is_held_out: Column, output: str
) -> DataFrame:
    """Train and save a model, then predict MIME types for unlabelled and held-out files.

    ``is_held_out`` is a predicate on ``oid`` that excludes labelled files from training for
    evaluation. A later run can ``predict`` with ``JobOutput.read_last(MODEL)`` without retraining.
    """
    role = when(isnull("declared"), "unlabelled").when(is_held_out, "held_out")
    file_features = materialize(
        extract_file_features(files, blobs).withColumn("role", role), "clues"
    )
    weights = train(file_features.filter(isnull("role")))
    (model,) = JobOutput(files.sparkSession, output).append((MODEL, weights))
    return predict(file_features.filter(isnotnull("role")), model).drop("clues")
