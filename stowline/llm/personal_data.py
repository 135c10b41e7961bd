"""Detect and redact personal data (PII) and the terms that disclose it, using only Spark SQL.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers. Masking
only those leaves quasi-identifiers such as a rare surname or street in the document, so each term is
scored using corpus statistics. The *disclosure* of an entity ``c`` by a term ``t`` is their
pointwise mutual information as a fraction of the entity's information content::

    disclosure = PMI(c; t) / IC(c) = 1 - log P(c | t) / log P(c)

It is 0 if the term is independent of the entity and 1 if it uniquely identifies it. A term above
the threshold is generalised to its prefix if the prefix is safe, and removed otherwise.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization".

One disclosed entity is enough to mask a term, so adjacent entities are checked first. Only terms
that neither this check nor an upper bound resolves are joined with all entities in their texts. The
result is the same, but a staff list costs O(names) instead of O(names * addresses).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from stowline.functions.evaluation import evaluate_once
from stowline.llm.relational import narrow_to, integer_divide, split_by
from stowline.llm.tables import select_texts
from stowline.operators.skew import lookup_join, top_n_per_key
from stowline.workspace import materialize

TERM = "term"
_LETTER = r"[\p{L}\p{M}]"
_TERM_PATTERN = f"{_LETTER}+"

# Indexing a string by character requires a linear scan, so long texts are chunked first.
_CHUNK = 1024

# Replaces an entity in a text, with the entity's tag on either side. Contains no letters.
_ENTITY_PLACEHOLDER = "\x00"
_NEIGHBOURS_TRIED = 2


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Detector:
    """A regex and a match validator for one kind of protected entity."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# in time and constant in stack depth on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


@dataclass(frozen=True)
class RedactionConfig:
    """Entity detectors and thresholds for redaction.

    A term is a word outside all entities, and co-occurs with every entity in its document. Above
    ``max_disclosure`` it is masked in the documents that contain the entity. If they co-occur in at
    least ``min_support`` distinct texts, it is masked in all documents, since the term alone then
    discloses the entity. A generalised term keeps its first ``stem_length`` letters.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.95
    min_support: float = 3
    stem_length: int = 2


def _extract_terms(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each match of a row's ``pattern`` with its ``value``, offsets and text ``digest``."""
    split_texts = texts.repartition("doc_id").select(
        "doc_id",
        "kind",
        _text_digest(),
        monotonically_increasing_id().alias("row"),
        regexp_extract_all("text", col("pattern"), 0).alias("value"),
        split("text", col("pattern")).alias("before"),
    )
    exploded = posexplode(arrays_zip("value", "before"))
    matches = (
        split_texts.select("doc_id", "digest", "kind", "row", exploded)
        .filter(col("col.value").isNotNull())
        .withColumn("value", col("col.value"))
        .withColumn("advance", length("col.before") + length("value"))
    )
    window = Window.partitionBy("doc_id", "row").orderBy("pos")
    end = F.sum("advance").over(window.rowsBetween(Window.unboundedPreceding, 0))
    start = (col("end") - length("value")).alias("start")
    with_offsets = matches.withColumn("end", end)
    return with_offsets.select("doc_id", "digest", "kind", start, "end", "value")


def find_mentions(
    docs: DataFrame, config: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Return each detector's valid matches, leftmost and non-overlapping within a kind."""
    matching_detectors, is_valid = [], lit(False)
    for detector in config.detectors:
        kind = lit(detector.kind).alias("kind")
        pattern = lit(detector.pattern).alias("pattern")
        matching_detectors.append(
            when(col("text").rlike(detector.pattern), struct(kind, pattern))
        )
        predicate = detector.accepts(col("value"))
        is_valid = when(col("kind") == detector.kind, predicate).otherwise(is_valid)
    candidates = select_texts(docs).select(
        "doc_id", "text", inline(array_compact(array(*matching_detectors)))
    )
    return _find_matches(candidates).filter(is_valid).distinct()


def _filter_texts_by_id(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return narrow_to(texts, doc_ids, "doc_id").join(doc_ids, "doc_id", "left_semi")


def _information_content(corpus_size: int, support: Column | str) -> Column:
    """Compute the information content of a value that occurs in ``support`` distinct texts."""
    return log1p(try_divide(lit(corpus_size), support))


def _disclosure_risk(
    joint_count_col: str, term_count_col: str, information: Column | None = None
) -> Column:
    """Compute PMI / IC from a term's co-occurrence count with an entity and its total count."""
    count_without_entity = greatest(col(term_count_col) - col(joint_count_col), lit(0))
    information = col("information") if information is None else information
    return 1 - log1p(count_without_entity / col(joint_count_col)) / information


def _find_entity_occurrences(mentions: DataFrame, corpus_size: int) -> DataFrame:
    """Return one row per text ``digest`` and entity ``value``, with the entity's statistics.

    Entities that occur in exactly the same texts are disclosed by the same terms. They share a
    ``cohort`` and are scored once. ``tag`` is a shorter cohort hash that need not be unique.
    """
    occurrences = mentions.select("digest", "value").distinct()
    tag, second_hash = (bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2))
    entity_stats = occurrences.groupBy("value").agg(
        concat_ws(":", tag, second_hash).alias("cohort"),
        tag.alias("tag"),
        count("*").alias("entity_support"),
        _information_content(corpus_size, count("*")).alias("information"),
    )
    return materialize(
        lookup_join(occurrences, entity_stats, "value"), "entity-sightings"
    )


def _deduplicate_texts(
    texts: DataFrame, mentions: DataFrame, entities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate texts and return them as two DataFrames.

    The first holds the texts that have entities or duplicates, with entities replaced by
    placeholders. The second holds the remaining texts, which are not shuffled.
    """
    hashed_texts = texts.select(_text_digest(), "text")
    duplicate_digests = (
        hashed_texts.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    affected_digests = materialize(
        duplicate_digests.union(entities.select("digest")), "special-digests"
    )
    affected_texts, passthrough_texts = split_by(
        hashed_texts, affected_digests, "digest"
    )

    entity_spans = (
        mentions.drop("doc_id").distinct().join(entities, ["digest", "value"])
    )
    placeholders = entity_spans.withColumn(
        "replacement", format_string(f" %d{_ENTITY_PLACEHOLDER}%d ", "tag", "tag")
    )
    masked_texts = _replace(
        affected_texts.dropDuplicates(["digest"]), placeholders, "digest"
    )
    return materialize(masked_texts, "gapped-texts"), passthrough_texts


def _find_term_occurrences(masked_texts: DataFrame) -> DataFrame:
    """Split texts at placeholders and return each ``term`` with its segment's ``neighbours`` tags."""
    tags = (
        substring_index("stretch", " ", side).try_cast("bigint") for side in (1, -1)
    )
    segments = masked_texts.withColumn(
        "stretch", explode(split("text", _ENTITY_PLACEHOLDER))
    ).drop("text")
    tagged_segments = segments.withColumn("neighbours", array(*tags))
    return tagged_segments.withColumn(TERM, explode(_extract_terms("stretch"))).drop(
        "stretch"
    )


class _CorpusStats(NamedTuple):
    """Corpus statistics for entities and the candidate terms that could disclose them.

    ``entities`` is the output of ``_find_entity_occurrences``, and ``counts`` has each term's
    document frequency (``documents``). ``suspects`` has one row per candidate ``digest`` and
    ``term``, with the term's number of candidate texts (``sightings``) and the highest entity
    support in any of them (``commonest``).
    """

    corpus_size: int
    entities: DataFrame
    counts: DataFrame
    suspects: DataFrame

    @property
    def cohorts(self) -> DataFrame:
        """One row per text ``digest`` and cohort."""
        return self.entities.drop("value").distinct()


def _compute_corpus_stats(
    texts: DataFrame, mentions: DataFrame, threshold: float
) -> _CorpusStats:
    """Count terms and entities, and prune term occurrences that cannot exceed the threshold."""
    corpus_size = texts.count()
    entities = _find_entity_occurrences(mentions, corpus_size)
    masked_texts, passthrough_texts = _deduplicate_texts(texts, mentions, entities)
    terms = masked_texts.unionByName(passthrough_texts).select(
        explode(_extract_terms("text")).alias(TERM)
    )
    term_counts = materialize(
        terms.groupBy(TERM).agg(count("*").alias("documents")), "term-counts"
    )

    support_bounds = entities.groupBy("digest").agg(
        F.max("entity_support").alias("commonest"),
        F.min(struct("entity_support", "tag")).alias("rarest"),
    )
    occurrences = _find_term_occurrences(
        masked_texts.join(support_bounds, "digest")
    ).join(term_counts, TERM)
    # Assume the term is in all of an entity's texts. The most frequent entity gives the highest bound.
    upper_bound = _disclosure_risk(
        "commonest", "documents", _information_content(corpus_size, "commonest")
    )
    occurrences = materialize(
        occurrences.filter(upper_bound > threshold).dropDuplicates(["digest", TERM]),
        "uses",
    )

    aggregates = count("*").alias("sightings"), F.max("commonest").alias("commonest")
    candidates = lookup_join(
        occurrences.drop("commonest"),
        occurrences.groupBy(TERM).agg(*aggregates),
        TERM,
        "inner",
    )
    # An entity co-occurs in at most all of those texts, and has at least its text's minimum support.
    support_lower_bound = greatest("sightings", "rarest.entity_support")
    upper_bound = _disclosure_risk(
        "sightings", "documents", _information_content(corpus_size, support_lower_bound)
    )
    candidates = materialize(candidates.filter(upper_bound > threshold), "suspects")
    return _CorpusStats(corpus_size, entities, term_counts, candidates)


def _revelations(meetings: DataFrame, threshold: float) -> DataFrame:
    """Return the (``cohort``, ``term``) pairs whose disclosure exceeds the threshold.

    ``meetings`` holds their co-occurrences, one row for each text that contains both.
    """
    return (
        meetings.filter(_disclosure_risk("entity_support", "documents") > threshold)
        .filter(_disclosure_risk("sightings", "documents") > threshold)
        .groupBy("cohort", TERM, "documents", "sightings", "commonest", "information")
        .agg(count("*").alias("support"))
        .withColumn("disclosure", _disclosure_risk("support", "documents"))
        .filter(col("disclosure") > threshold)
    )


def _find_sufficient_disclosures(
    stats: _CorpusStats, config: RedactionConfig
) -> DataFrame:
    """Return a subset of the ``_revelations`` pairs that gives the same masking as the full set."""
    candidates = stats.suspects
    cohorts = stats.cohorts
    threshold = config.max_disclosure
    # A term with one candidate text scores highest against the rarest entity in that text.
    tags = when(col("sightings") == 1, array("rarest.tag")).otherwise(col("neighbours"))
    term_tag_groups = (
        candidates.select(TERM, explode(tags).alias("tag"))
        .dropna()
        .groupBy(TERM, "tag")
    )
    top_tags = top_n_per_key(
        term_tag_groups.count(), [TERM], [desc("count"), "tag"], _NEIGHBOURS_TRIED
    )
    cooccurrences = lookup_join(candidates, top_tags, TERM, "inner").join(
        cohorts, ["digest", "tag"]
    )

    masks_all = col("support") >= least("sightings", lit(config.min_support))
    resolved = materialize(
        _revelations(cooccurrences, threshold).filter(masks_all), "decided-terms"
    )
    unresolved = candidates.join(resolved, TERM, "left_anti")
    return resolved.union(_revelations(unresolved.join(cohorts, "digest"), threshold))


def _with_replacement(
    disclosures: DataFrame, stats: _CorpusStats, config: RedactionConfig
) -> DataFrame:
    """Add ``replacement``, keeping a stem only if it is too common to disclose a co-occurring entity."""
    stem = left(TERM, lit(config.stem_length)).alias("stem")
    # A stem is at least as frequent as any word that starts with it, so this is conservative.
    stem_counts = stats.counts.groupBy(stem).agg(
        F.max("documents").alias("stem_documents")
    )
    information = _information_content(stats.corpus_size, "commonest")
    stem_risk = _disclosure_risk("commonest", "stem_documents", information)
    is_safe_stem = (stem_risk <= config.max_disclosure) & (col("stem") != col(TERM))
    replacement = when(is_safe_stem, concat("stem", lit("*"))).otherwise("")
    return lookup_join(disclosures.select("*", stem), stem_counts, "stem").withColumn(
        "replacement", replacement
    )


def revealing_terms(
    docs: DataFrame, mentions: DataFrame, config: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Return every pair of entity ``value`` and ``term`` above the disclosure threshold.

    Rows also have ``disclosure``, ``support`` and the term's ``replacement``. Duplicate texts count
    as a single occurrence of their entities and terms. Duplicates only increase the corpus size, so
    they never hide a term. This report includes all such pairs, which for long lists of people are
    far more than ``find_spans`` evaluates.
    """
    threshold = config.max_disclosure
    stats = _compute_corpus_stats(select_texts(docs), mentions, threshold)
    disclosures = _revelations(stats.suspects.join(stats.cohorts, "digest"), threshold)
    cohort_members = stats.entities.select("cohort", "value").distinct()
    pairs = cohort_members.join(_with_replacement(disclosures, stats, config), "cohort")
    return pairs.select("value", TERM, "disclosure", "support", "replacement")


def _find_term_spans(
    docs: DataFrame, mentions: DataFrame, config: RedactionConfig
) -> DataFrame:
    texts = select_texts(docs)
    stats = _compute_corpus_stats(texts, mentions, config.max_disclosure)
    disclosures = _with_replacement(
        _find_sufficient_disclosures(stats, config), stats, config
    )
    disclosures = materialize(
        disclosures.select(TERM, "cohort", "support", "replacement"), "revealing-terms"
    )
    mask_globally = col("support") >= config.min_support

    local_terms = stats.suspects.join(disclosures.filter(~mask_globally), TERM)
    local_terms = local_terms.join(stats.entities, ["digest", "cohort"], "left_semi")
    terms_by_digest = local_terms.select("digest", TERM, "replacement").distinct()
    doc_digests = mentions.select("doc_id", "digest").distinct()
    local_targets = lookup_join(doc_digests, terms_by_digest, "digest", "inner").drop(
        "digest"
    )

    global_terms = (
        disclosures.filter(mask_globally).select(TERM, "replacement").distinct()
    )
    occurrences = texts.select("doc_id", explode(_extract_terms("text")).alias(TERM))
    global_targets = lookup_join(
        narrow_to(occurrences, global_terms, TERM), global_terms, TERM, "inner"
    )

    targets = materialize(
        local_targets.unionByName(global_targets).distinct(), "masked-terms"
    )
    affected_texts = _filter_texts_by_id(texts, targets)
    affected_texts = affected_texts.withColumns(
        {"kind": lit(TERM), "pattern": lit(_TERM_PATTERN)}
    )
    words = _find_matches(affected_texts).withColumn(TERM, lower("value"))
    return narrow_to(words, targets, TERM).join(targets, ["doc_id", TERM])


def find_spans(
    docs: DataFrame, config: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Return the spans to mask: ``doc_id``, ``kind``, ``start``, ``end`` and ``replacement``.

    Offsets are zero-based code points, and ``end`` is exclusive. ``kind`` is a detector's kind or
    ``term``. Spans of different kinds may overlap. Texts are searched in full, and spans from
    duplicate rows are returned once. Null and empty texts, and rows without an id, have no spans.
    """
    mentions = materialize(find_mentions(docs, config), "mentions")
    columns = ["doc_id", "kind", "start", "end", "replacement"]
    entity_spans = mentions.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    term_spans = _find_term_spans(docs, mentions, config).select(*columns).distinct()
    return entity_spans.select(*columns).unionByName(term_spans)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_index = integer_divide(start, _CHUNK)
    covering_chunks = F.slice(
        chunks, first_index + 1, integer_divide(end, _CHUNK) - first_index + 1
    )
    return substring(array_join(covering_chunks, ""), start % _CHUNK + 1, end - start)


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with the spans from ``find_spans`` replaced.

    Nested spans are replaced as part of the enclosing span. For spans with identical offsets, the
    kind that sorts first supplies the replacement. Null texts become empty strings, and rows
    without an id are dropped.
    """
    return _replace(select_texts(docs), spans, "doc_id")


def _replace(texts: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("start", desc("end"), "kind")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    edit_struct = struct(
        "covered", greatest("covered", "start").alias("start"), "replacement"
    )
    edits = (
        spans.withColumn("covered", coalesce(previous_end, lit(0)))
        .filter(col("end") > col("covered"))
        .groupBy(key)
        .agg(
            sort_array(collect_list(edit_struct)).alias("edits"),
            F.max("end").alias("rest"),
        )
    )

    def apply_edits(chunks: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            return concat(
                _substring_from_chunks(chunks, edit["covered"], edit["start"]),
                edit["replacement"],
            )

        suffix = substring("text", col("rest") + 1, length("text"))
        return concat_ws("", transform("edits", render_edit), suffix)

    chunks = regexp_extract_all("text", lit(rf"(?s).{{1,{_CHUNK}}}"), 0)
    text = when(col("edits").isNull(), col("text")).otherwise(
        evaluate_once(chunks, apply_edits)
    )
    return texts.join(edits, key, "left").select(key, text.alias("text"))
