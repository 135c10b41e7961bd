"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from math import log

import pyarrow.parquet as pq
import pytest

from stowline.llm import personal_data, queries
from stowline.llm.personal_data import (
    RedactionConfig,
    find_mentions,
    find_spans,
    sanitise,
)
from tests.llm.corpus import documents
from tests.support import collect_tuples

WORD_PATTERN = re.compile(r"[^\W\d_]+")


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_spans(text):
    """Yield (kind, start, end) for each PII match, using unoptimised base patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, match.start(), match.end()


def reference_term_spans(texts, config=RedactionConfig()):
    """Score all term-entity pairs and yield (text index, start, end) for each revealing term."""
    texts_by_entity = defaultdict(set)
    texts_by_term = defaultdict(set)
    for text in set(texts):
        masked_chars = list(text)
        for _, start, end in reference_spans(text):
            texts_by_entity[text[start:end]].add(text)
            masked_chars[start:end] = " " * (end - start)
        for term in WORD_PATTERN.findall("".join(masked_chars).lower()):
            texts_by_term[term].add(text)

    global_terms, per_text_terms = set(), set()
    for entity_texts in texts_by_entity.values():
        information = -log(len(entity_texts) / (len(texts) + len(entity_texts)))
        for term, term_texts in texts_by_term.items():
            shared_texts = entity_texts & term_texts
            if (
                shared_texts
                and 1 + log(len(shared_texts) / len(term_texts)) / information
                > config.max_disclosure
            ):
                per_text_terms |= {(term, text) for text in shared_texts}
                global_terms |= (
                    {term} if len(shared_texts) >= config.min_support else set()
                )
    for index, text in enumerate(texts):
        for word in WORD_PATTERN.finditer(text):
            if (
                word[0].lower() in global_terms
                or (word[0].lower(), text) in per_text_terms
            ):
                yield index, *word.span()


def make_person_name(person_id):
    return "Q" + "".join(chr(ord("a") + int(digit)) for digit in str(person_id))


def make_staff_lists(rng, staff_count, missing_email_rate=0.03):
    """Generate 20 overlapping staff lists, randomly omitting some email addresses."""

    def make_line(person_id):
        has_email = rng.random() < 1 - missing_email_rate
        return make_person_name(person_id) + f" p{person_id}@firm.example" * has_email

    def sample_person_ids():
        return sorted(rng.sample(range(staff_count), staff_count // 2))

    return ["\n".join(map(make_line, sample_person_ids())) for _ in range(20)]


def test_query_reports_reference_spans_and_none_for_clean_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base_spans = ",".join(
            "%s:%d:%d" % span for span in reference_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            map(base_spans.count, ("email", "ip", "card", "phone"))
        )
        assert row.spans.startswith(base_spans) and bool(row.spans) == bool(base_spans)
    assert any("term" in row.spans for row in rows)

    expected = reference_term_spans([text or "" for text in table["text"]])
    actual = {
        (row.doc_id, span)
        for row in rows
        for span in re.findall("term[^,]+", row.spans)
    }
    assert actual == {
        (table["doc_id"][n], f"term:{start}:{end}") for n, start, end in expected
    }


@pytest.mark.parametrize(
    "protection", [RedactionConfig(), RedactionConfig(max_disclosure=0.8)]
)
def test_term_spans_match_brute_force(spark, protection):
    rng = random.Random(0)

    def make_text():
        person_ids = [
            int(rng.paretovariate(0.3)) % 400 for _ in range(rng.randint(1, 8))
        ]
        words = [
            make_person_name(person_id)
            for person_id in person_ids
            if rng.random() < 0.9
        ]
        words += [
            f"p{person_id}@firm.example"
            for person_id in person_ids
            if rng.random() < 0.7
        ]
        return rng.choice([" ", ", ", " 7\x007 "]).join(rng.sample(words, len(words)))

    texts = [make_text() for _ in range(500)] + make_staff_lists(rng, 40)
    texts += texts[:60]
    spans = find_spans(documents(spark, texts), protection).filter("kind = 'term'")
    expected = list(reference_term_spans(texts, protection))
    assert (
        expected and sorted(collect_tuples(spans, "doc_id", "start", "end")) == expected
    )


@pytest.mark.parametrize("unaddressed", [0, 0.03])
def test_staff_lists_avoid_name_email_cross_product(spark, monkeypatch, unaddressed):
    original_revelations = personal_data._revelations
    pair_counts = []

    def spy_revelations(cooccurrences, threshold):
        pair_counts.append(cooccurrences.count())
        return original_revelations(cooccurrences, threshold)

    monkeypatch.setattr(personal_data, "_revelations", spy_revelations)
    texts = make_staff_lists(random.Random(1), 1000, unaddressed) + [
        f"note {n}" for n in range(2000)
    ]
    spans = find_spans(documents(spark, texts)).filter("kind = 'term'")
    assert sorted(collect_tuples(spans, "doc_id", "start", "end")) == list(
        reference_term_spans(texts)
    )
    # The lists contain 10,000 lines and nearly five million name-email pairs.
    neighbour_pairs, exhaustive_pairs = pair_counts
    assert 0 < neighbour_pairs <= 20_000
    # Only the few names that too often lack their own email are compared with all other emails.
    assert exhaustive_pairs <= 5_000_000 * unaddressed / 5


def test_mentions_match_reference_on_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..-- ++(_\n😀é",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)] + [
        "a@b.c_d@e.f",
        None,
        "",
    ]
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    ]
    actual = collect_tuples(
        find_mentions(documents(spark, texts)), "doc_id", "kind", "start", "end"
    )
    assert sorted(actual) == sorted(expected)
    assert {kind for _, kind, _, _ in actual} == {"email", "ip", "card", "phone"}


@pytest.fixture(scope="module")
def office(spark):
    """Build a corpus where a rare name occurs repeatedly with an email and once without it."""
    email = "jq@clinic.example"
    texts = [
        f"{verb} Quixley at {email} today"
        for verb in ("ask", "call", "see", "tell", "meet")
    ]
    texts += ["Quixley is in today", "ask Mellow at 10.0.0.1 today"]
    texts += ["ask the zebra at 10.0.0.2"] * 20 + ["the zebra is in"]
    texts += ["ask call see tell meet the team, it is in at ten today"] * 400
    return documents(spark, texts)


def test_disclosure_is_mutual_information_over_information_content(office):
    terms = personal_data.revealing_terms(office, find_mentions(office))
    assert dict(collect_tuples(terms, "term", "disclosure")) == {
        "mellow": 1.0,
        "quixley": pytest.approx(1 - log(5 / 6) / log(5 / (428 + 5))),
    }


def test_generalises_or_removes_revealing_terms_ignoring_duplicate_evidence(office):
    texts = dict(collect_tuples(sanitise(office, find_spans(office))))
    assert texts[0] == "ask  at [EMAIL] today"
    assert texts[5] == " is in today"
    assert texts[6] == "ask me* at [IP] today"
    assert texts[7] == "ask the zebra at [IP]"
    assert texts[27] == "the zebra is in"


def test_duplicates_do_not_outweigh_independent_cooccurrences(spark):
    with_email = [f"note {n}: Quixley jq@clinic.example" for n in range(50)]
    without_email = ["Quixley is in", "Quixley is out"]
    unrelated = [f"note {n}" for n in range(100)]
    docs = documents(
        spark,
        with_email
        + without_email
        + unrelated
        + with_email[:1] * 999
        + without_email[:1] * 499,
    )
    terms = personal_data.revealing_terms(docs, find_mentions(docs))
    assert collect_tuples(terms, "term", "support", "disclosure") == [
        ("quixley", 50, pytest.approx(1 - log(50 / 52) / log(50 / (1650 + 50))))
    ]
    assert find_spans(docs).filter("kind = 'term'").count() == 1049 + 501


def test_cooccurrence_ignores_distance_within_document(spark):
    body = "all is well here. " * 100
    letters = [
        f"Dear Quixley, {body}{n} quixley@clinic.example or 10.0.0.1" for n in range(5)
    ]
    # A name found only inside an email address counts as neither an occurrence nor a co-occurrence.
    texts = [*letters, "Quixley is here", "quixley@clinic.example or 10.0.0.1"]
    docs = documents(
        spark, texts + [f"Dear all, is {n} well or here" for n in range(400)]
    )
    terms = personal_data.revealing_terms(docs, find_mentions(docs))
    disclosure = pytest.approx(1 - log(5 / 6) / log(6 / (407 + 6)))
    assert sorted(collect_tuples(terms, "value", "term", "support", "disclosure")) == [
        ("10.0.0.1", "quixley", 5, disclosure),
        ("quixley@clinic.example", "quixley", 5, disclosure),
    ]
    redacted = dict(collect_tuples(sanitise(docs, find_spans(docs))))
    assert redacted[0] == f"Dear , {body}0 [EMAIL] or [IP]"
    assert redacted[5] == " is here"


def test_handles_edge_case_rows(spark):
    long_runs = "9" * 100_000 + " " + "x" * 200_000 + " a@b" + ".c" * 20_000
    repeated_ips = "😀 1.2.3.4\n" * 5000
    rows = [
        None,
        "",
        long_runs,
        repeated_ips,
        "+1 2.3.4.5 6789",
        {"doc_id": 3, "text": repeated_ips},
    ]
    docs = documents(spark, [*rows, {"doc_id": None, "text": "a@b.c"}])
    spans = find_spans(docs)
    assert spans.filter("doc_id = 3").count() == 5000
    # The long word occurs only with the email, so it is a revealing term like any rare name.
    assert sorted(
        collect_tuples(spans.filter("doc_id = 2"), "kind", "start", "end")
    ) == [
        ("email", 300_002, len(long_runs)),
        ("term", 100_001, 300_001),
    ]
    assert sorted(collect_tuples(sanitise(docs, spans))) == [
        (0, ""),
        (1, ""),
        (2, long_runs[:100_001] + " [EMAIL]"),
        *[(3, "😀 [IP]\n" * 5000)] * 2,
        (4, "[PHONE]"),
    ]


def test_empty_input_yields_no_rows(spark):
    docs = documents(spark, [])
    assert sanitise(docs, find_spans(docs)).count() == 0
