"""Tests for column expressions against known values and Python's standard library."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, lit

from stowline.functions import identifiers, jsontext, paths, times
from stowline.functions.mime import mime_type
from stowline.functions.sizes import parse_size, size_bytes
from stowline.functions.text import readable_number, trimmed
from tests.support import evaluate


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases, data_type="string"):
        results = evaluate(spark, column_fn(col("x")), list(cases), data_type)
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_readable_number_parses_only_ascii_digits(check):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "٤", "9" * 19, None]
    )
    check(readable_number, {"007": 7, "9" * 18: 10**18 - 1} | invalid_cases)


def test_trimmed_strips_only_control_characters_and_ascii_spaces(check):
    check(trimmed, {"\x00\t a b\r\n": "a b", "\xa0a": "\xa0a", " ": "", None: None})


def test_size_parsing_is_consistent_between_settings_and_columns(check):
    standard_cases = {"4G": 2**32, "1TB": 10**12, "4B": 4}
    misparsed_cases = {"4KiB": 4, "1.5G": 2**30, "4g": 0, "-7": -7, "G": 0}
    check(size_bytes, standard_cases | misparsed_cases | {"8E": None, "9" * 20: None})
    assert {
        text: parse_size(text) for text in standard_cases | misparsed_cases
    } == standard_cases | misparsed_cases


def test_joiner_size_parsing_rejects_byte_suffix(check):
    check(
        lambda x: size_bytes(x, as_joiner=True),
        {"4B": -1, "4KiB": 4096, "4KB": 4000, "4g": -1},
    )


def test_piece_names_use_base_26_encoding(check):
    names = {
        1: "filepart_aaa",
        29: "filepart_abc",
        677: "filepart_baa",
        17_576: "filepart_zzz",
    }
    check(identifiers.piece_name, names, "bigint")
    check(identifiers.piece_number, {name: number for number, name in names.items()})


def test_derived_oids_are_valid_and_distinguish_segment_boundaries(spark):
    names = [
        ["a", "b"],
        ["a/b"],
        ["ab"],
        ["a", "b", ""],
        [],
        *([str(n)] for n in range(500)),
    ]
    oids = evaluate(spark, identifiers.derive_oid("x"), names * 2, "array<string>")
    assert oids[: len(names)] == oids[len(names) :]
    assert len(set(oids)) == len(names)
    assert all(len(oid) == 16 and oid.isalnum() and oid.isascii() for oid in oids)


def test_timestamps_preserve_nanosecond_precision(check):
    invalid_cases = dict.fromkeys(
        ["8" + "0" * 15, "0x1", "-1", "1\n", "", "0" * 17, None]
    )
    check(
        times.tstamp_nanos,
        {"7FFFFFFFFFFFFFFF": 2**63 - 1, "0": 0, "aB": 171} | invalid_cases,
    )


def test_days_and_hours_are_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(times.utc_day, {before_epoch: date(1969, 12, 31)}, "timestamp")
    check(
        times.utc_hour,
        {before_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC)},
        "timestamp",
    )


def test_segments_drop_only_empty_names_and_single_dots(check):
    check(
        paths.segments,
        {"./a// b /../c/": ["a", " b ", "..", "c"], ".": [], "/": [], None: []},
    )


def test_parent_segments_cannot_traverse_above_root(check):
    cases = {"a/b/../c": ["a", "c"], "a/..": [], "a/../../a": None}
    check(lambda x: paths.resolve_parent_segments(paths.segments(x)), cases)


def test_dot_segments_are_removed_as_in_rfc_3986(check):
    cases = {
        "/a/b/c/./../../g": "/a/g",
        "/b/c/../../../g": "/g",
        "/b/c/..": "/b/",
        "/b/c/.": "/b/c/",
        "/b/c/..g/g.": "/b/c/..g/g.",
        "/a//../b": "/a/b",
        "/a//b": "/a//b",
        "/..": "/",
    }
    check(paths.remove_dot_segments, cases)


def test_percent_encoding_matches_urllib(check):
    texts = ["".join(map(chr, range(128))), "%2F+%2B", "é/図面 📁"]
    check(
        paths.percent_encode,
        {text: quote(text, safe="/:@!$&'()*+,;=") for text in texts},
    )


def test_json_validation_is_strict(check):
    # The malformed documents are synthetic test data.
    trailing_content = ["{} x", "1] [", "1,2", "1,4]"]
    malformed = [
        *trailing_content,
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '"\t"',
        "/**/1",
        "",
        None,
    ]
    valid = [" {} ", "null", '"x"', "-1e400", '{"a": 1, "a": 2}']
    check(
        jsontext.is_json, dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    )


def test_compact_and_drop_null_fields_preserve_string_literals(spark):
    special_chars = ' \\":null, } "\\'
    with_nulls = {
        "a": None,
        special_chars: [None, {"b": None, "c": special_chars, "d": None}],
        "e": {"f": None},
    }
    without_nulls = {special_chars: [None, {"c": special_chars}], "e": {}}
    large_doc = {"text": '" \\' * 100_000}
    texts = [
        json.dumps(with_nulls, indent=2),
        json.dumps(large_doc),
        " 1.000000000000000000000001 ",
    ]
    expected = [
        json.dumps(doc, separators=(",", ":"))
        for doc in (with_nulls, without_nulls, large_doc)
    ]

    compacted = jsontext.compact("x")
    assert evaluate(spark, compacted, texts) == [
        expected[0],
        expected[2],
        texts[2].strip(),
    ]
    assert (
        evaluate(spark, jsontext.drop_null_fields(compacted), texts[:2]) == expected[1:]
    )


def test_equivalent_objects_have_same_canonical_form(spark):
    texts = [
        '{"b": [1, 2], "a": "\\u0041"}',
        '{"a":"A","b":[1,2]}',
        '{"a":"A","b":[2,1]}',
        "[]",
    ]
    canonical, equivalent, reordered, non_object = evaluate(
        spark, jsontext.canonicalize_object("x"), texts
    )
    assert canonical == equivalent != reordered
    assert non_object is None


def test_merge_objects_handles_empty_objects(check):
    cases = {"{}": '{"a":"}"}', '{"b":{}}': '{"a":"}","b":{}}'}
    check(lambda x: jsontext.merge_objects(lit('{"a":"}"}'), x), cases)


def test_mime_type_prefers_content_over_file_extension(check):
    cases = {
        b"%PDF-1.4": "application/pdf",
        b"%PDF": "text/csv",
        b"": "text/csv",
        None: "text/csv",
    }
    check(lambda x: mime_type(x, lit("a.tar.CSV")), cases, "binary")
    fallback_cases = dict.fromkeys(
        ["csv", "a.csv ", "a.", None], "application/octet-stream"
    )
    check(lambda x: mime_type(lit(b""), x), fallback_cases)
