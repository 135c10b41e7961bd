"""Tests for valid and malformed listing files. All records and corruptions are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from stowline.plans.listing_import import import_listings
from stowline.sinks.outputs import JobOutput
from stowline.sinks.routing import QUARANTINE
from stowline.sources import listing_files
from stowline.sources.listing_replies import decode_listings
from stowline.sources.tables import LISTING_REPLIES
from tests.builders import write_tree
from tests.listings import reference_catalog
from tests.support import make_df, collect_tuples

NAMES = ["plain", 'a"b', "],[{", "back\\", '\\\\"', "ü,ß", "\\" * 41]


def record(oid, **overrides):
    defaults = {
        "parentoid": "p",
        "name": "n",
        "action": "C",
        "tstamp": "a",
        "objectpolicy": {"a": []},
    }
    return json.dumps({"oid": oid} | defaults | overrides, ensure_ascii=False)


def random_listing(rng, prefix):
    def random_element(index):
        oid = rng.choice([f"{prefix}-{index}"] * 9 + ["shared"])
        record_json = record(
            oid, name=rng.choice(NAMES), tstamp=rng.choice("123x"), isfile=True
        )
        return rng.choice(
            [record_json] * 9 + ["null", "-1.5e3", '"],"', "[[1], {}]", "{}"]
        )

    separator = rng.choice([",", " ,\n  "])
    payload = (
        f" [{separator.join(map(random_element, range(rng.randrange(7))))}]\n".encode()
    )
    offset = rng.randrange(len(payload))
    noise_byte = bytes([rng.choice(b'"[]{},\\x \xff')])
    suffix = payload[offset + rng.randrange(2) :]
    return rng.choice(
        [payload, payload[:offset], payload[:offset] + noise_byte + suffix]
    )


@pytest.mark.parametrize("segment_bytes", [listing_files.SEGMENT_BYTES, 37])
def test_import_matches_sequential_decoder(
    spark, tmp_path, output, monkeypatch, segment_bytes
):
    monkeypatch.setattr(listing_files, "_READ_BYTES", 16)
    rng = random.Random(segment_bytes)
    files = {f"{i}.json": random_listing(rng, i) for i in range(1300)}
    catalog_df = import_listings(
        spark, write_tree(tmp_path / "in", files), output, segment_bytes
    )
    assert collect_tuples(catalog_df) == reference_catalog(files)
    assert 200 < catalog_df.filter("salvaged").count() < catalog_df.count() - 200


def test_invalid_elements_and_malformed_files_are_quarantined_with_positions(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(listing_files, "MAX_ELEMENT_BYTES", 100_000)
    nested_record = record("deep", objectpolicy="*").replace(
        '"*"', "[" * 3000 + "]" * 3000
    )
    listings = {
        "mixed": f"[{record('a')}, 7, {record('huge', name='n' * 100_000)}, {nested_record}]",
        "cut": f"[{record('b')}",
        "joined": f"[{record('c')} {record('lost')}, {record('late')}]",
        "object": record("alone"),
        "nothing": "",
        "none": "[ ]",
    }
    input_dir = write_tree(
        tmp_path / "in", {name: text.encode() for name, text in listings.items()}
    )
    assert collect_tuples(
        import_listings(spark, input_dir, output), "oid", "position", "salvaged"
    ) == [
        ("a", 1, False),
        ("b", 1, True),
        ("c", 1, True),
        ("deep", 4, False),
    ]
    assert collect_tuples(
        JobOutput(spark, output).read(QUARANTINE), "listing", "position", "problem"
    ) == [
        ("cut", 2, "cut_off"),
        ("joined", 2, "bad_syntax"),
        ("joined", 3, "after_error"),
        ("mixed", 2, "bad_record"),
        ("mixed", 3, "too_long"),
        ("nothing", 1, "no_array"),
        ("object", 1, "no_array"),
    ]


def test_import_supports_listings_larger_than_2_gib(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in/huge.json", "w") as file:
        for i in range(2100):
            file.write(f"{',' if i else '['}{record(str(i))}{' ' * 1024**2}")
        file.write("]")
    catalog_df = import_listings(spark, f"{tmp_path}/in", output)
    assert catalog_df.filter("position = int(oid) + 1 and not salvaged").count() == 2100


@pytest.mark.parametrize(
    "long", [{"k" * 50_001: 1}, {"k": "s" * 20_000_001}], ids=["name", "text"]
)
def test_long_field_names_and_strings_are_decoded_without_data_loss(spark, long):
    body = f"[{record('a', **long)}, {json.dumps(long)}, {record('b')}]"
    replies_df = make_df(spark, LISTING_REPLIES, [{"status_code": 200, "body": body}])
    rows = decode_listings(replies_df).collect()
    assert [row.oid for row in rows] == ["a", None, "b"]
    assert json.loads(rows[1].raw) == long
