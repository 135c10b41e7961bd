"""Tests for JSON that exceeds the nesting depth or length limits of standard parsers."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from stowline.functions import deepjson, jsontext, policy
from stowline.operators.policy_service import parse_replies
from stowline.sources.listing_replies import decode_listings
from stowline.sources.tables import LISTING_REPLIES, POLICY_REPLIES
from tests.support import evaluate, make_df, collect_tuples

OWNER_RULE = '{"f":"if","a":[{"f":"contains","a":[{"v":"email"},{"v":"a]\\"{"}]},{"f":"yield-all"}]}'


def make_nested_policy(depth):
    requirements = '{"f":"and","a":[' * depth + OWNER_RULE + "]}" * depth
    return f'{{"label":"deep","requirements":{requirements}}}'


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_deep_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(0)
    tokens = [
        *'[]{},:=; "\n\\-.e',
        '"k"',
        '"k":',
        "0",
        "12",
        "null",
        "true",
        "[]",
        "{}",
    ]
    valid_json = '{"k":[1,{"k":null,"\\u00e9\\"":-0.5e3},[],"[:"] , "l" : {}}'
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20_000)]
    # Deliberately corrupt valid JSON with an insertion, replacement or deletion at each position.
    for i in range(len(valid_json)):
        texts += [
            valid_json[:i] + token + valid_json[i + n :]
            for token in ("", *tokens)
            for n in (0, 1)
        ]
    results = evaluate(spark, deepjson.is_valid(col("x")), texts)
    assert [
        text for text, is_valid in zip(texts, results) if is_valid != is_json(text)
    ] == []


def test_deeply_nested_policy_is_valid_unless_corrupted(spark):
    policy_json = make_nested_policy(6000)
    texts = [
        policy_json,
        policy_json[:-1],
        policy_json + "]",
        policy_json.replace("]}]}", "}]]}", 1),
        policy_json + " 1",
    ]
    assert evaluate(spark, jsontext.is_json("x"), texts) == [True] + [False] * 4
    owners = [
        tuple(result.values())
        for result in evaluate(spark, policy.ownership("x"), texts)
    ]
    assert owners == [(True, 'a]"{')] + [(False, None)] * 4


def test_record_exceeding_parser_limits_preserves_other_records_and_raw_text(spark):
    def make_record(oid, objectpolicy):
        fields = f'"name":"n","objectpolicy":{objectpolicy},"oid":{oid},"parentoid":"p"'
        return f'{{"action":"C",{fields},"tstamp":"1"}}'

    oversized_policy = f"[{make_nested_policy(600)},{'9' * 2000}]"
    records = [
        make_record('"plain"', "{}"),
        make_record('"extreme"', oversized_policy),
        make_record(7, oversized_policy),
    ]
    reply = {"call_id": 1, "status_code": 200, "body": f"[{','.join(records)}]"}
    decoded = (
        decode_listings(make_df(spark, LISTING_REPLIES, [reply]))
        .orderBy("position")
        .collect()
    )
    expected = [("ok", "plain"), ("ok", "extreme"), ("bad_record", None)]
    assert [(row.status, row.oid) for row in decoded] == expected
    assert json.loads(decoded[2].raw) == json.loads(records[2])


def test_parse_replies_preserves_deeply_nested_policy(spark):
    reply = {
        "status_code": 200,
        "body": f'{{"lisp":"()","objectpolicy":{make_nested_policy(600)}}}',
    }
    replies_df = parse_replies(make_df(spark, POLICY_REPLIES, [reply]))
    ((label, policy_json),) = collect_tuples(replies_df, "policy_label", "objectpolicy")
    assert (label, json.loads(policy_json)) == (
        "deep",
        json.loads(make_nested_policy(600)),
    )
