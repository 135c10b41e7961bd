"""Tests for access rights and policies. All identities and malformed policies are synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from stowline.functions import policy
from stowline.operators.access import AccessMatrix
from stowline.operators.conversion import read_banners, with_converted_policies
from stowline.operators.events import get_live_objects
from stowline.operators.permissions import permission_document, with_permissions
from stowline.operators.policy_service import with_logged_policies
from stowline.queries.policies import (
    check_uploader_rights,
    convert_acm_to_policy,
    count_rights_by_user,
    evaluate_effective_access,
)
from stowline.queries.sql import expected_sql
from stowline.sources.tables import MARKING_BANNERS, PRINCIPAL_MAP, STORE_USERS
from tests.support import evaluate, make_df, run_sql, collect_tuples


def make_call_node(function, *arguments):
    return {
        "f": function,
        "a": [{"v": arg} if isinstance(arg, str) else arg for arg in arguments],
    }


def make_policy_json(requirements):
    return json.dumps({"label": "rule", "requirements": requirements})


ALL = {"f": "yield-all"}
ANN, BOB = (make_call_node("contains", "email", name) for name in ("ann", "bob"))


def test_owner_is_extracted_from_condition_preceding_full_grant(spark):
    cases = {
        make_policy_json(
            make_call_node("if", ANN, make_call_node("yield", *"CRUDPX"))
        ): "ann",
        make_policy_json(
            make_call_node(
                "if",
                make_call_node("or", make_call_node("contains", "email"), BOB, ANN),
                ALL,
            )
        ): "bob",
        make_policy_json(
            make_call_node(
                "or",
                make_call_node("if", BOB, make_call_node("yield", "R")),
                make_call_node("if", ANN, ALL),
            )
        ): "ann",
        make_policy_json(
            make_call_node(
                "if", make_call_node("and", ANN, make_call_node("if", BOB, ALL)), ALL
            )
        ): "bob",
        make_policy_json(
            make_call_node("if", ANN, make_call_node("yield", *"CRUDXX"))
        ): None,
        make_policy_json(make_call_node("if", ANN, make_call_node("yield-all"))): None,
        make_policy_json(
            make_call_node("or", ANN, make_call_node("and", ALL, BOB))
        ): None,
        make_policy_json(make_call_node("if", make_call_node(None, ANN), ALL)): None,
        make_policy_json(
            make_call_node("if", make_call_node("contains", "email", ANN), ALL)
        ): None,
        make_policy_json(make_call_node("owner-full-ro-all", "email", "ann")): None,
    }
    actual = evaluate(spark, policy.ownership("x"), list(cases))
    assert actual == [{"well_formed": True, "owner": owner} for owner in cases.values()]


def test_malformed_policies_have_no_nodes(spark):
    valid_node = make_call_node("if", ANN, ALL)
    malformed_policies = [
        json.dumps({"requirements": valid_node}),
        make_policy_json(valid_node)[:-1],
        make_policy_json(make_call_node("if", ANN, ALL, {"v": 4})),
        make_policy_json(make_call_node("if", ANN, ALL, None)),
        make_policy_json(valid_node | {"weight": float("nan")}),
        make_policy_json(None),
        "[]",
        None,
    ]
    assert evaluate(spark, policy.nodes_of("x"), malformed_policies) == [None] * len(
        malformed_policies
    )


def test_parses_deeply_nested_policies_and_unpaired_surrogates(spark):
    nested_json = (
        '{"f": "and", "a": [' * 400
        + json.dumps(make_call_node("if", ANN, ALL))
        + "]}" * 400
    )
    surrogate_policy = make_policy_json(
        make_call_node(
            "if", make_call_node("contains", "email", "a" + chr(0xD83D)), ALL
        )
    )
    owners = evaluate(
        spark,
        policy.ownership("x").owner,
        [make_policy_json(None).replace("null", nested_json), surrogate_policy],
    )
    assert owners == ["ann", "a?"]


def test_converts_unix_modes_to_allow_lists(spark):
    modes = ["rw-r--r--", "-rw-rw----", "drwsr-x-w-", "frw-r--r--", "-rw-r--r--h", None]
    files = make_df(
        spark,
        "id int, file_owner string, file_group string, file_permissions string",
        [(n, " kim ", "staff", mode) for n, mode in enumerate(modes)]
        + [(6, "", None, modes[0])],
    )
    principal_map = make_df(spark, PRINCIPAL_MAP, [("kim", "user/kim"), ("staff", "")])
    permissions_df = with_permissions(files, principal_map, everyone="group/all")
    assert collect_tuples(permissions_df, "id", "readers", "writers") == [
        (0, ["group/all", "staff", "user/kim"], ["user/kim"]),
        (1, ["staff", "user/kim"], ["staff", "user/kim"]),
        (2, ["staff"], ["group/all"]),
        (3, None, None),
        (4, None, None),
        (5, None, None),
        (6, ["group/all"], []),
    ]
    (document,) = permissions_df.filter("id = 6").select(permission_document()).first()
    empty_allow_lists = {
        action: {"allow": []} for action in ("create", "update", "delete")
    }
    assert json.loads(document) == empty_allow_lists | {
        "read": {"allow": ["group/all"]}
    }


def test_conversion_matches_policy_service_and_covers_failed_replies(spark, sample):
    files = with_permissions(
        sample.source_files.drop("content").distinct(), sample.principal_map
    )
    converted_by_id = {
        row.file_id: row
        for row in convert_acm_to_policy(spark, sample.folder).collect()
    }
    outcomes = Counter()
    for reply in with_logged_policies(files, sample.policy_replies).collect():
        converted = converted_by_id[reply.file_id]
        outcomes[reply.policy_outcome, converted.outcome] += 1
        if reply.policy_outcome == "ok":
            converted_policy, logged_policy = (
                json.loads(row.objectpolicy) for row in (converted, reply)
            )
            assert converted_policy["requirements"] == logged_policy["requirements"]
            assert converted.lisp == reply.lisp
        if reply.security is not None:
            assert json.loads(converted.security) == json.loads(reply.security)
    rejections = {(reason, reason) for reason in ("bad_permissions", "bad_acm")}
    assert set(outcomes) == rejections | {
        ("ok", "ok"),
        ("no_reply", "ok"),
        ("bad_reply", "ok"),
    }


def test_conversion_escapes_principals_and_rejects_unknown_markings(spark):
    markings = [
        '{"classif": "OPEN"}',
        '{"classif": "open"}',
        '{"classif": 4}',
        "[]",
        None,
    ]
    rows = [(n, acm, True, ['a"%s\\'], []) for n, acm in enumerate(markings)]
    schema = "id int, acm string, valid boolean, readers array<string>, writers array<string>"
    banner_rows = [
        ("OPEN", ("ALL", "#fff", "#000")),
        ("open", ("NO COLOURS", None, None)),
        ("x", None),
    ]
    banners = read_banners(make_df(spark, MARKING_BANNERS, banner_rows))
    converted_df = with_converted_policies(make_df(spark, schema, rows), banners)
    valid_row, *rejected_rows = converted_df.orderBy("id").collect()
    read_rule = make_call_node(
        "if",
        make_call_node("or", make_call_node("contains", "share", 'a"%s\\')),
        make_call_node("yield", "R"),
    )
    expected = make_call_node(
        "if", make_call_node("or"), make_call_node("yield", *"CRUD"), read_rule
    )
    assert json.loads(valid_row.objectpolicy)["requirements"] == expected
    assert valid_row.security_label == json.loads(valid_row.security)["label"] == "ALL"
    assert [row.policy_outcome for row in rejected_rows] == ["unknown_marking"] * 2 + [
        "bad_acm"
    ] * 2
    assert all(row.objectpolicy is None for row in rejected_rows)


def get_user_attributes(profile, principals):
    fields = {
        entry.key: entry.value or [] for entry in profile or [] if entry and entry.key
    }
    fields["share"] = principals
    attributes = {
        (key, value)
        for key, values in fields.items()
        for value in values
        if value is not None
    }
    return frozenset(attributes | {(key, None) for key, _ in attributes})


def evaluate_policy_node(node, traits):
    """Return the granted rights, or None if unsatisfied. Raise KeyError for an unknown function."""
    values = [argument.get("v") for argument in node.get("a") or []]
    results = [
        evaluate_policy_node(argument, traits) for argument in node.get("a") or []
    ]
    satisfied = [result for result in results if result is not None]
    first, second, third, *_ = *results, None, None, None
    matches = any(
        (values[0], value) in traits for value in values[1:] if value is not None
    )
    return {
        None: None,
        "contains": set() if matches else None,
        "tells": set() if all((field, None) in traits for field in values) else None,
        "yield": set(values),
        "yield-all": set("CRUDXP"),
        "owner-full-ro-all": set("CRUDXP" if matches else "RX"),
        "if": third if first is None else second,
        "and": set().union(*satisfied) if satisfied == results else None,
        "or": set().union(*satisfied) if satisfied else None,
        "not": set() if first is None else None,
    }[node.get("f")]


@cache
def rights_under(policy_text, traits):
    try:
        granted = policy_text and evaluate_policy_node(
            json.loads(policy_text)["requirements"], traits
        )
    except KeyError:
        return ""
    return "".join(right for right in "CRUDXP" if right in (granted or ()))


class BruteForceEvaluator:
    """Reference implementation that evaluates each (user, object) pair individually."""

    def __init__(self, tables):
        shares = defaultdict(list)
        for row in tables.user_shares.collect():
            shares[row.user_dn].append(row.principal)
        profiles = tables.store_users.collect()
        self.users = {
            user: get_user_attributes(profile, shares[user])
            for user, profile in profiles
        }
        validation_rows = run_sql(
            expected_sql("policy_owner"), tables.folder
        ).to_pylist()
        well_formed_oids = {row["oid"] for row in validation_rows if row["well_formed"]}
        self.policies = {
            row.oid: row.objectpolicy if row.oid in well_formed_oids else None
            for row in get_live_objects(tables.store_events).collect()
        }

    def rights(self, user, oid):
        return rights_under(self.policies.get(oid), self.users[user])


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_audiences_cover_full_access_matrix(request, spark, source):
    tables = request.getfixturevalue(source)
    reference = BruteForceEvaluator(tables)
    audiences = defaultdict(dict)
    for row in evaluate_effective_access(spark, tables.folder).collect():
        attributes = frozenset(
            (entry["field"], entry.get("value")) for entry in json.loads(row.audience)
        )
        assert audiences[row.oid].setdefault(attributes, row) is row
    assert audiences.keys() == reference.policies.keys()

    for oid, rows in audiences.items():
        policy_attributes = frozenset().union(*rows)
        user_counts = Counter(
            policy_attributes & attributes for attributes in reference.users.values()
        )
        assert user_counts == {
            attributes: row.users for attributes, row in rows.items()
        }
        for user, attributes in reference.users.items():
            row = rows[policy_attributes & attributes]
            assert row.rights == reference.rights(user, oid)
            assert row.user_dn in (None, user)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_counts_by_user_match_brute_force(request, spark, source):
    tables = request.getfixturevalue(source)
    reference = BruteForceEvaluator(tables)
    user_rights = (
        (user, reference.rights(user, oid))
        for user in reference.users
        for oid in reference.policies
    )
    expected = sorted(
        (*key, object_count) for key, object_count in Counter(user_rights).items()
    )
    assert (
        sorted(collect_tuples(count_rights_by_user(spark, tables.folder))) == expected
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_uploader_rights_come_from_deepest_existing_folder(request, spark, source):
    tables = request.getfixturevalue(source)
    reference = BruteForceEvaluator(tables)
    resolved_paths = run_sql(
        expected_sql("resolve_existing_folders"), tables.folder
    ).to_pylist()
    results = check_uploader_rights(spark, tables.folder).collect()
    deepest_folders = sorted(
        (path["file_id"], path["deepest_oid"]) for path in resolved_paths
    )
    assert sorted((row.file_id, row.folder_oid) for row in results) == deepest_folders
    for row in results:
        assert row.rights == reference.rights(row.user_dn, row.folder_oid)
        assert row.may_create == ("C" in row.rights)


def test_single_user_audience_includes_user_dn(spark):
    policy_text = make_policy_json(
        make_call_node(
            "if",
            ANN,
            ALL,
            make_call_node(
                "if",
                make_call_node("true"),
                make_call_node("yield", "R"),
                make_call_node("false"),
            ),
        )
    )
    objects = make_df(spark, "oid string, objectpolicy string", [("o", policy_text)])
    profiles = [(name, [("email", [name])]) for name in ("ann", "bob", "cy")]
    access_df = AccessMatrix(objects, make_df(spark, STORE_USERS, profiles)).by_object()
    assert collect_tuples(access_df, "user_dn", "users", "rights") == [
        ("ann", 1, "CRUDXP"),
        (None, 2, "R"),
    ]


def get_broadcast_columns(spark, capsys, view):
    """Return the columns an AccessMatrix view broadcasts, given few users and many policies."""
    policies = [
        (
            f"o{n}",
            make_policy_json(
                make_call_node("if", make_call_node("contains", "org", f"g{n}"), ALL)
            ),
        )
        for n in range(400)
    ]
    profiles = [
        (f"u{n}", [("org", [f"g{n + offset}" for offset in range(30)])])
        for n in range(5)
    ]
    objects = make_df(spark, "oid string, objectpolicy string", policies)
    df = view(AccessMatrix(objects, make_df(spark, STORE_USERS, profiles)))
    assert df.collect()
    df.explain("formatted")
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput .*", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))


def test_rights_by_user_do_not_broadcast_user_attributes(spark, capsys):
    assert "held" not in get_broadcast_columns(spark, capsys, AccessMatrix.by_user)


def test_rights_by_object_do_not_broadcast_attributes_or_intermediate_results(
    spark, capsys
):
    assert not {"held", "so_far"} & get_broadcast_columns(
        spark, capsys, AccessMatrix.by_object
    )
