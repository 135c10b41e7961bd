"""Generators for small input tables with a high rate of edge cases and invalid data.

All names, identities and malformed strings are synthetic. Values are sampled from small pools,
so ties, duplicates, cycles and dangling references are common.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

START = datetime(2024, 3, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

LOCAL_ROOT, REMOTE_ROOT = "L" * 16, "R" * 16
BANNER = '{"label": "OPEN", "foreground": "#fff", "background": "#000"}'
HOMES = ["intake@ops.example", "ann", "a/b", "up", ""]
EDGE_CASE_NAMES = ["a/b", "..", "", " ", "é%"]
FOLDER_NAMES = [
    "a",
    "a",
    "b",
    "A",
    "2024",
    *EDGE_CASE_NAMES,
    "f.csv",
    "imports",
    "mirror",
]
PLAIN_FILE_NAMES = ["f.csv", "f.csv", ".json", "x.json.gz", "a", "..."]
FILE_NAMES = [*PLAIN_FILE_NAMES, "a/f.csv", 'q"\n.PDF', "..", "é" * 130]
PIECE_NAMES = ["filepart_aaa", "filepart_aab", "filepart_aac", "filepart_zzz"]
MESSY_PATHS = ["./a//b", "/a/b/", "a/../b", "../../../../..", " /é%"]
PATHS = ["", "a/", "a/", *MESSY_PATHS, "inbox/", "inbox/up/ann", None]
SHORT_CONTENTS = [b"", b"x,y\n", b"%PDF-1", b"\x1f\x8b\x08", b"\xff\xd8"]
CONTENTS = [*SHORT_CONTENTS, b"k" * 1024, bytes(range(256)) * 8, b"m" * 2049]
NUMBERS = [
    "0",
    "4",
    "1024",
    "2048",
    "2049",
    "007",
    "-4",
    "4\n",
    " 4",
    "٤",
    "",
    "9" * 19,
    None,
]
USUAL_MODES = ["rw-r-----", "-rwxrw-r--"]
MODES = [
    *USUAL_MODES,
    "drws-w--wx",
    "lrwxrwxrwx",
    "rw-r--r--\n",
    "---------",
    "rw-",
    None,
]
OWNERS = ["ann", " ann\t", "bob", "staff", "ghost", "", " ", None]
PRINCIPALS = {
    "ann": "user/ann",
    "user/ann": "twice",
    "bob": "",
    "ghost": None,
    "group/_everyone": "group/all",
}
MARKINGS = [
    '{"classif":"OPEN","v":[1,2]}',
    '{ "v": [1, 2], "classif": "OP\\u0045N" }',
    '{"classif":"OPEN","v":[2,1]}',
]
INVALID_JSON_OBJECTS = [
    '{"a":1} x',
    "{'a':1}",
    '{"a":',
    "[]",
    '"text"',
    "null",
    "",
    None,
]
STATUS_CODES = [200, 200, 201, 299, 300, 199, 503, None]


def _random_delay(rng: random.Random) -> timedelta:
    """Return a random delay, biased toward the boundaries of the one-hour window."""
    boundary_delays = [timedelta(0), TICK, HOUR / 2, HOUR, HOUR + TICK, -TICK]
    return rng.choice([*boundary_delays, 200 * HOUR, -90 * HOUR])


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice([0, 3, 7, 10, 14, 17, 21, 25])
    return START + timedelta(days=day, hours=rng.randrange(3))


def _random_content(rng: random.Random) -> bytes | None:
    return rng.choice([*CONTENTS, *CONTENTS, None, b"z" * 100_000])


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_policy_node(rng: random.Random, depth: int) -> object:
    def literals(*texts: str) -> list[dict]:
        return [{"v": text} for text in texts]

    operands = literals(
        rng.choice(["email", "role"]), rng.choice([*HOMES, "clerk", "chief"])
    )
    leaves = [
        *[{"f": "contains", "a": operands}] * 6,
        *[{"f": "yield-all"}] * 3,
        {"f": "contains", "a": operands + literals("chief")},
        {"f": "contains", "a": operands[:1]},
        {"f": "tells", "a": literals(rng.choice(["role", "uid"]))},
        {"f": "owner-full-ro-all", "a": operands},
        {
            "f": "yield-all",
            "a": rng.choice([[], None]),
            "v": rng.choice([None, None, "x"]),
        },
        {"f": "yield", "a": literals(*rng.sample("CRUDXP", rng.choice([1, 5, 6, 6])))},
        {
            "f": "yield",
            "a": [*literals(*"CRUDX"), rng.choice([{"v": "X"}, {"v": "P", "a": []}])],
        },
    ]
    if rng.random() < 0.01:
        return rng.choice(
            [None, 4, [], {"v": 4}, {"f": True}, {"a": {}}, {"f": "unheard-of"}]
        )
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(leaves)
    function = rng.choice(
        ["if", "if", "if", "or", "or", "and", "not", "contains", None]
    )
    num_args = rng.choice([0, 2, 2, 3, 3])
    return {
        "f": function,
        "a": [_random_policy_node(rng, depth - 1) for _ in range(num_args)],
    }


def _random_policy(rng: random.Random) -> str:
    document = {
        "label": rng.choice(["rule"] * 15 + [7, None]),
        "requirements": _random_policy_node(rng, 3),
    }
    text = json.dumps(document, indent=rng.choice([None, 1]))
    return rng.choice([text] * 20 + [text[:-3], text + "}", "[]"])


def _generate_events(rng: random.Random) -> list[dict]:
    policies = [_random_policy(rng) for _ in range(120)]
    # The local root is its own ancestor (a cycle), and the remote root is nested under it.
    base_folders = [
        ("home", LOCAL_ROOT, "intake@ops.example"),
        ("imports", "home", "imports"),
        ("current", "imports", "current"),
        ("inbox", "current", "inbox"),
        (LOCAL_ROOT, "inbox", "up"),
        ("ann", LOCAL_ROOT, "ann"),
        (REMOTE_ROOT, "ann", "far"),
        ("far-home", REMOTE_ROOT, "ann"),
        ("mirror", "far-home", "mirror"),
        ("split", "current", "big.bin"),
    ]
    folder_oids = [oid for oid, _, _ in base_folders] + ["current", "mirror"] * 6
    folder_oids += [f"d{n}" for n in range(40)]

    def make_event(oid: str | None, parent: str, name: str, is_file: bool) -> dict:
        event_time = _random_timestamp(rng)
        nanos = int(event_time.timestamp()) * 10**9 + rng.choice([0, 0, 1, 999])
        content = rng.choice(CONTENTS[:3])
        digest = hashlib.sha256(content).hexdigest()
        folder_flags = [(None, None), (False, False), (True, True)]
        isfile, isdir = rng.choice(
            [(True, None), (True, False)] if is_file else folder_flags
        )
        return {
            "oid": oid,
            "parentoid": parent,
            "name": name,
            "action": "C",
            "tstamp": rng.choice([f"{nanos:x}", f"{nanos:X}"]),
            "size": rng.choice(
                [len(content), len(content), 100, 1999, 2000, 5000, -1, None]
            ),
            "mimetype": rng.choice(["text/csv", "application/pdf", None]),
            "objectpolicy": rng.choice(policies),
            "originalobjectpolicy": rng.choice(["", "old", None]),
            "security": rng.choice([json.loads(BANNER), {"label": "HALF"}, None]),
            "custom": rng.choice(
                ['{ "a b": [1, null], "c": "\\" ," }', *INVALID_JSON_OBJECTS]
            ),
            "policy": rng.choice(
                [list("CRUDXP"), list("RRC"), ["R", None], ["C", "r"], [], None]
            ),
            "isfile": isfile,
            "isdir": isdir,
            "sha256plain": rng.choice([digest, digest.upper(), None]),
            "arrived_at": event_time + _random_delay(rng),
        }

    def perturb(row: dict) -> dict:
        bad_tstamps = [
            None,
            "",
            "0",
            "65e2202a",
            "0x17",
            "8" + "0" * 15,
            row["tstamp"] + "\n",
            "-1",
        ]
        return row | {
            "oid": rng.choice([row["oid"]] * 30 + [None]),
            "action": rng.choice("CCCCCUUUUDPRc"),
            "tstamp": rng.choice([row["tstamp"]] * 90 + bad_tstamps),
        }

    rows = [make_event(*folder, is_file=False) for folder in base_folders]
    rows += [
        make_event(f"p{n}", "split", name, is_file=True)
        for n, name in enumerate(PIECE_NAMES)
    ]
    for _ in range(70):
        location = rng.choice([*folder_oids, "lost"]), rng.choice(FOLDER_NAMES)
        rows.append(
            perturb(make_event(f"d{rng.randrange(40)}", *location, rng.random() < 0.05))
        )
    for _ in range(600):
        location = rng.choice(folder_oids), rng.choice(FILE_NAMES + PIECE_NAMES)
        rows.append(
            perturb(make_event(f"f{rng.randrange(300)}", *location, is_file=True))
        )
    rng.shuffle(rows)
    return _with_duplicates(
        rng, [row | {"event_id": index} for index, row in enumerate(rows)]
    )


def _generate_blobs(rng: random.Random) -> list[dict]:
    blobs = [
        {"oid": f"f{n}", "content": rng.choice([*CONTENTS[:3], None])}
        for n in range(20, 320)
    ]
    return blobs + [
        {"oid": f"p{n}", "content": b"piece %d" % n} for n in range(len(PIECE_NAMES))
    ]


def _users(rng: random.Random) -> list[dict]:
    def make_entry() -> dict | None:
        values = rng.choices([*HOMES, "clerk", "chief", None], k=rng.randrange(4))
        entry = {"key": rng.choice(["email", "uid", "role", None]), "value": values}
        return rng.choice([entry] * 8 + [entry | {"value": None}, None])

    default = [{"key": "email", "value": [HOMES[0]]}, {"key": "uid", "value": ["ann"]}]
    profiles = [default, default, None, []] + [
        [make_entry() for _ in range(6)] for _ in range(20)
    ]
    return [
        {"user_dn": f"u{n}", "profile": profile} for n, profile in enumerate(profiles)
    ]


def _random_user(rng: random.Random) -> str | None:
    other_users = [f"u{rng.randrange(26)}" for _ in range(2)]
    return rng.choice(["u0", "u0", "u0", "u1", *other_users, None])


def _targets(rng: random.Random) -> list[dict]:
    sizes = [
        "4G",
        "1TB",
        "4KiB",
        "1.5K",
        "4g",
        "-5",
        "+1024",
        "B",
        "9EB",
        "9E",
        "9" * 20,
        "1B",
        "",
    ]
    documents = [
        BANNER,
        '{"label": "x", "foreground": 1, "background": "y"}',
        *INVALID_JSON_OBJECTS,
    ]

    def make_override() -> dict | None:
        fields = {
            "objectpolicy": rng.choice(documents),
            "security": rng.choice(documents),
        }
        return rng.choice([fields, fields, None])

    defaults = {
        "piece_size": "1K",
        "max_size": "1TB",
        "objectpolicy": '{"label": "default"}',
    }
    local = {
        "target": "local",
        "namespace_oid": LOCAL_ROOT,
        "user_field": "email",
        "folder_prefix": "./imports//current/",
        "root_url": "https://one.example//",
        "security": BANNER,
        "originalobjectpolicy": "",
        "user_override": {
            "objectpolicy": "{}",
            "originalobjectpolicy": "home",
            "security": "",
        },
        "prefix_override": {"originalobjectpolicy": "prefix"},
    }
    remote = {
        "target": "remote",
        "namespace_oid": REMOTE_ROOT,
        "user_field": "uid",
        "folder_prefix": "mirror",
        "root_url": "https://two.example",
        "custom": '{"tier": 2}',
    }
    random_targets = [
        {
            "target": f"t{n}",
            "namespace_oid": rng.choice([LOCAL_ROOT, "d1", "nowhere"]),
            "user_field": rng.choice(["email", "role", "badge"]),
            "piece_size": piece_size,
            "max_size": rng.choice(sizes + ["1TB"] * 9),
            "root_url": rng.choice(
                ["https://x.example/", "https://x.example", "no url", ""]
            ),
            "objectpolicy": rng.choice(documents[:-1]),
            "security": rng.choice(documents),
            "custom": rng.choice(documents),
            "user_override": make_override(),
            "prefix_override": make_override(),
        }
        for n, piece_size in enumerate(sizes)
    ]
    return [defaults | local, defaults | remote, *random_targets]


def _generate_source_files(rng: random.Random) -> list[dict]:
    rows = [
        {
            "file_id": file_id,
            "origin": rng.choice(["disk", "disk", "ftp"]),
            "user_dn": _random_user(rng),
            "absolute_path": rng.choice(["/mnt/", "", None]),
            "path": rng.choice(PATHS),
            "filename": rng.choice([*FILE_NAMES, ".", "", None]),
            "file_owner": rng.choice(OWNERS),
            "file_group": rng.choice(OWNERS),
            "file_permissions": rng.choice(MODES + USUAL_MODES * 3),
            "file_size": rng.choice(NUMBERS),
            "modified_at": rng.choice([START, None]),
            "listed_at": _random_timestamp(rng),
            "acm": rng.choice(MARKINGS * 8 + INVALID_JSON_OBJECTS),
            "content": _random_content(rng),
        }
        for file_id in range(-5, 300)
    ]
    return _with_duplicates(rng, rows)


def _generate_bucket_objects(rng: random.Random) -> list[dict]:
    def make_version(object_id: int) -> dict:
        content = _random_content(rng)
        large_sizes = [
            str(2**32),
            str(2**32 + 1),
            str(2**33),
            str(10**12 - 1),
            str(10**12),
            "9" * 18,
        ]
        return {
            "object_id": object_id,
            "bucket": rng.choice("xyz"),
            "object_key": (rng.choice(PATHS) or "")
            + rng.choice([*PLAIN_FILE_NAMES, ""]),
            "etag": rng.choice([str(object_id), None]),
            "is_latest": rng.choice(["true", "false", "FaLsE", "no", None]),
            "last_modified": rng.choice(NUMBERS),
            "length": rng.choice(
                [str(len(content or b""))] * 30 + NUMBERS + large_sizes
            ),
            "user_dn": _random_user(rng),
            "content": content,
        }

    return _with_duplicates(rng, [make_version(object_id) for object_id in range(250)])


def _generate_staged_files(rng: random.Random) -> list[dict]:
    rows = []
    near_miss_dirs = ["/srv/flow", "/srv/flow/temp2", "/x/srv/flow/temp"]
    base_dirs = ["/srv/flow/temp", "srv//flow/./temp/", *near_miss_dirs]
    for _ in range(70):
        start_time = _random_timestamp(rng)
        path = rng.choice(
            [*PATHS[:-1], "temp/j", "/", *(f"/j{n // 2}/f{n}/" for n in range(12))]
        )
        location = {"base_dir": rng.choice(base_dirs), "path": path}
        count = rng.randint(1, 3)
        extra_name = rng.choice([*PIECE_NAMES, "filepart_aaa\n", "x"])
        names = [*PIECE_NAMES[:count], PIECE_NAMES[-1], extra_name]
        for name in (name for name in names if rng.random() < 0.93):
            content = rng.choice(CONTENTS[:6] * 5 + [None])
            rows.append(
                location
                | {
                    "entry_id": len(rows),
                    "filename": name,
                    "file_size": rng.choice(
                        [len(content or b"")] * 20 + [None, None, 3]
                    ),
                    "splitpart": rng.choice(["1"] * 15 + ["", None]),
                    "totalparts": rng.choice(
                        [count + 1] * 25 + [None, 0, 1, 2, 17_575, 17_576]
                    ),
                    "loaded": rng.choice([True] * 15 + [False, None]),
                    "arrived_at": start_time
                    + rng.choice([timedelta(0), abs(_random_delay(rng))]),
                    "content": content,
                }
            )
    return _with_duplicates(rng, rows)


def _generate_send_attempts(rng: random.Random, files: list[dict]) -> list[dict]:
    rows = []
    for attempt_id in range(900):
        file = rng.choice([*files[:120], {"file_id": 9999, "listed_at": START}])
        attempted_at = file["listed_at"] + _random_delay(rng)
        target = rng.choice(["local", "remote"] * 8 + ["flat", "single"])
        rows.append(
            {
                "attempt_id": attempt_id,
                "file_id": file["file_id"],
                "target": target,
                "attempted_at": attempted_at,
                "status_code": rng.choice(STATUS_CODES),
                "bytes_sent": (
                    5 if target == "single" else rng.choice([1, 50, 10**9, None])
                ),
                "duration_ms": (
                    7 if target == "flat" else rng.choice([3, 80, 9000, None])
                ),
                "error": rng.choice(["Timeout", None]),
                "logged_at": attempted_at + _random_delay(rng),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_policy_replies(rng: random.Random) -> list[dict]:
    def make_reply(reply_id: int) -> dict:
        writers = rng.choices(["user/ann", "bob", "staff"], k=rng.randrange(3))
        readers = writers + rng.sample(["staff", "group/all", "bob"], rng.randrange(3))
        acl = {
            "read": readers,
            "create": writers,
            "update": writers[::-1],
            "delete": writers,
        }
        acl |= rng.choice(
            [{}] * 8 + [{"delete": None}, {"update": [4]}, {"read": [None]}]
        )
        body = {
            "lisp": rng.choice(["(yield R)", "📁" * 300, "(or)", "(and)", 4, None]),
            "objectpolicy": rng.choice(
                [{"label": "p", "x": [1]}, {"label": 4}, "text", None]
            ),
            "security": rng.choice([json.loads(BANNER), {"label": "HALF"}, [], None]),
            "originalobjectpolicy": rng.choice(['{"a": "é"}', {"a": 1}, None]),
        }
        headers = [
            rng.choice([{"key": key, "value": value}] * 9 + [None])
            for key, value in zip(
                rng.choices(["Via", "VIA", "via", "É", "é", "", None], k=5),
                rng.choices([" a ", "a", "b,", "\t", "", " ", None], k=5),
                strict=True,
            )
        ]
        permission = json.dumps(
            {action: {"allow": allowed} for action, allowed in acl.items()}
        )
        return {
            "reply_id": reply_id,
            "acm": rng.choice(MARKINGS * 8 + INVALID_JSON_OBJECTS[:-1]),
            "permission": rng.choice([permission] * 15 + [permission + "]", "{}"]),
            "replied_at": _random_timestamp(rng),
            "status_code": rng.choice(STATUS_CODES + [200] * 9),
            "headers": rng.choice([headers] * 5 + [[], None]),
            "body": rng.choice(
                [json.dumps(body, ensure_ascii=False)] * 40 + INVALID_JSON_OBJECTS
            ),
        }

    return [make_reply(reply_id) for reply_id in range(250)]


def _generate_listing_replies(rng: random.Random) -> list[dict]:
    string_fields = {
        "oid": "o",
        "parentoid": "p",
        "name": "n",
        "action": "C",
        "tstamp": "17Ab",
    }
    valid_record = string_fields | {"objectpolicy": {}}
    keys = [
        *valid_record,
        "size",
        "size",
        "isfile",
        "isfile",
        "isdir",
        "security",
        "other",
    ]
    values = [
        None,
        4,
        -4,
        1.5,
        "4",
        True,
        False,
        json.loads(BANNER),
        {"label": "x"},
        "f" * 16,
    ]

    def make_record() -> object:
        overrides = {
            rng.choice(keys): rng.choice(values) for _ in range(rng.randrange(3))
        }
        return rng.choice([valid_record | overrides] * 9 + [None, [], "text"])

    def make_body() -> str | None:
        text = json.dumps([make_record() for _ in range(rng.randrange(8))])
        return rng.choice(
            [text] * 25 + [text[:-1], text + "]", "{}", *INVALID_JSON_OBJECTS]
        )

    return [
        {
            "call_id": call_id,
            "folder_oid": "p",
            "fetched_at": START,
            "status_code": rng.choice(STATUS_CODES + [200] * 9),
            "body": make_body(),
        }
        for call_id in range(120)
    ]


def _generate_flow_records(rng: random.Random) -> list[dict]:
    texts = [
        'a,"b"\\',
        "line\nbreak",
        "cr\r\nlf\r",
        " padded ",
        '""',
        "#",
        "\\",
        "/lead",
        "",
    ]
    documents = [
        '{"a": null, "b": [null, {"c": null}], "d": "\\":null,}"}',
        "4",
    ] * 9 + INVALID_JSON_OBJECTS
    value_pools = {
        "filename": FILE_NAMES + texts,
        "path": PATHS,
        "absolute.path": ["/mnt///x", "", None, None],
        "baseOutputDirectory": ["/out", "/out/", "", None],
        "mime.type": ["text/csv", "text/csv", "", None],
        "file.size": NUMBERS,
        "s3.length": ["12", "", None],
        "file.owner": OWNERS,
        "retry": ["2", "", None],
        "acm": MARKINGS * 8 + INVALID_JSON_OBJECTS,
        "permission": MARKINGS * 8 + INVALID_JSON_OBJECTS,
        "store.parentoid": [LOCAL_ROOT] * 15 + [LOCAL_ROOT + "\n", "short", None],
        "store.action": ["U", "X", "CU", "{", "c", None],
        "store.objectpolicy": documents,
        "store.originalobjectpolicy": [*texts, None],
        "store.security": [BANNER, BANNER[:-1] + ', "more": 1}'] * 9
        + INVALID_JSON_OBJECTS,
        "store.custom": documents,
        "split.part": ["1", "", None],
        "split.originalfilename": [*texts, None],
        "x-origin": ["stale", None],
        "X-Trace": ["upper"],
        "USER_DN": ["u0", None],
        "target-instance": ["old", None],
        None: ["keyless"],
    }

    def make_attributes() -> list:
        keys = rng.choices(list(value_pools), k=4) + list(value_pools)
        return [
            None,
            *({"key": key, "value": rng.choice(value_pools[key])} for key in keys),
        ]

    rows = [
        {
            "uuid": f"id-{index}",
            "target": rng.choice(["local", "remote", "none", "a/b=c", "007", "", None]),
            "route": rng.choice(["success", "failure", "failure", "FAILURE"]),
            "error": rng.choice(
                ["Timeout: no  answer\n", "Bare", " lead", "Tab\there", "", None]
            ),
            "logged_at": _random_timestamp(rng) - rng.choice([TICK, timedelta(0)]),
            "attributes": rng.choice([make_attributes()] * 15 + [[], None]),
            "content": rng.choice([*CONTENTS, None]),
        }
        for index in range(250)
    ]
    return _with_duplicates(rng, rows)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all input tables and return their directory. Rows are deterministic per seed."""
    rng = random.Random(seed)
    files = _generate_source_files(rng)
    return write_tables(
        output_dir,
        store_events=_generate_events(rng),
        store_blobs=_generate_blobs(rng),
        store_users=_users(rng),
        store_targets=_targets(rng),
        principal_map=PRINCIPALS.items(),
        user_shares=[(1, "u0", "group/all")] * 2 + [(2, "u2", None), (3, None, "")],
        marking_banners=[("OPEN", ("OPEN", "#fff", "#000")), ("RETIRED", None)],
        source_files=files,
        bucket_objects=_generate_bucket_objects(rng),
        staged_files=_generate_staged_files(rng),
        send_attempts=_generate_send_attempts(rng, files),
        policy_replies=_generate_policy_replies(rng),
        listing_replies=_generate_listing_replies(rng),
        flow_records=_generate_flow_records(rng),
    )
