"""Test data builders for a small store. All users, policies and addresses are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stowline.sources import tables
from stowline.sources.tables import Store
from tests.support import make_df

ROOT = "root000000000000"
POLICY = '{"label": "open", "requirements": {"f": "yield-all", "v": null}}'
BANNER = '{"label": "OPEN", "foreground": "#fff", "background": "#000"}'

LOCAL = {
    "target": "local",
    "namespace_oid": ROOT,
    "user_field": "email",
    "folder_prefix": "in/",
    "piece_size": "4G",
    "max_size": "1TB",
    "root_url": "https://store.example/",
    "objectpolicy": POLICY,
    "security": BANNER,
}


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def nanos(minutes: float) -> int:
    return int(at(minutes).timestamp()) * 10**9


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def file_event(
    oid: str, parent: str, name: str, time_ns: int = 1, **more: object
) -> dict:
    defaults = {
        "action": "C",
        "objectpolicy": POLICY,
        "isfile": True,
        "arrived_at": at(0),
    }
    return (
        defaults
        | {"oid": oid, "parentoid": parent, "name": name, "tstamp": f"{time_ns:x}"}
        | more
    )


def folder_event(
    oid: str, parent: str, name: str, time_ns: int = 1, **more: object
) -> dict:
    return (
        file_event(oid, parent, name, time_ns, isfile=None, policy=list("CRUDXP"))
        | more
    )


def make_event_log(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    rows = ({"event_id": index} | event for index, event in enumerate(events))
    return make_df(spark, tables.STORE_EVENTS, rows)


def make_store(
    spark: SparkSession,
    events: Iterable[dict] = (),
    blobs: Mapping[str, bytes] | None = None,
    targets: Iterable[dict] = (LOCAL,),
) -> Store:
    user = {"user_dn": "cn=ann", "profile": [{"key": "email", "value": ["ann"]}]}
    return Store(
        make_event_log(spark, events),
        make_df(spark, tables.STORE_BLOBS, (blobs or {}).items()),
        make_df(spark, tables.STORE_USERS, [user]),
        make_df(spark, tables.STORE_TARGETS, targets),
    )


def source_files(spark: SparkSession, *files: dict) -> DataFrame:
    defaults = {
        "origin": "disk",
        "user_dn": "cn=ann",
        "path": "",
        "listed_at": at(0),
        "content": b"x",
    }
    rows = (defaults | {"file_id": index} | file for index, file in enumerate(files))
    return make_df(spark, tables.SOURCE_FILES, rows)


def make_work_units(
    spark: SparkSession, *attributes: dict, **columns: object
) -> DataFrame:
    defaults = {"target": "local", "route": "success", "logged_at": at(0)} | columns
    rows = (
        defaults | {"uuid": f"u{index}", "attributes": list(entries.items())}
        for index, entries in enumerate(attributes)
    )
    return make_df(spark, tables.FLOW_RECORDS, rows)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes]:
    file_paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in file_paths}
