"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.attributes import ENTRIES_TYPE
from stowline.session import configure

BANNER_TYPE = "struct<label: string, foreground: string, background: string>"
_OVERRIDE_TYPE = (
    "struct<objectpolicy: string, originalobjectpolicy: string, security: string>"
)

STORE_EVENTS = f"""
    event_id bigint, oid string, parentoid string, name string, action string, tstamp string,
    size bigint, mimetype string, objectpolicy string, originalobjectpolicy string,
    security {BANNER_TYPE}, custom string, policy array<string>, isfile boolean, isdir boolean,
    allowpartialpermissions boolean, sha256plain string, arrived_at timestamp"""
STORE_BLOBS = "oid string, content binary"
STORE_USERS = "user_dn string, profile array<struct<key: string, value: array<string>>>"
STORE_TARGETS = f"""
    target string, namespace_oid string, user_field string, folder_prefix string,
    piece_size string, max_size string, root_url string, objectpolicy string,
    originalobjectpolicy string, security string, custom string,
    user_override {_OVERRIDE_TYPE}, prefix_override {_OVERRIDE_TYPE}"""
PRINCIPAL_MAP = "name string, principal string"
USER_SHARES = "share_id bigint, user_dn string, principal string"
MARKING_BANNERS = f"classif string, security {BANNER_TYPE}"
SOURCE_FILES = """
    file_id bigint, origin string, user_dn string, absolute_path string, path string,
    filename string, file_owner string, file_group string, file_permissions string,
    file_size string, modified_at timestamp, listed_at timestamp, acm string, content binary"""
BUCKET_OBJECTS = """
    object_id bigint, bucket string, object_key string, etag string, is_latest string,
    last_modified string, length string, store_class string, version string, user_dn string,
    content binary"""
STAGED_FILES = """
    entry_id bigint, base_dir string, path string, filename string, file_size bigint,
    splitpart string, totalparts int, loaded boolean, arrived_at timestamp, content binary"""
SEND_ATTEMPTS = """
    attempt_id bigint, file_id bigint, target string, attempted_at timestamp, status_code int,
    bytes_sent bigint, duration_ms bigint, error string, logged_at timestamp"""
POLICY_REPLIES = f"""
    reply_id bigint, acm string, permission string, replied_at timestamp, status_code int,
    headers {ENTRIES_TYPE}, body string"""
LISTING_REPLIES = """
    call_id bigint, folder_oid string, fetched_at timestamp, status_code int, body string"""
FLOW_RECORDS = f"""
    uuid string, target string, route string, error string, logged_at timestamp,
    attributes {ENTRIES_TYPE}, content binary"""


@dataclass(frozen=True)
class Store:
    """The store's tables: event log, content, users and per-target settings."""

    events: DataFrame
    blobs: DataFrame
    users: DataFrame
    targets: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession these tables belong to."""
        return self.events.sparkSession


class _TableDescriptor:
    """Descriptor that reads the Parquet table with the same name as its attribute."""

    def __init__(self, schema: str) -> None:
        self._schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(
        self, tables: Tables | None, owner: type
    ) -> DataFrame | _TableDescriptor:
        if tables is None:
            return self
        reader = tables.spark.read.schema(self._schema)
        return reader.parquet(f"{tables.folder}/{self._name}.parquet")


class Tables:
    """The tables in one folder, each a file or directory named ``<table>.parquet``.

    Creating an instance also applies the library's SQL settings to the session.
    """

    store_events = _TableDescriptor(STORE_EVENTS)
    store_blobs = _TableDescriptor(STORE_BLOBS)
    store_users = _TableDescriptor(STORE_USERS)
    store_targets = _TableDescriptor(STORE_TARGETS)
    principal_map = _TableDescriptor(PRINCIPAL_MAP)
    user_shares = _TableDescriptor(USER_SHARES)
    marking_banners = _TableDescriptor(MARKING_BANNERS)
    source_files = _TableDescriptor(SOURCE_FILES)
    bucket_objects = _TableDescriptor(BUCKET_OBJECTS)
    staged_files = _TableDescriptor(STAGED_FILES)
    send_attempts = _TableDescriptor(SEND_ATTEMPTS)
    policy_replies = _TableDescriptor(POLICY_REPLIES)
    listing_replies = _TableDescriptor(LISTING_REPLIES)
    flow_records = _TableDescriptor(FLOW_RECORDS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def store(self) -> Store:
        """The four tables that make up the store."""
        return Store(
            self.store_events, self.store_blobs, self.store_users, self.store_targets
        )
