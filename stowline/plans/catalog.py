"""Jobs that build curated tables from the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from stowline.operators.events import (
    classify_events,
    is_folder,
    is_live,
    get_latest_per_object,
    filter_valid_events,
)
from stowline.operators.policies import parse_distinct_policies, explode_policy_nodes
from stowline.sinks.outputs import Batch, JobOutput, Table
from stowline.sinks.routing import QUARANTINE, route
from stowline.sinks.state import KeyedTable
from stowline.workspace import materialize

CLEAN_EVENTS = Table("events")
POLICY_NODES = Table("policy_nodes")
OBJECTS = Table(
    "objects",
    """oid string, event_id bigint, action string, parentoid string, name string, size bigint,
    time_ns bigint, live boolean, is_folder boolean, change string, changed_in int""",
    bucket_by=["oid"],
)

_VERSION_COLUMNS = (
    "event_id",
    "action",
    "parentoid",
    "name",
    "size",
    "time_ns",
    "live",
    "is_folder",
)


def load_events(events: DataFrame, output: str) -> DataFrame:
    """Write deduplicated valid events to the clean table, quarantine the rest, and return both."""
    return route(classify_events(events), output, CLEAN_EVENTS, col("status") == "ok")


def flatten_policies(events: DataFrame, output: str) -> DataFrame:
    """Write and return the nodes of every policy in the log, and quarantine malformed policies."""
    policies = materialize(parse_distinct_policies(events), "policies")
    malformed = policies.filter(col("nodes").isNull()).select(
        "policy_hash", "objectpolicy"
    )
    nodes, _ = JobOutput(events.sparkSession, output).append(
        (POLICY_NODES, explode_policy_nodes(policies)), (QUARANTINE, malformed)
    )
    return nodes


class Catalog:
    """A persisted table of the latest event for each object, including deleted objects.

    The table is bucketed by ``oid``, so a small merge reads only a fraction of it.
    """

    def __init__(self, output: JobOutput) -> None:
        self._output = output
        self._objects = KeyedTable(output, OBJECTS, ["oid"])

    def merge(self, events: DataFrame) -> None:
        """Upsert events as one batch. Stale and replayed events are ignored."""
        with self._output.batch() as batch:
            self.merge_in(batch, events)

    def merge_in(self, batch: Batch, events: DataFrame) -> DataFrame:
        """Upsert events within a batch and return changed objects with their ``previous`` rows."""
        incoming = (
            get_latest_per_object(filter_valid_events(events))
            .withColumns({"live": is_live(), "is_folder": is_folder()})
            .select("oid", *_VERSION_COLUMNS)
        )
        existing = self._objects.matching(events).select(
            "oid", struct(*_VERSION_COLUMNS).alias("previous")
        )
        is_new = isnull("previous")
        existing_version = struct("previous.time_ns", "previous.event_id")
        change_type = when(is_new, "inserted").otherwise("updated")
        upserts = (
            incoming.join(existing, "oid", "left")
            .filter(is_new | (struct("time_ns", "event_id") > existing_version))
            .withColumns({"change": change_type, "changed_in": lit(batch.number)})
        )
        return self._objects.write(batch, upserts)

    def objects(self) -> DataFrame:
        """Return one row per object, with its last ``change`` and the ``changed_in`` batch."""
        return self._objects.current().drop("batch")
