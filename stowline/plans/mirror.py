"""A mirror of the store's files, updated incrementally by scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit, when

from stowline.plans.incremental import IncrementalListing, Run
from stowline.sinks.outputs import Batch, Table
from stowline.sinks.reports import REPORTS, build_report_lines
from stowline.sinks.state import KeyedTable
from stowline.sources.ranges import describe_content

MIRRORED = Table(
    "mirrored",
    """oid string, first_run bigint, last_run bigint, fetches bigint, event_id bigint,
    parentoid string, name string, outcome string, size bigint, sha256 string""",
)
FETCHED = Table(
    "fetched", "oid string, block int, content binary, size bigint, sha256 string"
)


class Mirror:
    """Fetches the files found by an incremental listing. Mirrored files are never deleted."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.listing = IncrementalListing(spark, output)
        self._files = KeyedTable(self.listing.output, MIRRORED, ["oid"])

    def update(self, events: DataFrame, blobs: DataFrame, run: Run) -> None:
        """Execute one run, committing its files, reports and listing state in a single batch."""
        self.listing.perform(
            events,
            run,
            lambda batch, listed_files: self._fetch(batch, listed_files, blobs),
        )

    def files(self) -> DataFrame:
        """Return the latest recorded state of each file listed by any run."""
        return self._files.current().drop("batch")

    def contents(self) -> DataFrame:
        """Return the ``content`` of each saved ``oid``. Large files have one row per ``block``."""
        last_fetches = self.files().select("oid", col("last_run").alias("run"))
        fetched = self.listing.by_run(FETCHED).join(
            last_fetches, ["oid", "run"], "left_semi"
        )
        return fetched.select("oid", "block", "content")

    def _fetch(self, batch: Batch, listed_files: DataFrame, blobs: DataFrame) -> None:
        to_fetch = blobs.filter(isnotnull("content")).join(
            listed_files, "oid", "left_semi"
        )
        blocks = describe_content(to_fetch, ["oid"])
        blocks = blocks.selectExpr("oid", "block", "content", "bytes as size", "sha256")
        fetched = batch.stage(FETCHED, blocks).filter(isnotnull("size"))

        run_number = lit(batch.number).cast("bigint")
        is_saved = isnotnull("sha256")
        files = listed_files.drop("size").join(fetched.drop("content"), "oid", "left")
        previous_state = self._files.current(listed_files).select(
            "oid", "first_run", "fetches"
        )
        upserts = files.join(previous_state, "oid", "left").select(
            "oid",
            coalesce("first_run", run_number).alias("first_run"),
            run_number.alias("last_run"),
            (coalesce("fetches", lit(0)) + 1).alias("fetches"),
            "event_id",
            "parentoid",
            "name",
            when(is_saved, "saved").otherwise("no_content").alias("outcome"),
            "size",
            "sha256",
        )
        work_units = files.withColumns(
            {
                "uuid": col("oid"),
                "target": lit("mirror"),
                "route": when(is_saved, "success").otherwise("failure"),
            }
        )
        reported_path = concat_ws("/", "parentoid", "name")
        batch.write(REPORTS, build_report_lines(work_units, reported_path, col("size")))
        self._files.write(batch, upserts)
