"""A persisted namespace snapshot in which any subtree can be read with a single range scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowline.operators.events import is_folder, get_live_objects
from stowline.operators.intervals import label_folders, with_subtree_totals
from stowline.sinks.outputs import JobOutput, Table
from stowline.workspace import materialize

LABELLED_FOLDERS = Table(
    "labelled_folders",
    """oid string, parentoid string, name string, depth bigint, first bigint, last bigint,
    total_files bigint, total_bytes bigint""",
)
LABELLED_FILES = Table(
    "labelled_files",
    "oid string, parentoid string, name string, size bigint, time_ns bigint, folder bigint",
)


class TreeSnapshot:
    """A snapshot of interval-labelled folders and their files, sorted by ``folder`` number.

    Unlike a path index it stores no paths, so its size is independent of tree depth, and it
    includes totals for every subtree. It is rebuilt in full rather than updated incrementally.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = JobOutput(spark, output)

    def take(self, events: DataFrame, root_oid: str | None) -> None:
        """Write the live objects under ``root_oid`` as the output's next batch."""
        columns = ("oid", "parentoid", "name", "size", "time_ns")
        objects = get_live_objects(events).select(
            *columns, is_folder().alias("is_folder")
        )
        with self.output.batch() as batch:
            objects = materialize(objects, "objects")
            files = objects.filter(~col("is_folder"))
            labelled = with_subtree_totals(
                label_folders(objects.filter("is_folder"), root_oid), files
            )
            folders = batch.stage(LABELLED_FOLDERS, labelled.orderBy("oid"))
            root_label = self.output.spark.range(0, 1, 1, 1).select(lit(root_oid), "id")
            folder_labels = folders.selectExpr(
                "oid as parentoid", "first as folder"
            ).union(root_label)
            labelled_files = files.join(folder_labels, "parentoid").select(
                *columns, "folder"
            )
            batch.write(LABELLED_FILES, labelled_files.orderBy("folder", "oid"))

    def folders(self) -> DataFrame:
        """Return the folders in the latest snapshot."""
        return self.output.read_last(LABELLED_FOLDERS)

    def files_below(self, oid: str) -> DataFrame:
        """Return all files in a folder's subtree, or no rows if ``oid`` is not a snapshot folder."""
        files = self.output.read_last(LABELLED_FILES)
        interval = (
            self.folders().filter(col("oid") == oid).select("first", "last").first()
        )
        return files.filter(col("folder").between(*interval or (1, 0)))
