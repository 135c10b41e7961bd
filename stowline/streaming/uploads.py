"""Upload files continuously as they are listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from stowline.plans.upload import REQUESTS, UploadBatch, Uploader, UploadSettings
from stowline.sinks.outputs import Batch, Table
from stowline.sinks.routing import AUDIT
from stowline.sinks.state import WrittenKeys
from stowline.sinks.store import CATALOG
from stowline.sources.tables import Store
from stowline.sources.uploads import from_fetched_files
from stowline.streaming.job import StreamJob

_WRITES = Table(
    REQUESTS.name,
    "source_id bigint, listed_at timestamp, oid string, store_path string, bytes bigint",
)


class ContinuousUpload(StreamJob):
    """Uploads a stream of fetched files, deduplicated by ``file_id``.

    The store's folders are indexed when the job is created. Folders it adds later derive their ids
    from their paths, so the ids are consistent across micro-batches and each is created only once.
    """

    def __init__(self, store: Store, settings: UploadSettings) -> None:
        super().__init__(store.spark, settings.output)
        self._uploader = Uploader(store, settings, self.output)
        self._handled = WrittenKeys(self.output, [REQUESTS, AUDIT], "source_id bigint")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self._handled.snapshot_if_due(batch)
        source = from_fetched_files(batch_df)
        routed_df = self._uploader.address(self._handled.exclude(source.files))
        self._uploader.write(
            batch, UploadBatch(source, routed_df, self._uploader.settings.refusal())
        )

    def result(self) -> DataFrame:
        """Return the write totals and the latest listed file per target and ``store_path``."""
        latest = F.max(struct("listed_at", "source_id", "sha256plain"))
        return (
            self.output.read(CATALOG)
            .join(self.output.read(_WRITES), ["batch", "oid"])
            .groupBy("target", "store_path")
            .agg(
                count("*").alias("writes"),
                F.sum("bytes").alias("total_bytes"),
                latest["source_id"].alias("file_id"),
                latest["sha256plain"].alias("sha256"),
            )
        )
