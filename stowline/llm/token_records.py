"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory of shards, range-partitioned by ``doc_id``. All integers are
little-endian::

    00000.records   per document: u64 length, u32 length checksum,
                    payload (i64 doc_id, then the token ids), u32 payload checksum
    00000.index     per document: i64 doc_id, u64 byte offset, u64 token offset within the shard
    manifest/       Parquet: record count, token count and global token offset of each shard

Checksums are masked CRC-32 values (rotated and offset), so they stay reliable on data with
embedded checksums. Shards are written atomically, and the manifest is written last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain
from math import ceil
from struct import calcsize, pack, unpack, unpack_from

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from stowline.errors import SettingsError
from stowline.filesystem import FileTree
from stowline.hadoop import Folder
from stowline.llm.relational import (
    integer_divide,
    get_shuffle_partitions,
    with_prefix_sum,
)
from stowline.llm.tables import select_texts
from stowline.llm.tokens import Encoder, Vocabulary, ids_to_binary
from stowline.llm.words import split_batches
from stowline.workspace import materialize

_LENGTH = "<Q"
_CHECKSUM = "<I"
_DOC_ID = "<q"
_INDEX_ENTRY = "<qQQ"
_MASK_OFFSET = 0xA282EAD8
_BUFFER_BYTES = 4 * 1024**2
_OPEN_SHARDS = 256
TEXT_BYTES_PER_SHARD = 1024**3

_SHARDS_SCHEMA = "shard int, id_bytes int, records bigint, tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecordError(OSError):
    """Raised when a record or index file fails an integrity check."""


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four bytes."""
    crc = zlib.crc32(data)
    return pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def _frame_record(payload: bytes) -> bytes:
    length = pack(_LENGTH, len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def _read_and_verify(stream: pa.NativeFile, size: int, path: str) -> bytes:
    data = stream.read(size + calcsize(_CHECKSUM))
    if data[size:] != masked_checksum(data[:size]):
        raise CorruptRecordError(f"{path} is cut short or fails a checksum")
    return data[:size]


def _read_record(
    stream: pa.NativeFile, id_bytes: int, path: str
) -> tuple[int, np.ndarray]:
    (length,) = unpack(_LENGTH, _read_and_verify(stream, calcsize(_LENGTH), path))
    payload = _read_and_verify(stream, length, path)
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=calcsize(_DOC_ID))
    return unpack_from(_DOC_ID, payload)[0], ids


def _file_name(shard: int, extension: str) -> str:
    return f"{shard:05d}.{extension}"


class _ShardFileCache:
    """Per-task LRU cache of open record files for random-access reads."""

    def __init__(self, tree: FileTree) -> None:
        self._tree = tree
        self._files: dict[str, pa.NativeFile] = {}

    def at(self, path: str, offset: int) -> pa.NativeFile:
        handle = self._files.pop(path, None) or self._tree.files.open_input_file(path)
        self._files[path] = handle
        if len(self._files) > _OPEN_SHARDS:
            self._files.pop(next(iter(self._files))).close()
        handle.seek(offset)
        return handle

    def close(self) -> None:
        for handle in self._files.values():
            handle.close()


def _estimate_shard_count(texts_df: DataFrame) -> int:
    (total_bytes,) = texts_df.select(F.sum(octet_length("text"))).first()
    return max(
        get_shuffle_partitions(texts_df.sparkSession),
        ceil((total_bytes or 0) / TEXT_BYTES_PER_SHARD),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch_documents(
    documents: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Group ``(doc_id, start, ids)`` tuples into Arrow batches of a few megabytes."""
    rows, batch_bytes = [], 0
    for doc_id, start, ids in documents:
        packed_ids = ids.astype("<u4").tobytes()
        rows.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": packed_ids}
        )
        batch_bytes += len(packed_ids) + calcsize(_INDEX_ENTRY)
        if batch_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _encode_documents(
    texts_df: DataFrame, vocabulary: Vocabulary, shards: int
) -> DataFrame:
    """Tokenize documents and assign them to shards, returning ``shard``, ``doc_id`` and ``ids``.

    Shard boundaries are computed up front from ``doc_id`` alone.
    """
    probabilities = [i / shards for i in range(1, shards + 1)]
    boundaries = np.array(
        texts_df.approxQuantile("doc_id", probabilities, 0.05 / shards)[:-1]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches):
            shard_ids = np.searchsorted(boundaries, batch["doc_id"].to_numpy()).astype(
                np.int32
            )
            ids = ids_to_binary(*encoder.encode(batch["text"]), vocabulary.id_bytes)
            yield pa.record_batch(
                {"shard": shard_ids, "doc_id": batch["doc_id"], "ids": ids}
            )

    return texts_df.mapInArrow(encode_batches, "shard int, doc_id bigint, ids binary")


class TokenRecords:
    """A sharded token dataset in a directory that is accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.url = Folder(spark, path).url

    def write(
        self, docs_df: DataFrame, vocabulary: Vocabulary, shards: int | None = None
    ) -> None:
        """Tokenize each row and write it as a record, in ascending ``doc_id`` order.

        Empty text is encoded as just the end-of-document token, and rows are not deduplicated.
        Defaults to one shard per GiB of text, with at least one per shuffle partition. An
        interrupted write can be retried in the same directory, but a completed dataset is never
        overwritten.
        """
        if Folder(self.spark, self.url).find("manifest"):
            raise SettingsError(f"{self.url} already holds a dataset")
        Folder(self.spark, self.url).create()
        url, id_bytes = self.url, vocabulary.id_bytes
        shards = shards or _estimate_shard_count(select_texts(docs_df))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            first_row = next(rows, None)
            if first_row is None:
                return
            shard = first_row[0]
            n_records = 0
            n_tokens = 0
            offset = 0
            tree = FileTree(url)
            with (
                tree.create(_file_name(shard, "records")) as records_file,
                tree.create(_file_name(shard, "index")) as index_file,
            ):
                for _, doc_id, ids in chain([first_row], rows):
                    index_file.write(pack(_INDEX_ENTRY, doc_id, offset, n_tokens))
                    offset += records_file.write(
                        _frame_record(pack(_DOC_ID, doc_id) + ids)
                    )
                    n_records, n_tokens = n_records + 1, n_tokens + len(ids) // id_bytes
            column_names = ["shard", "id_bytes", "records", "tokens"]
            int32_columns = [
                pa.array([value], pa.int32()) for value in (shard, id_bytes)
            ]
            yield pa.record_batch(
                [*int32_columns, pa.array([n_records]), pa.array([n_tokens])],
                column_names,
            )

        sorted_df = (
            _encode_documents(select_texts(docs_df), vocabulary, shards)
            .repartitionById(shards, "shard")
            .sortWithinPartitions("doc_id", "ids")
        )
        shard_stats_df = materialize(
            sorted_df.mapInArrow(write_shard, _SHARDS_SCHEMA), "shards"
        )
        shard_bucket = integer_divide(col("shard"), 1000)
        manifest_df = with_prefix_sum(
            shard_stats_df, "start", col("tokens"), [], shard_bucket, ["shard"]
        )
        manifest_df.write.parquet(f"{url}/manifest")

    def manifest(self) -> DataFrame:
        """Return ``shard``, ``id_bytes``, ``records``, ``tokens`` and ``start`` for each shard."""
        return self.spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
            f"{self.url}/manifest"
        )

    def _shards_to_read(self) -> DataFrame:
        shards_df = self.manifest().select("shard", "id_bytes", "records", "start")
        return shards_df.repartitionById(get_shuffle_partitions(self.spark), "shard")

    def read(self) -> DataFrame:
        """Read all documents, streaming each shard and verifying every checksum.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
        ``ids`` (packed little-endian unsigned 32-bit integers).
        """
        url = self.url

        def scan_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, np.ndarray]]:
            tree = FileTree(url)
            for shard, id_bytes, n_records, start in _iter_rows(batches):
                path = tree.path(_file_name(shard, "records"))
                with tree.files.open_input_stream(
                    path, None, _BUFFER_BYTES
                ) as records_file:
                    for _ in range(n_records):
                        doc_id, ids = _read_record(records_file, id_bytes, path)
                        yield doc_id, start, ids
                        start += len(ids)

        shards_df = self._shards_to_read()
        return shards_df.mapInArrow(
            lambda batches: _batch_documents(scan_shards(batches)), _DOCUMENTS_SCHEMA
        )

    def index(self) -> DataFrame:
        """Read the index files as ``doc_id``, ``start``, ``shard``, ``offset`` and ``id_bytes``."""
        url = self.url

        def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = FileTree(url)
            for shard, id_bytes, n_records, start in _iter_rows(batches):
                path = tree.path(_file_name(shard, "index"))
                with tree.files.open_input_file(path) as index_file:
                    if index_file.size() != n_records * calcsize(_INDEX_ENTRY):
                        raise CorruptRecordError(
                            f"{path} does not list {n_records} records"
                        )
                    while block := index_file.read(calcsize(_INDEX_ENTRY) * 2**16):
                        doc_ids, byte_offsets, token_offsets = (
                            np.frombuffer(block, "<i8").reshape(-1, 3).T
                        )
                        ones = np.ones(len(doc_ids), np.int32)
                        columns = [
                            doc_ids,
                            token_offsets + start,
                            ones * shard,
                            byte_offsets,
                            ones * id_bytes,
                        ]
                        yield pa.record_batch(columns, column_names)

        column_names = ["doc_id", "start", "shard", "offset", "id_bytes"]
        schema = "doc_id bigint, start bigint, shard int, offset bigint, id_bytes int"
        return self._shards_to_read().mapInArrow(read_entries, schema)

    def fetch(self, index_df: DataFrame) -> DataFrame:
        """Read the documents for the given ``index`` rows by byte offset, preserving row order."""
        url = self.url

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, np.ndarray]]:
            tree = FileTree(url)
            with closing(_ShardFileCache(tree)) as file_cache:
                for expected_id, start, shard, offset, id_bytes in _iter_rows(batches):
                    path = tree.path(_file_name(shard, "records"))
                    doc_id, ids = _read_record(
                        file_cache.at(path, offset), id_bytes, path
                    )
                    if doc_id != expected_id:
                        raise CorruptRecordError(
                            f"{path} does not hold document {expected_id} at {offset}"
                        )
                    yield doc_id, start, ids

        locations_df = index_df.select("doc_id", "start", "shard", "offset", "id_bytes")
        return locations_df.mapInArrow(
            lambda batches: _batch_documents(fetch_records(batches)), _DOCUMENTS_SCHEMA
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all documents in a random order determined by ``seed``. Only the index is sorted."""
        return self.fetch(self.index().orderBy(xxhash64(lit(seed), "start"), "start"))
