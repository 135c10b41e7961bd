"""Single-file I/O on executors, for cases that Spark's readers and writers do not cover."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from stowline.errors import SettingsError

# Object stores have keys instead of folders, so there are no folders to create.
_OBJECT_STORES = ("s3", "gcs", "abfs")

# Bytes that a temp file adds to its folder's path: a slash, a dot, 32 hex digits and ".part".
_TEMP_NAME_BYTES = 39


class PathLimits(NamedTuple):
    """Maximum length in bytes of a path segment and of a full path."""

    name_bytes: int
    path_bytes: int


# POSIX and HDFS limits, keyed by URL scheme. Object stores limit only the total key length.
_PATH_LIMITS_BY_SCHEME = {
    "file": PathLimits(255, 4095),
    "hdfs": PathLimits(255, 8000),
    "viewfs": PathLimits(255, 8000),
}
_OBJECT_KEY_LIMITS = PathLimits(1024, 1024)


def get_path_limits(root: str) -> PathLimits:
    """Return the file system's length limits for paths relative to a root URL."""
    scheme, _, path = root.partition(":")
    name_bytes, path_bytes = _PATH_LIMITS_BY_SCHEME.get(scheme, _OBJECT_KEY_LIMITS)
    return PathLimits(name_bytes, path_bytes - len(path.encode()) - _TEMP_NAME_BYTES)


class FileTree:
    """The files under a root URL, addressed by their location relative to it.

    A ``file:`` root must already exist, to keep tasks from writing to an executor's unshared disk.
    """

    def __init__(self, root: str) -> None:
        if root.startswith("file:"):
            self.files = fs.LocalFileSystem()
            self.base = "/" + root[len("file:") :].lstrip("/")
            if not os.path.isdir(self.base):
                raise SettingsError(
                    f"{root} is no folder on this machine; executors must share it"
                )
        else:
            self.files, self.base = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )

    def path(self, location: str) -> str:
        """Return the full file system path of a location."""
        return f"{self.base}/{location}"

    def has(self, location: str) -> bool:
        """Check whether a file or folder exists at a location."""
        return (
            self.files.get_file_info(self.path(location)).type != fs.FileType.NotFound
        )

    def was_modified_at(self, location: str, expected_mtime_us: int) -> bool:
        """Check whether a file's mtime matches. Per-key object store lookups give whole seconds."""
        precision_us = 10**6 if self.files.type_name in _OBJECT_STORES else 1
        mtime_ns = self.files.get_file_info(self.path(location)).mtime_ns or 0
        return mtime_ns // 1000 // precision_us == expected_mtime_us // precision_us

    def make_folder_for(self, location: str) -> str:
        """Create a location's parent folder (a no-op on object stores) and return its path."""
        folder = self.path(location).rpartition("/")[0]
        if self.files.type_name not in _OBJECT_STORES:
            self.files.create_dir(folder)
        return folder

    @contextmanager
    def create(self, location: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that failed or duplicate task attempts are safe.

        Object stores also need the temp file: closing a stream after an error would commit it.
        """
        temp_path = f"{self.make_folder_for(location)}/.{uuid.uuid4().hex}.part"
        stream = self.files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self.files.move(temp_path, self.path(location))
        except BaseException:
            self.files.delete_file(temp_path)
            raise
