"""Tests for jobs on non-local file systems, such as object store buckets."""

from __future__ import annotations

import pytest
from pyarrow import fs

from stowline import filesystem
from stowline.filesystem import FileTree
from stowline.plans.directory_upload import DirectoryUpload
from stowline.plans.upload import UploadSettings
from tests.builders import sha256, make_store, write_tree
from tests.support import collect_tuples

OBJECTS = {"a/b/deep": b"123", "a/_hidden": b"", "top level": b"x" * 5000}


@pytest.fixture
def bucket(tmp_path, monkeypatch):
    """Simulate a bucket: a directory that tasks can only access by key via object store calls."""
    root = write_tree(tmp_path / "bucket", OBJECTS)
    original_init = FileTree.__init__

    def init_as_bucket(tree, url):
        original_init(tree, url)
        if tree.base == root:
            tree.files, tree.base = (
                fs.SubTreeFileSystem(str(tmp_path), tree.files),
                "bucket",
            )

    monkeypatch.setattr(FileTree, "__init__", init_as_bucket)
    return root


def test_scheduled_upload_detects_overwritten_object(spark, tmp_path, bucket, output):
    job = DirectoryUpload(spark, bucket, "cn=ann", UploadSettings(["local"], output))
    assert job.run(make_store(spark)).filter("change = 'created'").count() == len(
        OBJECTS
    )
    write_tree(tmp_path / "bucket", {"a/b/deep": b"456"})
    changes = collect_tuples(job.run(make_store(spark)), "path", "change", "sha256")
    assert changes == [("a/b/deep", "updated", sha256(b"456"))]


def test_s3a_scheme_is_translated_to_s3(monkeypatch):
    class StubFileSystem:
        @staticmethod
        def from_uri(url):
            return url, "name/prefix"

    monkeypatch.setattr(filesystem.fs, "FileSystem", StubFileSystem)
    tree = FileTree("s3a://name/prefix")
    assert (tree.files, tree.path("key")) == ("s3://name/prefix", "name/prefix/key")
