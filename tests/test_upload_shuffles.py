"""Tests for upload shuffle volume. Names and attributes are synthetic and incompressible."""

from __future__ import annotations

import random

from stowline.operators.events import get_live_folders
from stowline.plans.upload import UploadSettings, resume_upload, upload_files
from stowline.sources.tables import SEND_ATTEMPTS
from tests.builders import (
    ROOT,
    at,
    file_event,
    folder_event,
    make_event_log,
    source_files,
)
from tests.support import bytes_shuffled, collect_tuples

PAYLOADS = [random.Random(n).randbytes(2000).hex() for n in range(500)]
TOTAL_PAYLOAD_SIZE = sum(map(len, PAYLOADS))


def test_get_live_folders_does_not_shuffle_file_events(spark):
    events = [file_event(f"f{n}", ROOT, payload) for n, payload in enumerate(PAYLOADS)]
    events += [
        folder_event("f0", ROOT, "now a folder", 2),
        folder_event("f1", ROOT, "once", 0),
    ]
    folders = get_live_folders(make_event_log(spark, events))
    actual = []
    assert (
        bytes_shuffled(
            spark, lambda: actual.extend(collect_tuples(folders, "oid", "name"))
        )
        < TOTAL_PAYLOAD_SIZE / 10
    )
    assert actual == [("f0", "now a folder")]
