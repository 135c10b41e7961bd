"""Tests for write requests, reports, quarantine routing and retries."""

from __future__ import annotations

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from stowline.operators.deliveries import compute_retry_results, send_with_retries
from stowline.operators.write_requests import with_multipart_bodies
from stowline.plans import catalog, reporting, requests
from stowline.sinks.outputs import JobOutput
from stowline.sinks.reports import REPORTS
from stowline.sinks.routing import QUARANTINE
from stowline.sources.tables import LISTING_REPLIES, SEND_ATTEMPTS
from tests.builders import ROOT, at, file_event, make_event_log, make_work_units
from tests.support import make_df, collect_tuples


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(member)
            for key, member in value.items()
            if member is not None
        }
    return (
        [drop_nulls(element) for element in value] if isinstance(value, list) else value
    )


def expected_metadata(row):
    attributes = {entry.key: entry.value for entry in row.attributes if entry}
    json_fields = {
        name: json.loads(attributes.get(f"store.{name}") or "null")
        for name in ("objectpolicy", "security", "custom")
    }
    security = json_fields["security"]
    base_fields = {
        "parentoid": attributes["store.parentoid"],
        "name": attributes["filename"],
        "mimetype": attributes["mime.type"],
        "size": row.size,
        "action": row.action,
        "isfile": True,
        "originalObjectPolicy": attributes.get("store.originalobjectpolicy") or None,
        "security": security
        and {key: security[key] for key in ("label", "foreground", "background")},
    }
    return drop_nulls(json_fields | base_fields)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_multipart_bodies_contain_metadata_and_content(request, output, source):
    records_df = request.getfixturevalue(source).flow_records
    multipart_rows = with_multipart_bodies(
        requests.write_manifest(records_df, output)
    ).collect()
    assert multipart_rows
    for row in multipart_rows:
        assert json.loads(row.metadata) == expected_metadata(row)
        assert not re.search(r"\s", re.sub(r'"(\\.|[^"\\])*"', "", row.metadata))
        assert re.fullmatch("[0-9a-f]{60}", row.boundary)
        assert row.mime_type == f"multipart/form-data; boundary={row.boundary}"
        header = "\nContent-Disposition: form-data; name="
        assert row.body.split(f"\n--{row.boundary}".encode()) == [
            b"",
            f'{header}"metadata"\n\n[\n\n{row.metadata}\n]\n'.encode(),
            f'{header}"file"; filename="{row.name}"\n\n'.encode()
            + (row.content or b""),
            b"--\n\n",
        ]


def test_each_work_unit_is_routed_to_exactly_one_table(spark, awkward, output):
    requests.validate_records(awkward.flow_records, output)
    job_output = JobOutput(spark, output)
    valid_df = job_output.read(requests.VALID_RECORDS)
    quarantined_df = job_output.read(QUARANTINE)
    assert collect_tuples(valid_df.select("verdict").distinct()) == [("ok",)]
    assert collect_tuples(quarantined_df.select("verdict").distinct()) == [
        ("failure",),
        ("fatal",),
    ]
    expected_df = awkward.flow_records.select("uuid", "content").distinct()
    assert collect_tuples(
        valid_df.union(quarantined_df), "uuid", "content"
    ) == collect_tuples(expected_df)


def test_equivalent_conversion_requests_are_deduplicated(spark, output):
    markings = ['{"a": 1, "b": 2}', '{"b":2,"a":1}', "[]"]
    work_units_df = make_work_units(
        spark, *({"acm": acm, "permission": "{}"} for acm in markings)
    )
    requests.prepare_conversions(work_units_df, "https://policy.example/", output)
    job_output = JobOutput(spark, output)
    (request_row,) = job_output.read(requests.CONVERSION_REQUESTS).collect()
    assert json.loads(request_row.request) == {
        "acm": {"a": 1, "b": 2},
        "permissions": {},
    }
    assert (request_row.request_url, request_row.sharing) == (
        "https://policy.example/convert/addpermissions",
        2,
    )
    assert collect_tuples(job_output.read(QUARANTINE), "acm", "outcome") == [
        ("[]", "bad_acm")
    ]


def test_invalid_listings_are_quarantined_with_raw_text(spark, output):
    # The truncated and incorrectly typed response bodies are synthetic.
    calls = [
        (1, 500, "down"),
        (2, 200, '[{"oid":'),
        (3, 200, '[{"oid":4},null]'),
        (4, 200, "[]"),
    ]
    replies = [(call_id, "f", at(0), status, body) for call_id, status, body in calls]
    requests.ingest_listings(make_df(spark, LISTING_REPLIES, replies), output)
    job_output = JobOutput(spark, output)
    assert job_output.read(requests.LISTED_RECORDS).count() == 0
    assert collect_tuples(job_output.read(QUARANTINE), "call_id", "status", "raw") == [
        (1, "call_failed", "down"),
        (2, "bad_body", '[{"oid":'),
        (3, "bad_record", "null"),
        (3, "bad_record", '{"oid":4}'),
    ]


def test_malformed_policies_are_quarantined(spark, output):
    events_df = make_event_log(
        spark,
        [file_event("a", ROOT, "a"), file_event("b", ROOT, "b", objectpolicy="{")],
    )
    nodes_df = catalog.flatten_policies(events_df, output)
    assert collect_tuples(nodes_df, "node_path", "f") == [("0", "yield-all")]
    assert collect_tuples(
        JobOutput(spark, output).read(QUARANTINE), "objectpolicy"
    ) == [("{",)]


def test_reports_are_appended_as_standard_csv_across_runs(spark, output):
    filename = ' a,"b"\r\n\\c '
    file_attrs = {"filename": filename, "absolute.path": "/a//b"}
    part_attrs = {
        "filename": "filepart_aab",
        "split.part": "2",
        "split.originalfilename": "big",
    }
    reporting.append_reports(
        make_work_units(spark, file_attrs, part_attrs, {}, route="failure"), output
    )
    reporting.append_reports(make_work_units(spark, part_attrs), output)

    report_rows = []
    for report_path in Path(output).glob(
        "batch=*/table=reports/target=local/route=*/*.csv"
    ):
        with report_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == [
            "logdate",
            "file",
            "size",
            "uuid",
            "splitpart",
            "originalfilename",
        ]
        report_rows += [(report_path.parent.name, *row[1:]) for row in rows]
    assert sorted(report_rows) == [
        ("route=failure", f"/a/b/{filename}", "", "u0", "", ""),
        ("route=failure", "/filepart_aab", "", "u1", "2", "big"),
        ("route=success", "/filepart_aab", "", "u0", "2", "big"),
    ]
    job_output = JobOutput(spark, output)
    assert collect_tuples(job_output.read(QUARANTINE), "uuid") == [("u2",)]
    is_recent = "logdate between now() - interval 10 minutes and now()"
    assert job_output.read(REPORTS).filter(is_recent).count() == 3
    requeued_df = reporting.requeue_failures(job_output.read(REPORTS), f"{output}-next")
    assert collect_tuples(requeued_df, "file", "failures") == [(f"/a/b/{filename}", 1)]


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, ("failure", 0, 3)), (1, ("failure", 1, 2)), (5, ("success", 2, 1))],
)
def test_retry_limit_is_configurable(spark, limit, expected):
    attempts = [
        {
            "attempt_id": n,
            "file_id": 1,
            "target": "t",
            "attempted_at": at(0),
            "status_code": status,
        }
        for n, status in enumerate([500, None, 200, 500])
    ]
    results_df = compute_retry_results(make_df(spark, SEND_ATTEMPTS, attempts), limit)
    assert collect_tuples(results_df, "outcome", "retries", "ignored") == [expected]


def test_only_failed_rows_are_retried(spark):
    batch_sizes = []

    def fake_send(df):
        batch_sizes.append(df.count())
        return df.withColumn("status_code", when(col("retry") >= col("id"), 200))

    assert collect_tuples(
        send_with_retries(spark.range(4), fake_send, retry_limit=2),
        "id",
        "retry",
        "route",
    ) == [
        (0, 0, "success"),
        (1, 1, "success"),
        (2, 2, "success"),
        (3, 2, "failure"),
    ]
    assert batch_sizes == [4, 3, 2]
