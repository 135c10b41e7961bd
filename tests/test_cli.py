"""End-to-end CLI tests that round-trip real files through the store."""

from __future__ import annotations

from pathlib import Path

import pytest

from stowline.cli import main
from tests.builders import LOCAL, at, read_tree, write_tree
from tests.support import write_tables

FILES = {
    "a/big": bytes(range(256)) * 9,
    "a/exact": b"k" * 2048,
    "empty": b"",
    "é/.hidden": b"1",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the exit code and captured output with spaces removed.

    By default, each command writes to a directory named after it.
    """
    file_defaults = {
        "origin": "ftp",
        "user_dn": "cn=ann",
        "path": "",
        "listed_at": at(0),
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        store_targets=[LOCAL, LOCAL | {"target": "far", "namespace_oid": "far"}],
        store_users=[("cn=ann", [("email", ["ann"])])],
        source_files=[
            file_defaults | {"file_id": 1, "filename": "fetched", "content": b"1"},
            file_defaults | {"file_id": 2, "filename": "lost"},
        ],
    )

    def run_command(command_line):
        command, *options = command_line.split()
        exit_code = main(
            [
                command,
                "--tables",
                tables_dir,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_directory_round_trips_through_split_upload_and_download(run, tmp_path):
    source_args = f"--directory {write_tree(tmp_path / 'share', FILES)} --user cn=ann"
    policy_args = (
        '--policies converted --marking {"classif":"OURS"} --banner OURS #fff #00a'
    )
    assert (
        run(f"upload --target local {source_args} --piece-size 1K {policy_args}")[0]
        == 0
    )

    selection_args = f"--target local --path ann/in --include {tmp_path / 'upload'}"
    assert "|saved|4|" in run(f"download {selection_args}")[1]
    assert read_tree(tmp_path / "download/files") == FILES
    assert "|1|1|" in run(f"list {selection_args} --flat")[1]
    assert "|2|0|" in run(f"list {selection_args} --flat")[1]
    assert "|1|saved|9|" in run(f"mirror {selection_args}")[1]

    assert (
        "|1|saved|4|"
        in run(f"download {selection_args} --incremental --output {tmp_path}/new")[1]
    )
    assert read_tree(tmp_path / "new/files") == FILES
    replication_args = f"--from local --target far --include {tmp_path}/upload"
    assert "|created|9|" in run(f"replicate {replication_args}")[1]


def test_verify_reports_intact_migration(run):
    assert "|far|intact|1|" in run("verify --target far --origin ftp")[1]


def test_failed_uploads_can_be_requeued(run, tmp_path):
    assert "|local|no_content|1|" in run("upload --target local --origin ftp")[1]
    assert "|local|1|" in run(f"requeue --reports {tmp_path / 'upload'}")[1]


def test_query_writes_result_to_parquet(run, spark, tmp_path):
    assert run("query identify_mime_types")[0] == 0
    assert spark.read.parquet(str(tmp_path / "query")).count() == 2


@pytest.mark.parametrize(
    "options", ["typo", "local --path typo", "local --include typo"]
)
def test_invalid_settings_exit_with_error_and_write_no_output(run, tmp_path, options):
    exit_code, captured = run(f"download --target {options}")
    assert exit_code == 2
    assert "typo" in captured
    assert not Path(tmp_path, "download").exists()


def test_scheduled_and_budgeted_uploads_share_index(run, tmp_path):
    index_args = f"--indexes {tmp_path}/index"
    source_dir = write_tree(tmp_path / "share", FILES)
    assert run("index --target local")[0] == 0
    pick_up_result = run(
        f"pick-up --target local --directory {source_dir} --user cn=ann {index_args}"
    )
    assert "|1|created|4|" in pick_up_result[1]
    selection_args = (
        f"--target local --path ann/in/a --include {tmp_path}/pick-up {index_args}"
    )
    assert "|saved|2|" in run(f"download {selection_args}")[1]
    assert (
        "|local|1|1|"
        in run(f"migrate --target local --piece-size 1K --budget 2K {index_args}")[1]
    )


def test_transfers_files_and_imports_listings(run, tmp_path):
    truncated_listing = b'[{"oid":"o","parentoid":"p","name":"n","action":"C","tstamp":"1","objectpolicy":1}'
    source_dir = write_tree(tmp_path / "share", {"cut.json": truncated_listing})
    command_line = (
        f"transfer --directory {source_dir} --to far {tmp_path}/far --piece-size 50B"
    )
    assert "|far|missing|2|0|" in run(command_line)[1]
    assert "|true|1|" in run(f"import --directory {source_dir}")[1]
