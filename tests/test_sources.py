"""Tests for versioned tables, scratch space, JSON files, messages and the database."""

import json
import shutil
from dataclasses import asdict, replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from caregrid.operators.quality import check
from caregrid.operators.tasks import run_concurrently
from caregrid.schemas import INPUT_TABLES, Field, TableSchema
from caregrid.sources.folder import Folder
from caregrid.sources.json_files import read_json_records, write_json_arrays
from caregrid.sources.messages import decode_messages
from caregrid.sources.scratch import (
    scratch_path,
    scratch_scope,
    get_scratch_root,
    store,
)
from caregrid.sources.tables import read_table
from caregrid.sources.versioned import UpsertTable, VersionedTable
from tests.support import assert_rows_equal, create_dataframe, table, collect_tuples

CODES_LAYOUT = TableSchema(
    "codes", (Field("code", width=2, required=True), Field("note", width=3))
)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    first_version = versioned_table.publish(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        versioned_table.publish(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) AS id"
            )
        )
    assert_rows_equal(versioned_table.read(), zip(range(3)))

    versioned_table.publish(versioned_table.read().filter("id > 0"))
    assert_rows_equal(versioned_table.read(), zip([1, 2]))
    assert_rows_equal(versioned_table.read(first_version), zip(range(3)))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_publish_writes_valid_rows_and_quarantines_rejects(
    spark, tmp_path, file_format
):
    df = create_dataframe(
        spark,
        CODES_LAYOUT.ddl,
        [("😀😀", None), ("", "ok"), (None, "long"), ("abc", "")],
    )
    version = VersionedTable(spark, str(tmp_path), CODES_LAYOUT, file_format).publish(
        check(df, CODES_LAYOUT)
    )
    reopened = VersionedTable(spark, str(tmp_path))
    assert version.metrics == {"rows": 2, "rejected": 2}
    assert_rows_equal(reopened.read(), [("😀😀", None), ("", "ok")])
    assert_rows_equal(
        reopened.rejects(),
        [
            (None, "long", ["missing:code", "too_long:note"]),
            ("abc", "", ["too_long:code"]),
        ],
    )


def test_copied_table_reads_its_own_files(spark, tmp_path):
    VersionedTable(spark, f"{tmp_path}/original").publish(spark.range(3))
    shutil.copytree(tmp_path / "original", tmp_path / "duplicate")
    df = VersionedTable(spark, f"{tmp_path}/duplicate").read()
    assert_rows_equal(df, zip(range(3)))
    assert all("/duplicate/" in path for path in df.inputFiles())


def test_append_is_idempotent_per_label(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for label in ("batch-1", "batch-11", "batch-1"):
        versioned_table.append(spark.range(2), label)
    assert_rows_equal(versioned_table.read(), zip([0, 0, 1, 1]))


def test_append_does_not_list_or_scan_full_commit_history(spark, tmp_path, monkeypatch):
    first_version = VersionedTable(spark, str(tmp_path)).append(
        spark.range(2), "batch-1"
    )
    for version_number in range(2, 5001):
        commit = asdict(replace(first_version, number=version_number, label=""))
        (tmp_path / "commits" / f"{version_number:08d}.json").write_text(
            json.dumps(commit)
        )
    file_accesses = []
    original_has = Folder.has
    original_names = Folder.names
    monkeypatch.setattr(
        Folder, "has", lambda *args: file_accesses.append(args) or original_has(*args)
    )
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: file_accesses.extend(original_names(*args))
        or original_names(*args),
    )
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.append(spark.range(2), "batch-1") == first_version
    assert versioned_table.append(spark.range(2), "batch-2").number == 5001
    assert len(file_accesses) < 60


def test_label_is_visible_only_after_its_commit_succeeds(spark, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            Folder, "write_text", Mock(side_effect=OSError("made-up failure"))
        )
        versioned_table.append(spark.range(1), "interrupted")
    assert versioned_table.latest("interrupted") is None
    versioned_table.append(spark.range(1, 2), "other")
    assert versioned_table.latest("interrupted") is None
    assert versioned_table.append(spark.range(1), "interrupted").number == 2
    assert_rows_equal(versioned_table.read(), zip([0, 1]))


def test_publish_raises_when_first_commit_is_missing(spark, tmp_path):
    Folder(spark, f"{tmp_path}/commits").write_text("00000002.json", "{}")
    with pytest.raises(RuntimeError, match="first commit"):
        VersionedTable(spark, str(tmp_path)).publish(spark.range(1))


def test_appends_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("caregrid.sources.versioned.APPENDS_PER_FOLDER", 3)
    versioned_table = VersionedTable(spark, str(tmp_path))
    folder_counts = [
        len(versioned_table.append(spark.range(i, i + 1), str(i)).folders)
        for i in range(7)
    ]
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3]
    assert_rows_equal(versioned_table.read(), zip(range(7)))


def test_concurrent_steps_inherit_job_group_and_scratch_scope(spark):
    def get_thread_context() -> tuple:
        return (
            spark.sparkContext.getLocalProperty("spark.jobGroup.id"),
            Path(scratch_path(spark, "rows")).parent,
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    with scratch_scope(spark):
        assert (
            run_concurrently(spark, get_thread_context, get_thread_context)
            == [get_thread_context()] * 2
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], max_folders=2)
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (None, "a")],
        [(1, "c")],
        [(3, "a"), (3, "b")],
        [(None, "d")],
    ]
    for batch_id, rows in enumerate(batches):
        upsert_table.upsert(
            create_dataframe(spark, "key int, value string", rows), str(batch_id)
        )
    assert len(upsert_table.writes.latest().folders) == 2
    assert_rows_equal(
        upsert_table.read(), [(1, "c"), (2, "a"), (3, "a"), (3, "b"), (None, "d")]
    )
    assert_rows_equal(
        upsert_table.read(create_dataframe(spark, "key int", [(None,), (2,)])),
        [(2, "a"), (None, "d")],
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [file_uri] = store(spark.range(5).coalesce(1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_preexisting_folder_is_never_deleted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create(temporary=True)
    with pytest.raises(PermissionError):
        folder.discard()
    assert tmp_path.exists()


def test_json_arrays_round_trip_and_split_large_sources(spark, odd_folder, tmp_path):
    records = read_table(spark, odd_folder, "registry_records")
    write_json_arrays(
        records,
        str(tmp_path / "files"),
        "source_file",
        "record_id",
        records_per_file=40,
    )
    record_counts = [
        len(json.loads(path.read_text()))
        for path in (tmp_path / "files").glob("part-*")
    ]
    assert sum(record_counts) == records.count() and max(record_counts) < 60
    assert_rows_equal(
        read_json_records(
            spark, str(tmp_path / "files"), INPUT_TABLES["registry_records"]
        ).drop("unreadable"),
        collect_tuples(records),
    )


def test_messages_are_decoded_with_declared_schema(spark):
    # Synthetic messages; the second is truncated.
    messages = create_dataframe(
        spark,
        "value binary",
        [(b'{"document_id": 1, "body": "[]", "more": 2}',), (b'{"docu',)],
    )
    assert_rows_equal(
        decode_messages(messages, "feed_documents"), [(1, "[]"), (None, None)]
    )
