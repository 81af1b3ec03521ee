import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallybook.errors import LocationError, WriteConflictError
from tallybook.jobs.housekeeping import compact_recent_writes
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import create_scratch_folder, scratch_scope
from tallybook.sources.tables import CRM_ACCOUNTS, USAGE_EVENTS
from tallybook.sources.warehouse import Warehouse, open_tables, create_working_copy
from tests.builders import event, make_table_df, to_sorted_tuples, write_tables
from tests.second_writer import NUM_COMMITS, increment_counter


def account(external_id, name):
    return {
        "crm_id": f"id-{external_id}",
        "external_id": external_id,
        "account_name": name,
    }


def upsert(warehouse, *rows, base=None):
    changes = {CRM_ACCOUNTS: make_table_df(warehouse.spark, CRM_ACCOUNTS, rows)}
    return warehouse.commit(base or warehouse.snapshot(), add=changes)


def names(tables):
    return dict(
        to_sorted_tuples(tables.read(CRM_ACCOUNTS), "external_id", "account_name")
    )


def test_upsert_replaces_entire_row_and_preserves_old_snapshots(spark, warehouse_of):
    warehouse = warehouse_of(crm_accounts=[account("a", "first"), account("b", "kept")])
    old_snapshot = warehouse.snapshot()
    upsert(warehouse, account("a", "second"), account("c", "new"))
    new_snapshot = upsert(warehouse, account("a", None))

    assert (
        names(new_snapshot)
        == names(warehouse.compact(CRM_ACCOUNTS))
        == {"a": None, "b": "kept", "c": "new"}
    )
    assert len(warehouse.snapshot().folders_of(CRM_ACCOUNTS)) == 1
    assert names(old_snapshot) == {"a": "first", "b": "kept"}
    keys_df = create_literal_df(spark, [("a",), ("x",)], "external_id string")
    assert to_sorted_tuples(new_snapshot.lookup(CRM_ACCOUNTS, keys_df)) == [
        ("id-a", "a", None)
    ]


def test_multi_table_commit_is_atomic_on_write_failure(spark, warehouse_of):
    warehouse = warehouse_of()
    failing_df = (
        make_table_df(spark, USAGE_EVENTS, [event(1)])
        .repartition(1)
        .withColumn("meter", raise_error("stop"))
    )
    changes = {
        CRM_ACCOUNTS: make_table_df(spark, CRM_ACCOUNTS, [account("a", "lost")]),
        USAGE_EVENTS: failing_df,
    }
    with pytest.raises(PySparkException):
        warehouse.commit(warehouse.snapshot(), add=changes, marks={"progress": 1})

    assert (warehouse.snapshot().version, warehouse.snapshot().marks) == (1, {})
    assert names(upsert(warehouse, account("b", "retried"))) == {"b": "retried"}


def test_writers_conflict_only_on_same_table_or_mark(warehouse_of):
    warehouse = warehouse_of()
    base = warehouse.snapshot()
    upsert(warehouse, account("a", "winner"), base=base)
    warehouse.commit(base, marks={"progress": 1})

    with pytest.raises(WriteConflictError):
        upsert(warehouse, account("a", "loser"), base=base)
    with pytest.raises(WriteConflictError):
        warehouse.commit(base, marks={"progress": 2})
    assert (names(warehouse.snapshot()), warehouse.snapshot().marks) == (
        {"a": "winner"},
        {"progress": 1},
    )


def test_concurrent_applications_do_not_lose_commits(warehouse_of):
    warehouse = warehouse_of()
    command = [sys.executable, "-m", "tests.second_writer", warehouse.root]
    with subprocess.Popen(command, cwd=Path(__file__).parents[1]) as writer_process:
        local_commits = 0
        while writer_process.poll() is None:
            if "count" in warehouse.snapshot().marks and local_commits < NUM_COMMITS:
                local_commits += 1
                increment_counter(warehouse)
    assert writer_process.returncode == 0 and local_commits > 0
    assert warehouse.snapshot().marks == {"count": local_commits + NUM_COMMITS}


def test_compaction_does_not_conflict_with_concurrent_writer(warehouse_of):
    warehouse = warehouse_of(crm_accounts=[account("a", "first")])
    base = upsert(warehouse, account("b", "second"))
    warehouse.compact(CRM_ACCOUNTS)
    assert names(upsert(warehouse, account("a", "third"), base=base)) == {
        "a": "third",
        "b": "second",
    }


def test_compact_recent_writes_preserves_rows_and_limits_folder_count(warehouse_of):
    warehouse = warehouse_of(crm_accounts=[account("kept", "0")])
    folder_counts = []
    for i in range(1, 7):
        upsert(warehouse, account("odd" if i % 2 else "even", str(i)))
        compact_recent_writes(warehouse, [CRM_ACCOUNTS], step=2)
        folder_counts.append(len(warehouse.snapshot().folders_of(CRM_ACCOUNTS)))
    assert folder_counts == [2, 2, 3, 2, 3, 3]
    assert names(warehouse.snapshot()) == {"kept": "0", "odd": "5", "even": "6"}


def test_snapshot_returns_latest_version_for_any_history_length(warehouse_of):
    warehouse = warehouse_of()
    for version in range(2, 20):
        warehouse.commit(warehouse.snapshot(), marks={"progress": version})
        assert warehouse.snapshot().marks == {"progress": version}


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source = write_tables(tmp_path, crm_accounts=[account("a", "original")])
    original_files = {path: path.read_bytes() for path in Path(source).rglob("*")}
    working_copy = create_working_copy(spark, source)
    upsert(working_copy, account("a", "changed"))
    copy_of_copy = create_working_copy(spark, working_copy.root)

    assert names(upsert(copy_of_copy, account("a", "changed again"))) == {
        "a": "changed again"
    }
    assert names(open_tables(spark, working_copy.root)) == {"a": "changed"}
    assert {
        path: path.read_bytes() for path in Path(source).rglob("*")
    } == original_files


def test_warehouse_rejects_existing_root_missing_source_and_uninitialized_path(
    spark, warehouse_of, tmp_path
):
    with pytest.raises(LocationError):
        Warehouse.create(spark, warehouse_of().root)
    with pytest.raises(LocationError):
        Warehouse.create(spark, str(tmp_path / "new"), str(tmp_path / "absent"))
    with pytest.raises(LocationError):
        Warehouse(spark, str(tmp_path)).snapshot()


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    existing_folder = create_scratch_folder(spark, "step")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "step")
    folders = (existing_folder, scoped_folder, create_scratch_folder(spark, "step"))
    assert [HadoopFileSystem(spark, folder).exists(folder) for folder in folders] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LocationError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
