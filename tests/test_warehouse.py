"""Tests for table publishing, the raw store and the scratch folder."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from lanebook.scratch import materialize, scratch_scope, get_checkpoint_folder
from lanebook.sources import storage
from lanebook.sources.claims import LEASE_SECONDS, WarehouseBusy
from lanebook.sources.storage import StoragePath
from lanebook.sources.warehouse import Warehouse
from tests.support import day, make_sale, settings, stored, table, values


def test_files_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    machines = Warehouse(spark, str(tmp_path), grace_seconds=0).machines
    machines.replace(spark.range(1))
    (previous_path,) = machines.paths()
    monkeypatch.setattr(storage, "_made_here", set())
    machines.replace(spark.range(1))
    assert Path(previous_path).exists() and previous_path in machines.superseded_paths()
    with pytest.raises(PermissionError):
        StoragePath(spark, previous_path).remove()


def test_appended_folders_are_compacted_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lanebook.sources.tables.MERGE_WIDTH", 3)
    log_table = Warehouse(spark, str(tmp_path), grace_seconds=0).table(
        "log", spark.range(1).schema
    )
    for i in range(13):
        log_table.append(spark.range(i, i + 1, 1, 1))
    assert values(log_table.read()) == list(range(13))
    assert len(log_table.paths()) == len(list(tmp_path.glob("log/write=*"))) == 3


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    orders_df = table(spark, "raw_store", [stored("a", "2026-05-01 10:00:00")])
    warehouse.raw_store.replace(orders_df)
    for write in (warehouse.raw_store.replace, warehouse.raw_store.upsert):
        with pytest.raises(PySparkException):
            write(orders_df.withColumn("ddbh", F.raise_error("lost").cast("string")))
    assert values(warehouse.raw_store.read(), "ddbh") == ["n-a"]


def test_second_publish_from_same_base_version_fails(warehouse):
    base_version = warehouse.machines.version()
    warehouse.machines.publish(base_version, [], writer="first")
    with pytest.raises(FileExistsError):
        warehouse.machines.publish(base_version, [], writer="second")
    assert warehouse.machines.note("writer") == "first"


def test_compaction_preserves_appended_rows_and_metadata(spark, warehouse):
    log_table = warehouse.table("log", spark.range(1).schema)
    for i in range(3):
        log_table.append(spark.range(i, i + 1), last=i)
    log_table.compact()
    assert (
        values(log_table.read()),
        len(log_table.paths()),
        log_table.note("last"),
    ) == ([0, 1, 2], 1, 2)


def test_swap_rows_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    payment_times = {
        "stays": "2026-05-01 10:00:00",
        "moves": "2026-05-02 10:00:00",
        None: None,
        "undated": None,
    }
    warehouse.book.replace(
        table(
            spark,
            "order_book",
            [
                make_sale(paid_at, order_number=key)
                for key, paid_at in payment_times.items()
            ],
        )
    )
    unaffected_paths = [
        path for path in warehouse.book.paths() if path.endswith("2026-05-01")
    ]

    new_rows_df = table(
        spark,
        "order_book",
        [make_sale("2026-05-03 10:00:00", order_number=key) for key in ("moves", None)],
    )
    old_rows_df = warehouse.book.read().filter(
        "order_number = 'moves' OR order_number IS NULL"
    )
    warehouse.book.swap_rows("order_number", old_rows_df, new_rows_df)

    assert dict(values(warehouse.book.read(), "order_number", "order_date")) == {
        "stays": day("2026-05-01"),
        "moves": day("2026-05-03"),
        None: day("2026-05-03"),
        "undated": None,
    }
    assert len(warehouse.book.paths()) == 3
    assert unaffected_paths[0] in warehouse.book.paths()
    assert [Path(path).name for path in warehouse.book.superseded_paths()] == [
        "order_date=2026-05-02",
        "order_date=__HIVE_DEFAULT_PARTITION__",
        "000000000001.json",
    ]


@pytest.mark.parametrize("buckets", [None, 3])
def test_store_retains_change_history_until_compaction(spark, warehouse, buckets):
    store = warehouse.raw_store
    store.replace(table(spark, "raw_store", [stored("a", "1"), stored("b", "1")]))
    store.upsert(
        table(spark, "raw_store", [stored("a", "2"), stored("c", "2")]),
        day("2026-05-11"),
    )
    store.upsert(table(spark, "raw_store", [stored("a", None)]), day("2026-05-12"))
    expected = [
        ("a", None, day("2026-05-12")),
        ("b", "1", day("2026-05-12")),
        ("c", "2", day("2026-05-12")),
    ]

    assert values(store.read(), "order_key", "zfsj", "fetched_through") == expected
    assert values(store.changes_since(1).after, "order_key", "zfsj") == [
        ("a", None),
        ("c", "2"),
    ]
    assert values(store.changes_since(1).before, "order_key", "zfsj") == [("a", "1")]
    assert values(store.changes_since(2).before, "order_key", "zfsj") == [("a", "2")]

    store.table.compact(buckets)
    assert len(store.table.files.paths()) == 1
    assert values(store.read(), "order_key", "zfsj", "fetched_through") == expected
    assert store.changes_since(2) is None
    assert store.changes_since(3).after.isEmpty()


def test_store_without_buckets_or_counts_is_migrated_on_next_upsert(spark, warehouse):
    store = warehouse.raw_store
    store.table.files.replace(
        table(spark, "raw_store", [stored("a", "1"), stored("b", "1")]), revision=1
    )
    store.upsert(table(spark, "raw_store", [stored("a", "2")]))
    assert (store.size(), values(store.read(), "order_key", "zfsj")) == (
        2,
        [("a", "2"), ("b", "1")],
    )
    assert store.changes_since(1) is None


def test_warehouse_lock_is_exclusive(warehouse):
    with warehouse.exclusive(), pytest.raises(WarehouseBusy), warehouse.exclusive():
        pass
    with warehouse.exclusive():
        pass


def test_running_job_renews_its_lease(warehouse):
    with warehouse.exclusive(lease_seconds=2):
        time.sleep(3.5)
        with pytest.raises(WarehouseBusy), warehouse.exclusive(lease_seconds=2):
            pass
        warehouse.machines.publish(warehouse.machines.version(), [])


def test_publish_fails_when_lease_cannot_be_renewed(warehouse, monkeypatch):
    def raise_storage_error(path):
        raise Py4JError("storage is gone")

    with warehouse.exclusive(lease_seconds=0.3):
        monkeypatch.setattr(StoragePath, "touch", raise_storage_error)
        time.sleep(0.6)
        with pytest.raises(WarehouseBusy, match="ran out"):
            warehouse.machines.publish(warehouse.machines.version(), [])


def test_lease_of_crashed_job_expires(warehouse):
    orphaned_lock = (
        Path(warehouse.path("_claims")) / "claim-of-a-crashed-job" / "application"
    )
    orphaned_lock.parent.mkdir(parents=True)
    orphaned_lock.touch()
    with pytest.raises(WarehouseBusy), warehouse.exclusive():
        pass
    os.utime(orphaned_lock, (time.time() - LEASE_SECONDS - 1,) * 2)
    with warehouse.exclusive():
        assert orphaned_lock.exists()


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "someone else's").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
            spark
        ):
            assert values(materialize(spark.range(2))) == [0, 1]
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_checkpoint_folder_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
