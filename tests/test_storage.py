from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import settings
from tallyhouse.sources import batched
from tallyhouse.sources.batched import RetractableTable, BatchedTable, UpsertTable
from tallyhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialise,
    new_scratch_path,
    shared_folder,
    temporary_table,
)
from tallyhouse.sources.store import Store
from tallyhouse.threads import run_concurrently
from tests.support import assert_rows_equal, make_df, get_physical_plan

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out put"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


def test_store_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    with pytest.raises(ValueError, match="holds other data"):
        Store(spark, str(tmp_path))


def test_replace_overwrites_existing_table(spark, store, pairs):
    store.replace("table", pairs(("a", 1)))
    Store(spark, store.root).replace("table", pairs(("b", 2)))
    assert_rows_equal(store.read("table"), [("b", 2)])


def test_replayed_batch_is_skipped_and_out_of_order_batch_is_rejected(store, pairs):
    table = BatchedTable(store, "table", KEY_VALUE_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.write(1, pairs(("a", 1)))
    table.write(3, pairs(("b", 2)))
    table.write(1, pairs(("c", 3)))
    assert_rows_equal(table.read_with_batch(), [("a", 1, 1), ("b", 2, 3)])
    assert_rows_equal(table.read(before=3), [("a", 1)])
    with pytest.raises(ValueError, match="comes too late"):
        table.write(2, pairs())


def test_uncommitted_batch_is_ignored_and_can_be_retried(store, pairs):
    table = BatchedTable(store, "table", KEY_VALUE_SCHEMA, partition_by=["value"])
    pairs(("half-written", 9)).write.partitionBy("value").parquet(
        store.path("table/batch=1")
    )
    assert_rows_equal(table.read(), [])
    table.write(1, pairs(("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)])


def test_recovers_from_incomplete_commit_or_empty_pointer_file(store, pairs):
    table = BatchedTable(store, "table", KEY_VALUE_SCHEMA)
    table.write(1, pairs(("a", 1)))
    for pointer in ("[2, 1]", ""):
        table.folder.write_text(batched.LATEST_FILE, pointer)
        assert table.next_batch() == 2
    table.write(2, pairs(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_replace_supersedes_all_earlier_batches(store, pairs):
    table = BatchedTable(store, "table", KEY_VALUE_SCHEMA, partition_by=["value"])
    table.write(1, pairs(("a", 1), ("b", 2)))
    table.write(2, pairs(("d", 1)))
    assert table.superseded_folders() == []
    table.write(10, pairs(("e", 2)), replace=True)
    assert_rows_equal(table.read(), [("e", 2)])
    assert table.superseded_folders() == [
        store.path(f"table/batch={n}") for n in (1, 2)
    ]


@pytest.mark.parametrize("bystanders", [0, 5_000])
def test_retractions_persist_after_compaction(store, pairs, monkeypatch, bystanders):
    def with_status(*rows):
        return pairs(*rows).withColumn("status", F.lit("good"))

    monkeypatch.setattr(batched, "FOLDERS_PER_MERGE", 3)
    table = RetractableTable(store, "table", KEY_VALUE_SCHEMA, ["key"])
    unchanged_rows = [(f"other {n}", -1) for n in range(bystanders)]
    table.write(0, with_status(("a", 0), (None, 0), *unchanged_rows))
    assert "Join" not in get_physical_plan(table.read())
    for batch in range(1, 6):
        stale_df = table.read_with_batch().filter("value >= 0")
        table.amend(batch, with_status(("a", batch), (None, batch)), stale_df)
    assert_rows_equal(
        table.read().drop("status"), [("a", 5), (None, 5), *unchanged_rows]
    )
    assert any("-" in folder for folder in table.live_folders())


@pytest.mark.parametrize(("prefer", "current"), [((), 8), (["value"], 1)])
def test_upsert_table_keeps_one_row_per_key_after_compaction(
    store, pairs, monkeypatch, prefer, current
):
    monkeypatch.setattr(batched, "FOLDERS_PER_MERGE", 2)
    table = UpsertTable(store, "table", KEY_VALUE_SCHEMA, ["key"], prefer)
    values = [5, 1, None, 7, 8]
    for batch, value in enumerate(values):
        table.write(batch, pairs(("shared", value), (f"own {batch}", value)))
    unique_key_rows = [(f"own {batch}", value) for batch, value in enumerate(values)]
    assert_rows_equal(table.read(), [("shared", current), *unique_key_rows])
    assert table.live_folders() == ["batch=0-3", "batch=4"]


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, store, pairs):
    table = UpsertTable(store, "table", KEY_VALUE_SCHEMA, ["key"])
    table.write(
        0, spark.range(50_000).selectExpr("md5(nullif(string(id), '0')) key", "0 value")
    )
    for batch in range(1, 15):
        table.write(batch, pairs((None, batch)))
    assert table.live_folders() == ["batch=0", "batch=1-12", "batch=13", "batch=14"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "LeftAnti, BuildRight" in get_physical_plan(table.read())
        assert_rows_equal(table.read().groupBy("value").count(), [(0, 49_999), (14, 1)])


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialised_df = materialise(spark.range(3), "lasting")
    with temporary_table(spark.range(5), "passing") as temp_df:
        [file_uri, *_] = temp_df.inputFiles()
        assert temp_df.count() == 5
    assert not Path(urlparse(file_uri).path).parent.exists()
    assert materialised_df.count() == 3


def make_stub_session(master, **conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_configured_shared_folder():
    cluster_session = make_stub_session(
        "yarn", **{SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert new_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


def test_local_mode_defaults_to_single_temp_directory():
    session = make_stub_session("local[4]")
    folder = shared_folder(session)
    assert Path(folder).is_dir()
    assert shared_folder(session) == folder


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session(master))


def test_run_concurrently_raises_after_remaining_tasks_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(9).count()))
    assert results == [9]
