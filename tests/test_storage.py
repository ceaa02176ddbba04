"""Test versioned stores, keyed tables, file publishing and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from loanbook.errors import InvalidSettings, MissingOutput
from loanbook.operators.joins import BROADCAST_LIMIT_SETTING
from loanbook.storage.files import publish_file, write_text_file
from loanbook.storage.keyed import BUCKETS_SETTING, KeyedTable
from loanbook.storage.scratch import make_scratch_folder, get_checkpoint_folder
from loanbook.storage.store import Store


def test_uncommitted_version_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(MissingOutput):
        store.latest()
    with store.new_version() as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.new_version() as version:
        version.write("numbers", spark.range(10, 13))
        raise InterruptedError
    assert store.read("numbers").count() == 2

    with store.new_version() as version:
        version.write("numbers", spark.range(10, 13))
    reopened = Store(spark, str(tmp_path))
    assert [version.number for version in reopened.versions()] == [0, 1]
    assert reopened.latest().read("numbers").count() == 3
    assert reopened.read("numbers").count() == 5


@pytest.mark.parametrize("compact_after", [1, 2, 50])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, compact_after):
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "rows", key="key", compact_after=compact_after)
    expected = {}
    for batch_id, keys in enumerate(["aab", "bbc", "a", "dc", "b"]):
        batch_df = spark.createDataFrame(
            pa.table({"key": list(keys), "batch": [batch_id] * len(keys)})
        )
        with store.new_version() as version:
            table.upsert(version, batch_df)
        expected.update({key: [(key, batch_id)] * keys.count(key) for key in keys})
        assert sorted(table.read().collect()) == sorted(sum(expected.values(), []))

    lookup_keys_df = spark.createDataFrame(pa.table({"key": ["a", "c", "c", "z"]}))
    assert sorted(table.rows_of(lookup_keys_df).collect()) == [("a", 2), ("c", 3)]


def test_single_key_lookup_and_compaction_touch_one_bucket(spark, tmp_path, configure):
    configure(BUCKETS_SETTING, 16)
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "rows", key="id", compact_after=2)
    key_df = spark.range(7, 8)
    with store.new_version() as version:
        table.replace(version, spark.range(1_000).selectExpr("id", "0 AS batch"))
    configure(BUCKETS_SETTING, 3)
    input_file_counts = []
    for batch_id in (1, 2, 3):
        with store.new_version() as version:
            table.upsert(version, key_df.selectExpr("id", f"{batch_id} AS batch"))
        result_df = table.rows_of(key_df)
        assert result_df.collect() == [(7, batch_id)]
        assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
        input_file_counts.append(len(result_df.inputFiles()))
    assert input_file_counts == [2, 3, 2]
    assert 30 < version.read("rows").count() < 100
    assert table.read().groupBy().agg(
        {"batch": "sum", "id": "count"}
    ).first().asDict() == {
        "sum(batch)": 3,
        "count(id)": 1_000,
    }


def test_read_avoids_shuffle_when_changed_keys_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    configure(BROADCAST_LIMIT_SETTING, 20_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "rows", key="id")
    for step in (1, 2, 3):
        batch_df = spark.range(0, 9_000, step).selectExpr("id", f"{step} AS batch")
        with store.new_version() as version:
            table.upsert(version, batch_df)
    result_df = table.read()
    expected = [
        (n, max(step for step in (1, 2, 3) if n % step == 0)) for n in range(9_000)
    ]
    assert sorted(result_df.collect()) == expected
    assert (
        "Exchange hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_bucket_is_sorted_by_multiple_tasks(spark, tmp_path, configure):
    configure(BUCKETS_SETTING, 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "rows", key="id")
    with store.new_version() as version:
        table.replace(
            version,
            spark.range(100_000, numPartitions=4).selectExpr("id", "0 AS batch"),
        )
    assert len(table.read().inputFiles()) > 1
    with store.new_version() as version:
        table.upsert(
            version, spark.range(0, 100_000, 10).selectExpr("id", "1 AS batch")
        )
    assert dict(table.read().groupBy("batch").count().collect()) == {
        0: 90_000,
        1: 10_000,
    }


def test_publish_file_replaces_target_atomically(spark, tmp_path):
    target = tmp_path / "out" / "numbers.csv"

    def fail_after_partial_write(staging_dir):
        write_text_file(spark, f"{staging_dir}/part-0", "half")
        raise InterruptedError

    publish_file(spark, str(target), spark.range(1, numPartitions=1).write.csv)
    publish_file(spark, str(target), spark.range(2, numPartitions=1).write.csv)
    with pytest.raises(InterruptedError):
        publish_file(spark, str(target), fail_after_partial_write)
    assert target.read_text() == "0\n1\n"
    assert list(target.parent.iterdir()) == [target]


def test_publish_file_rejects_directory_target(spark, tmp_path):
    with pytest.raises(InvalidSettings, match="is a folder"):
        publish_file(spark, str(tmp_path), spark.range(1).write.csv)


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first, second = (Path(make_scratch_folder(spark, "trial")) for _ in range(2))
    assert first != second
    assert first.parent == Path(get_checkpoint_folder(spark))


def test_cluster_requires_checkpoint_dir_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettings, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
