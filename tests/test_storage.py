"""Tests for batch stores and scratch tables."""

import re
from types import SimpleNamespace

import pytest

from patientfold.sources import scratch
from patientfold.sources.batch_store import MAX_LAYERS, BatchStore, TableSpec
from patientfold.sources.literals import create_small_dataframe
from tests.support import to_multiset

SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(
        spark,
        str(tmp_path),
        {"keyed": TableSpec(SCHEMA, ("key",), "key"), "log": TableSpec(SCHEMA)},
    )


def commit_batch(store, *rows):
    with store.new_batch() as batch:
        batch.write(
            "keyed",
            create_small_dataframe(store.spark, rows, SCHEMA),
            deleted_if="value IS NULL",
        )
        batch.write("log", create_small_dataframe(store.spark, rows, SCHEMA))


def test_batches_upsert_and_delete_keys_and_preserve_earlier_snapshots(store):
    assert store.read("keyed").collect() == []
    commit_batch(store, ("a", 1), ("b", 1), ("c", 1))
    commit_batch(store, ("a", 2), ("b", None), ("d", 2))
    store.compact()
    commit_batch(store, ("b", 3), ("d", None))

    assert to_multiset(store.read("keyed")) == to_multiset(
        [("a", 2), ("b", 3), ("c", 1)]
    )
    assert to_multiset(store.read("keyed", as_of=1)) == to_multiset(
        [("a", 2), ("c", 1), ("d", 2)]
    )
    assert to_multiset(
        store.read("keyed", 0, store.written_after("keyed", 0).select("key"))
    ) == to_multiset([("a", 1), ("b", 1)])
    assert store.read("log").count() == 8
    assert not any("0000000000-" in path for path in store.read("keyed").inputFiles())


def test_compaction_limits_layer_count_without_rewriting_large_base_layer(spark, store):
    with store.new_batch() as batch:
        batch.write(
            "keyed", spark.range(200_000).selectExpr("string(id) AS key", "0 AS value")
        )
    for batch_id in range(1, 51):
        with store.new_batch() as batch:
            batch.write(
                "keyed",
                create_small_dataframe(spark, [(str(batch_id % 7), batch_id)], SCHEMA),
                deleted_if="value = 44",
            )

    layers = {
        re.search(r"_layer=(\d+-\d+)", path)[1]
        for path in store.read("keyed").inputFiles()
    }
    assert len(layers) <= MAX_LAYERS and "0000000000-0" in layers
    changed_keys_df = create_small_dataframe(
        spark, [(str(key), 0) for key in range(7)], SCHEMA
    )
    assert to_multiset(store.read("keyed", matching=changed_keys_df)) == to_multiset(
        (str(batch_id % 7), batch_id) for batch_id in range(45, 51)
    )
    assert to_multiset(store.read("keyed", 20, changed_keys_df)) == to_multiset(
        (str(batch_id % 7), batch_id) for batch_id in range(14, 21)
    )


def test_batch_is_not_visible_until_committed(store):
    commit_batch(store, ("a", 1))
    with pytest.raises(InterruptedError), store.new_batch() as batch:
        batch.write("keyed", create_small_dataframe(store.spark, [("a", 99)], SCHEMA))
        assert to_multiset(store.read("keyed")) == to_multiset([("a", 1)])
        raise InterruptedError
    commit_batch(store, ("b", 2))
    assert to_multiset(store.read("keyed")) == to_multiset([("a", 1), ("b", 2)])


def test_rejects_concurrent_writer_and_stale_batch_id(store):
    with pytest.raises(RuntimeError, match="Another writer"), store.new_batch():
        commit_batch(store, ("a", 1))
    with pytest.raises(ValueError, match="not newer"), store.new_batch(0):
        pass


def test_temporary_scratch_deletes_only_tables_written_in_its_scope(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary_scratch(spark):
        temp_df, counts = scratch.materialize_and_count(
            spark.range(5), "passing", "id > 2", "true"
        )
        assert counts == [2, 5]
    assert retained_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.collect()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session, "table").startswith(
        "hdfs:///shared/patientfold-"
    )
