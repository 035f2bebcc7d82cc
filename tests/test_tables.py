"""Test table storage and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokehouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    shared_root,
)
from spokehouse.sources.tables import KeyedTable, Partitioning, TableSpec
from spokehouse.sources.versions import WriteId
from tests.comparison import to_dict_by_key, rows

SPEC = TableSpec("things", "key string, value int", keys=("key",))
PARTITIONED_SPEC = replace(
    SPEC, partitioning=Partitioning("shelf", "string(value % 3)")
)

# A value of None deletes the key.
BATCHES = st.lists(
    st.dictionaries(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 9)),
    max_size=5,
)


def things(spark, *pairs):
    return spark.createDataFrame(pairs, SPEC.ddl).coalesce(1)


@pytest.mark.parametrize("spec", [SPEC, PARTITIONED_SPEC])
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(BATCHES)
def test_keyed_table_matches_dict_semantics(spark, tmp_path_factory, spec, batches):
    table, expected = KeyedTable(spark, str(tmp_path_factory.mktemp("table")), spec), {}
    for batch in batches:
        table.upsert(things(spark, *batch.items()), delete_when="value IS NULL")
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
    assert to_dict_by_key(table.read(), "key", "value") == expected
    keys_df = things(spark, ("a", 0), (None, 0)).select("key")
    assert to_dict_by_key(table.rows_for(keys_df), "key", "value") == {
        key: expected[key] for key in expected if key != "b"
    }


def test_upsert_writes_only_affected_partitions_and_is_idempotent(spark, warehouse):
    table = warehouse.keyed_table(PARTITIONED_SPEC)
    table.replace(things(spark, ("a", 0), ("b", 1)))
    table.upsert(things(spark, ("a", 2)), WriteId("job", 7))
    table.upsert(things(spark, ("a", 3)), WriteId("job", 7))
    table.replace(things(spark, ("a", 4)), WriteId("job", 6))
    assert rows(table.read()) == [("a", 2), ("b", 1)]
    assert rows(table.written_by(WriteId("job", 7))) == [("a", 2)]
    assert rows(table.read(version=1)) == [("a", 0), ("b", 1)]
    with pytest.raises(FileNotFoundError):
        table.read(version=3)


def test_interrupted_write_leaves_table_unchanged(
    spark, warehouse, stop_before_publishing
):
    table = warehouse.keyed_table(SPEC)
    log = warehouse.append_table(TableSpec("log", SPEC.ddl))
    for target, write in ((table, table.replace), (log, log.append)):
        write(things(spark, ("a", 1)))
        stop_before_publishing(target.path)
        with pytest.raises(RuntimeError, match="stopped"):
            write(things(spark, ("a", 2)))
        assert rows(target.read()) == [("a", 1)]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    log = warehouse.append_table(SPEC)
    assert log.read().isEmpty()
    for batch_id, value in (("first", 1), ("first", 2), (None, 3), (None, 3)):
        log.append(things(spark, ("a", value)), batch_id)
    assert rows(log.read(), "value") == [(1,), (3,), (3,)]


def test_retention_preserves_live_partitions_and_progress_markers(spark, warehouse):
    table = warehouse.keyed_table(PARTITIONED_SPEC)
    table.replace(things(spark, ("a", 0), ("b", 1)), WriteId("bulk", 1))
    for batch_id in (1, 2, 3):
        table.upsert(things(spark, ("b", 1 + 3 * batch_id)), WriteId("job", batch_id))
    expired = [
        str(Path(path).relative_to(table.path))
        for path in table.superseded(keep_versions=1)
    ]
    assert expired == [
        f"write=000000000{name}"
        for name in ("1.all.bulk.1/shelf=1", "2.some.job.1", "3.some.job.2")
    ]
    assert not any(
        path in file for path in expired for file in table.read().inputFiles()
    )
    assert rows(table.read()) == [("a", 0), ("b", 10)]


@pytest.mark.parametrize("stopped_at", ["_corrected", "_retracted", "batch=mixed"])
def test_interrupted_retraction_completes_on_retry(
    spark, warehouse, stop_before_publishing, stopped_at
):
    log = warehouse.append_table(SPEC)
    log.append(things(spark, ("a", 1)), "clean")
    log.append(things(spark, ("b", -1), ("c", None)), "mixed")
    stop_before_publishing(f"/{stopped_at}")
    with pytest.raises(RuntimeError, match="stopped"):
        log.retract(col("value") < 0)
    log.retract(col("value") < 0)
    assert rows(log.read()) == [("a", 1), ("c", None)]


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    df = spark.range(3)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert rows(df) == [(3,), (4,), (5,)]
    assert (
        len(list(Path(df.inputFiles()[0].removeprefix("file:")).parents[2].iterdir()))
        == 1
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "kept").touch()
    with scratch_scope(session):
        materialized_df = materialize(session.range(3))
        assert materialized_df.count() == 3
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
