"""Tests for table storage and staged intermediate results, including task and write failures."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, expr

from pricetrail import workspace
from pricetrail.operators.ordering import number_rows
from pricetrail.sources.table import Table, build_start_date_filter
from tests.builders import day, make_df
from tests.comparison import rows

SCHEMA = "d date, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    partitioned_table = Table(spark, tmp_path / "a table", ["d"])
    partitioned_table.overwrite(
        make_df(spark, SCHEMA, [(day(1), 1), (day(2), 2), (day(3), 3)])
    )
    return partitioned_table


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert Table(spark, tmp_path, schema=SCHEMA).read().dtypes == [
        ("d", "date"),
        ("value", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_replace_partitions_clears_matching_partitions_without_new_rows(spark, table):
    unchanged_folder = table.version().folders[0]
    table.replace_partitions(
        make_df(spark, SCHEMA, [(day(3), 30)]), build_start_date_filter("d", day(2))
    )
    assert rows(table.read()) == [(day(1), 1), (day(3), 30)]
    assert unchanged_folder in table.version().folders
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        str(day(2)),
        str(day(3)),
    ]


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", -col("value")))
    table.append(snapshot_df.filter("value = 1"))
    assert rows(snapshot_df, "value") == [(1,), (2,), (3,)]
    assert rows(table.read(), "value") == [(-3,), (-2,), (-1,), (1,)]


def test_compact_rewrites_only_fragmented_partitions(spark, table):
    unfragmented_folders = table.version().folders[:2]
    table.append(make_df(spark, SCHEMA, [(day(3), 4)]), mark="kept")
    table.compact()
    assert rows(table.read(), "value") == [(1,), (2,), (3,), (4,)]
    assert (table.version().folders[:-1], table.version().mark) == (
        unfragmented_folders,
        "kept",
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", expr("if(value = 3, raise_error('stopped'), 0)")
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df)
    assert rows(table.read(), "value") == [(1,), (2,), (3,)]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path, many_slices):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    target_table = Table(spark, tmp_path)
    target_table.append(
        inject_task_failures(
            number_rows(inject_task_failures(spark.range(0, 500, 1, 3)), [desc("id")])
        )
    )
    assert rows(target_table.read()) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]


def test_concurrent_write_from_stale_version_is_rejected(spark, table, monkeypatch):
    stale_version = table.version()
    Table(spark, table.path, ["d"]).append(make_df(spark, SCHEMA, [(day(4), 4)]))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="Another job"
    ):
        patch.setattr(table, "version", lambda: stale_version)
        table.append(make_df(spark, SCHEMA, [(day(5), 5)]))
    assert rows(table.read(), "value") == [(1,), (2,), (3,), (4,)]


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
