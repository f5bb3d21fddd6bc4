"""Tests for versioned tables and the shared workspace folder."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from creditloom.storage import files
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.versioned import AppendTable, VersionedFolder
from creditloom.storage.workspace import materialize, get_shared_folder, create_local_df
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(6)
    schema = "key int, value int"
    table, expected = KeyedTable(
        spark, str(tmp_path), ["key"], compact_after=3
    ), dict.fromkeys(range(8), 0)
    table.replace(create_local_df(spark, expected.items(), schema))
    for step in range(1, 8):
        changes = {key: rng.choice([step, None]) for key in rng.sample(range(12), 5)}
        table.upsert(
            create_local_df(spark, changes.items(), schema),
            delete_where=isnull("value"),
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        assert_rows_equal(table.read(), expected.items())


def test_single_applicant_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["holder", "card"], compact_after=2, buckets=4
    )
    cards_df = spark.range(200).select(
        (col("id") % 50).alias("holder"), col("id").alias("card"), lit(0).alias("n")
    )
    table.replace(cards_df)
    batch_df = cards_df.where("holder = 7")
    initial_files = set(tmp_path.rglob("*.parquet"))
    for months in (1, 2, 3):
        table.upsert(batch_df.withColumn("n", lit(months)))
    (bucket,) = {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - initial_files
    }
    assert [
        path.split("/")[-2] for path in table.read(around=batch_df).inputFiles()
    ] == [bucket, bucket]
    assert_rows_equal(table.read().groupBy("n").count(), [(0, 196), (3, 4)])


def test_version_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    def commit_version(folder):
        with folder.new_version():
            pass

    writer = VersionedFolder(spark, str(tmp_path))
    list_calls = []
    original_child_names = files.child_names
    commit_version(writer)
    monkeypatch.setattr(
        files,
        "child_names",
        lambda *args: list_calls.append(1) or original_child_names(*args),
    )
    commit_version(writer)
    assert (writer.current().number, list_calls) == (2, [])
    commit_version(VersionedFolder(spark, str(tmp_path)))
    assert writer.current().number == 3


def test_same_size_file_edit_changes_folder_fingerprint(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "rows.csv").write_text("a\n1\n")
    original_fingerprint = files.footprint(spark, str(tmp_path))
    assert files.footprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "day=1" / "rows.csv").write_text("a\n2\n")
    assert files.footprint(spark, str(tmp_path)) != original_fingerprint


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert not table.exists()
    table.replace(spark.range(3).withColumn("value", lit("old")))
    failing_df = spark.range(8).withColumn(
        "value", when(col("id") < 7, "new").otherwise(raise_error("stop"))
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(SPARK_JOB_ERRORS):
            write(failing_df)
    with pytest.raises(KeyboardInterrupt), table.new_version() as path:
        failing_df.where("id < 7").write.parquet(path)
        raise KeyboardInterrupt
    assert_rows_equal(table.read(), [(0, "old"), (1, "old"), (2, "old")])
    table.upsert(failing_df.where("id = 0"))
    assert_rows_equal(table.read(), [(0, "new"), (1, "old"), (2, "old")])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(1)).inputFiles()
    )


def test_cluster_without_shared_folder_raises_error():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
