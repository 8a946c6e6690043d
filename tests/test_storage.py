"""Tests for directory publishing, scratch storage, text files and tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedFailure, create_df, collect_sorted, write_files
from wattloom.sources.files import publishing, write_text_file
from wattloom.sources.scratch import CHECKPOINT_DIR_KEY, materialize, new_scratch_path
from wattloom.sources.tables import (
    KeyedTable,
    Table,
    partition_by_bucket,
    partition_by_month,
)


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key INT, value STRING")


def test_output_is_published_only_on_context_exit(spark, tmp_path):
    with publishing(spark, str(tmp_path / "out")) as staging_dir:
        write_text_file(spark, f"{staging_dir}/note", "done")
        assert not (tmp_path / "out").exists()
    assert (tmp_path / "out" / "note").read_text() == "done"


def test_publishing_cleans_up_on_failure(spark, tmp_path):
    with pytest.raises(SimulatedFailure), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        write_text_file(spark, f"{staging_dir}/note", "half")
        raise SimulatedFailure
    assert not list(tmp_path.iterdir())


def test_publishing_does_not_overwrite_concurrent_output(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        write_text_file(spark, f"{staging_dir}/note", "mine")
        write_files(tmp_path / "out", theirs=["line"])
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "theirs.txt"]


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    materialized_df = materialize(session.range(5))
    assert materialized_df.count() == 5
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    for value in ("first", "again"):
        table.append(create_key_value_df(spark, (1, value)), label="batch-1")
    table.append(create_key_value_df(spark, (2, "next")), label="batch-10")
    assert collect_sorted(table.read()) == [(1, "first"), (2, "next")]
    assert collect_sorted(table.written_as("batch-1")) == [(1, "first")]


def test_replace_preserves_existing_reader_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_key_value_df(spark, (1, "a"), (2, "b")))
    snapshot = table.read()
    table.replace(snapshot.filter("key = 2"))
    assert (collect_sorted(snapshot), collect_sorted(table.read())) == (
        [(1, "a"), (2, "b")],
        [(2, "b")],
    )
    assert [Path(folder).parent for folder in table.superseded_folders()] == [tmp_path]


def test_append_new_skips_existing_ids(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append_new(create_key_value_df(spark, (1, "a")), "key")
    table.append_new(create_key_value_df(spark, (1, "again"), (2, "b")), "key")
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_merge_applies_latest_upsert_or_delete_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(
        create_key_value_df(spark, (1, "kept"), (2, "old"), (3, "doomed"), (4, "old"))
    )
    table.merge(
        create_key_value_df(spark, (2, "new"), (5, "brief")),
        deletes=create_key_value_df(spark, (3, ""), (4, "")),
    )
    delete_keys = create_key_value_df(spark, (5, ""), (6, ""), (7, ""))
    table.merge(create_key_value_df(spark, (4, "back"), (6, None)), deletes=delete_keys)
    expected = [(1, "kept"), (2, "new"), (4, "back"), (6, None)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(table.lookup(spark.range(4).toDF("key"))) == expected[:2]
    table.compact()
    assert collect_sorted(table.read()) == expected


def test_repeated_merges_trigger_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(18):
        table.merge(
            create_key_value_df(spark, (batch_id % 2, str(batch_id))),
            label=f"batch-{batch_id}",
        )
        table.compact_if_due()
    assert len(table.superseded_folders()) == 17
    assert table.has("batch-3")
    assert collect_sorted(table.read()) == [(0, "16"), (1, "17")]


def test_append_compaction_skips_large_existing_folder(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(100, 100_100))
    for batch_id in range(17):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        table.compact_if_due()
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) == 3 and "000000000" in folders
    assert table.read().count() == table.read().distinct().count() == 100_017


def test_small_merges_keep_partition_file_count_bounded(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], partition_by_bucket(spark, "key", 1)
    )
    with mock.patch("wattloom.sources.tables._MAX_PIECES", 2):
        for batch_id in range(6):
            table.merge(
                create_key_value_df(spark, (batch_id, "new"), (9, str(batch_id)))
            )
            assert len(table.read().inputFiles()) <= 3
    assert collect_sorted(table.read()) == [
        *((batch_id, "new") for batch_id in range(6)),
        (9, "5"),
    ]


def test_lookups_and_merges_prune_partitions(strained, tmp_path):
    days = strained.range(900).selectExpr(
        "id % 9 AS key", "DATE'2024-01-01' + int(id / 9) AS day"
    )
    partitioning = partition_by_month("day") | partition_by_bucket(strained, "key", 3)
    table = KeyedTable(strained, str(tmp_path), ["key", "day"], partitioning)
    table.replace(days.withColumn("value", F.lit("old")))
    files_before = set(table.read().inputFiles())
    key_df = days.filter("key = 4 AND day = '2024-02-03'")
    assert len(files_before) == 4 * 3
    assert [
        len(table.read(filter_df).inputFiles())
        for filter_df in (key_df, key_df.select("key"))
    ] == [1, 4]

    reopened = KeyedTable(strained, str(tmp_path), ["key", "day"])
    reopened.merge(
        key_df.withColumn("value", F.lit("new")),
        days.filter("day >= '2024-04-01'"),
        "fix",
    )
    files_after = set(table.read().inputFiles())
    assert (len(files_after - files_before), len(files_before - files_after)) == (
        1,
        1 + 3,
    )
    assert collect_sorted(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 91 * 9 - 1),
    ]
    assert collect_sorted(table.written_as("fix")) == collect_sorted(
        table.lookup(key_df)
    )
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
