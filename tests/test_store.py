from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from feelift import TableStore
from feelift.sources.files import FileSystem
from feelift.sources.scratch import get_checkpoint_dir
from tests.faults import commits_fail, corrupt_other_partitions
from tests.marketplace import day
from tests.metrics import get_input_files


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        [(day(d), v) for d, v in pairs], "created_date date, value int"
    )


def values(df):
    return sorted(row.value for row in df.collect())


def test_self_overwrite_keeps_previous_snapshot_readable(store, rows):
    store.write("t", rows((0, 1), (1, 2)))
    snapshot_df = store.read("t")
    store.write("t", snapshot_df.withColumn("value", col("value") * 10))
    assert (values(snapshot_df), values(store.read("t"))) == ([1, 2], [10, 20])
    (unused_dir,) = store.unused_folders("t")
    assert all(unused_dir in path for path in snapshot_df.inputFiles())


def test_failed_write_leaves_rows_and_labels_unchanged(store, rows):
    store.write("t", rows((0, 1)), labels={"batch": 1})
    with pytest.raises(Exception, match="made-up failure"):
        failing_col = when(col("value") > 2, raise_error("made-up failure")).otherwise(
            col("value")
        )
        store.write(
            "t",
            rows((0, 2), (0, 3)).withColumn("value", failing_col),
            labels={"batch": 2},
        )
    assert (values(store.read("t")), store.labels("t")) == ([1], {"batch": 1})


def test_append_and_replace_affect_only_target_partitions(store, rows):
    store.append("t", rows((0, 1), (1, 2), (2, 3)), "created_date")
    store.append("t", rows((1, 4)), "created_date")
    assert store.last_written("t") == [str(day(1))]
    assert values(store.read("t", [day(1), day(9)])) == [2, 4]

    original_files = get_input_files(store.read("t", [day(0)]))
    store.replace_partitions(
        "t", rows((1, 5), (3, 6)), "created_date", [day(1), day(2), day(3)]
    )
    assert values(store.read("t")) == [1, 5, 6]
    assert store.partitions("t") == [str(day(offset)) for offset in (0, 1, 3)]
    assert get_input_files(store.read("t", [day(0)])) == original_files


def test_empty_table_keeps_schema_and_missing_table_raises(store, rows):
    store.write("t", rows(), "created_date")
    assert (
        store.exists("t")
        and store.read("t").dtypes == rows().dtypes
        and values(store.read("t")) == []
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        store.read("absent")


def test_append_rejects_schema_mismatch(store, rows):
    store.write("t", rows((0, 1)), "created_date")
    with pytest.raises(ValueError, match="columns"):
        store.append("t", rows((0, 1)).withColumn("value", lit("text")), "created_date")


def test_uncommitted_appends_are_not_visible(store, rows):
    for batch_id in range(3):
        store.append("t", rows((0, batch_id)), "created_date", {"batch": batch_id})
        with commits_fail("t"):
            store.append("t", rows((1, 99)), "created_date", {"batch": 99})
        assert (store.labels("t"), store.last_written("t")) == (
            {"batch": batch_id},
            [str(day(0))],
        )
    assert values(store.read("t")) == [0, 1, 2]


def test_filter_prunes_partitions_and_null_partition_is_readable(store, rows):
    df = rows((0, 1), (1, 2), (2, 3)).selectExpr(
        "if(value < 3, created_date, NULL) AS day", "value"
    )
    store.write("t", df, "day")
    assert (
        corrupt_other_partitions(store.root, [day(1), "__HIVE_DEFAULT_PARTITION__"])
        == 1
    )
    assert values(store.read("t").filter(col("day") > day(0))) == [2] and values(
        store.read("t", [None])
    ) == [3]


def test_replaces_null_partition(store, rows):
    def make_nullable_day_df(*pairs):
        return rows(*pairs).selectExpr(
            "if(value % 2 = 0, created_date, NULL) AS day", "value"
        )

    store.write("t", make_nullable_day_df((0, 1), (0, 2)), "day")
    store.replace_partitions("t", make_nullable_day_df((0, 3), (0, 4)), "day", [None])
    assert values(store.read("t")) == [2, 3, 4]


def test_remove_replaced_deletes_only_directories_written_by_same_store(
    spark, store, rows
):
    TableStore(spark, store.root).write("t", rows((0, 0)))
    Path(store.root, "t", "data", "notes").write_text("not written by any store")
    external_paths = sorted(map(str, Path(store.root, "t", "data").iterdir()))
    store.write("t", rows((0, 1)))
    store.write("t", rows((0, 2), (1, 3)), "created_date")
    store.replace_partitions("t", rows((0, 4)), "created_date", [day(0)])
    assert len(store.unused_folders("t")) == 3
    store.remove_replaced("t")
    assert store.unused_folders("t") == external_paths and values(store.read("t")) == [
        3,
        4,
    ]


def test_version_cannot_be_published_twice(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.publish_text(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(str(tmp_path), "1.json", "second")
    assert (
        fs.names(str(tmp_path)) == ["1.json"]
        and fs.read_text(f"{tmp_path}/1.json") == "first"
    )


def test_store_defaults_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert TableStore(session).root.startswith(f"file:{tmp_path}/")
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
