"""Stored table writes are atomic, and incremental tables apply each batch exactly once."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallypost.sources import incremental
from tallypost.sources.incremental import (
    HashPartitioning,
    IdRangePartitioning,
    IncrementalTable,
    UpsertTable,
)
from tallypost.sources.stored import (
    ConcurrentWriteError,
    TableNotFoundError,
    StoredTable,
)
from tests.comparing import collect_sorted_rows

NOTES_SCHEMA = "id long, note string"


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path))


@pytest.fixture
def by_tens(spark, tmp_path):
    return lambda table_type=IncrementalTable: table_type(
        spark, str(tmp_path), IdRangePartitioning("id", 10)
    )


def test_staged_rows_are_not_visible(spark, opened):
    opened().stage(spark.range(3))
    with pytest.raises(TableNotFoundError):
        opened().read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, opened):
    opened().replace(spark.range(2), notes={"run": 1})
    snapshot_df = opened().read()
    opened().replace(snapshot_df.select((col("id") + 10).alias("moved")))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(opened().read()) == [(10,), (11,)]
    assert opened().notes == {"run": 1}
    assert len(opened().unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, opened):
    opened().replace(spark.range(1))
    with pytest.raises(PySparkException):
        opened().replace(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert collect_sorted_rows(opened().read()) == [(0,)]


def test_concurrent_write_is_rejected(spark, opened):
    first_writer, second_writer = opened(), opened()
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert opened().read().count() == 1


def test_append_rejects_mismatched_columns(spark, opened):
    opened().append(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        opened().append(spark.range(1).toDF("other"))


def test_upsert_replaces_matching_keys_and_writes_only_batch_rows(frame, by_tens):
    by_tens(UpsertTable).upsert(
        frame(NOTES_SCHEMA, [(1, "old"), (2, "kept"), (35, "far"), (None, "first")]), 0
    )
    batch_df = frame(NOTES_SCHEMA, [(1, "new"), (1, "new"), (None, "second")])
    for _ in range(2):
        by_tens(UpsertTable).upsert(batch_df, 1)
    expected = [
        (1, "new"),
        (1, "new"),
        (2, "kept"),
        (35, "far"),
        (None, "first"),
        (None, "second"),
    ]
    assert collect_sorted_rows(by_tens(UpsertTable).read()) == expected
    assert by_tens().stored.read_every_file().count() == 4 + 3


def test_compaction_does_not_restore_deleted_keys(frame, by_tens, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PIECES", 2)
    for batch_id in range(4):
        batch_df = frame(NOTES_SCHEMA, [(batch_id, "own"), (9, str(batch_id))])
        by_tens(UpsertTable).upsert(
            batch_df, batch_id, deleted=frame("id long", [(batch_id - 1,)])
        )
        assert collect_sorted_rows(by_tens(UpsertTable).read()) == [
            (batch_id, "own"),
            (9, str(batch_id)),
        ]
    assert by_tens().stored.pieces("0") <= 2


@pytest.mark.parametrize(
    "layout", [HashPartitioning("key"), IdRangePartitioning("key")]
)
def test_string_keys_are_distributed_across_partitions(spark, tmp_path, layout):
    table = UpsertTable(spark, str(tmp_path), layout)
    table.upsert(spark.range(1600).selectExpr("md5(string(id)) AS key"), 0)
    assert len(table.stored.partitions) == 16


def test_partition_overwrite_marks_only_replaced_partition_unused(spark, opened):
    opened().replace(spark.range(2), col("id"))
    (replaced_folder,) = {
        file.rpartition("/")[0] for file in opened().read(["0"]).inputFiles()
    }
    opened().publish(opened().stage(spark.range(1), col("id")), ["0"])
    assert [f"file://{folder}" for folder in opened().unused_folders()] == [
        replaced_folder
    ]


def test_add_distinct_deduplicates_rows_and_compacts_partitions(
    frame, by_tens, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PIECES", 2)
    for batch_id in range(4):
        by_tens().add_distinct(
            frame(NOTES_SCHEMA, [(batch_id, None), (0, None), (0, None)]), batch_id
        )
    assert collect_sorted_rows(by_tens().read()) == [
        (row_id, None) for row_id in range(4)
    ]
    assert by_tens().stored.pieces("0") <= 2


def test_opening_table_with_different_partitioning_raises(
    spark, frame, by_tens, tmp_path
):
    by_tens().append(frame(NOTES_SCHEMA, [(1, "a")]), 0)
    with pytest.raises(ValueError, match="laid out"):
        IncrementalTable(spark, str(tmp_path), IdRangePartitioning("id", 20))
