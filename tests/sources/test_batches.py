import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from railwait.sources.batches import AppendTable, Batch
from railwait.sources.merged import MergedTable, list_superseded_folders
from tests.support import assert_rows, table

SCHEMA = "key int, amount bigint"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_failing_df(spark):
    """Return a DataFrame that raises an error in one of its tasks when evaluated."""
    amount = when(col("id") == 9, raise_error("made-up failure")).otherwise(col("id"))
    return spark.range(10).select(lit(1).alias("key"), amount.alias("amount"))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows(append_table.read(), [])
    appended_counts = [
        append_table.append(table([(1, 5)], SCHEMA), Batch("job", n)) for n in (0, 0, 1)
    ]
    assert appended_counts == [1, 0, 1]
    assert_rows(append_table.read(), [(1, 5), (1, 5)])


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        append_table.append(make_failing_df(spark), Batch("job"))
    assert_rows(append_table.read(), [])
    append_table.append(table([(1, 5)], SCHEMA), Batch("job"))
    assert_rows(append_table.read(), [(1, 5)])


@pytest.mark.parametrize("in_pieces", [False, True])
def test_merge_skips_replayed_batches_per_writer(spark, tmp_path, in_pieces):
    def open_table():
        return MergedTable(
            spark, str(tmp_path), SCHEMA, summed, col("key") % 2, in_pieces
        )

    for writer, batch_id in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0)]:
        open_table().apply(
            table([(1, 1), (batch_id, 10)], SCHEMA), Batch(writer, batch_id)
        )
    assert_rows(open_table().read(), [(0, 20), (1, 13)])


def test_tiered_compaction_limits_write_amplification(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), SCHEMA, summed, in_pieces=True)
    for key in range(7):
        merged_table.apply(table([(key, 1)], SCHEMA))
    row_counts = [
        pq.read_table(folder).num_rows for folder in sorted(tmp_path.glob("data-*"))
    ]
    assert row_counts == [1, 2, 1, 4, 1, 2, 1]
    assert_rows(merged_table.read(), [(key, 1) for key in range(7)])


def test_readers_find_latest_version(spark, tmp_path):
    writer, reader = (
        MergedTable(spark, str(tmp_path), SCHEMA, summed) for _ in range(2)
    )
    for batch_id in range(9):
        writer.apply(table([(1, 1)], SCHEMA), Batch("job", batch_id))
        new_reader = MergedTable(spark, str(tmp_path), SCHEMA, summed)
        assert reader.last_batch("job") == new_reader.last_batch("job") == batch_id


def test_failed_merge_preserves_last_committed_version(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), SCHEMA, summed)
    merged_table.apply(table([(1, 5)], SCHEMA), Batch("job", 0))
    with pytest.raises(PySparkException):
        merged_table.apply(make_failing_df(spark), Batch("job", 1))
    assert merged_table.last_batch("job") == 0
    assert_rows(merged_table.read(), [(1, 5)])


def test_lists_superseded_folders_in_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("railwait.sources.merged.READABLE_VERSIONS", 1)
    AppendTable(spark, str(tmp_path / "late"), SCHEMA).append(
        table([(1, 1)], SCHEMA), Batch("job")
    )
    for _ in range(3):
        MergedTable(spark, str(tmp_path / "sums"), SCHEMA, summed).apply(
            table([(1, 1)], SCHEMA)
        )
    *superseded_folders, _ = sorted(map(str, tmp_path.glob("sums/data-*")))
    assert list_superseded_folders(spark, str(tmp_path)) == superseded_folders


def test_cleanup_removes_only_expired_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("railwait.sources.merged.READABLE_VERSIONS", 2)
    MergedTable(spark, str(tmp_path), SCHEMA, summed).apply(table([(1, 1)], SCHEMA))
    (previous_run_folder,) = tmp_path.glob("data-*")

    merged_table = MergedTable(spark, str(tmp_path), SCHEMA, summed)
    for _ in range(4):
        snapshot_df = merged_table.read()
        merged_table.apply(table([(1, 1)], SCHEMA))
    assert previous_run_folder.exists()
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert_rows(snapshot_df, [(1, 4)])
    assert_rows(merged_table.read(), [(1, 5)])

    (tmp_path / "data-000000000006-unfinished").mkdir()
    assert list_superseded_folders(spark, str(tmp_path)) == [str(previous_run_folder)]
