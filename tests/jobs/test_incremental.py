import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from railwait import schemas
from railwait.catalog import load_query_sql
from railwait.jobs import incremental
from railwait.sources.tables import read_table, stream_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_prediction,
    write_rows,
)


def test_latest_predictions_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, odd_data
):
    predictions_df = read_table(spark, odd_data, "predictions")
    latest_table = incremental.get_latest_table(spark, str(tmp_path))
    for bucket in (2, 0, 2, 1):
        batch_df = predictions_df.where(pmod(F.hash("consumed_at"), lit(3)) == bucket)
        latest_table.apply(incremental.latest_changes(batch_df))
    assert_matches_sql(
        latest_table.read(), load_query_sql()["upsert_latest_predictions"], odd_data
    )


def test_interrupted_daily_load_resumes_with_different_batch_limits(
    spark, tmp_path, odd_data
):
    history_stream = stream_table(spark, odd_data, "predictions")
    remaining_calls = [True, True]

    def fail_on_third_batch(batch_df):
        remaining_calls.pop()
        return incremental.daily_changes(batch_df)

    def run_load(changes_fn, batch_limit):
        daily_table = incremental.get_daily_table(spark, str(tmp_path))
        incremental.load_new_history(
            daily_table, history_stream, f"{tmp_path}/progress", changes_fn, batch_limit
        )

    with pytest.raises(StreamingQueryException, match="IndexError"):
        run_load(fail_on_third_batch, 12)
    run_load(incremental.daily_changes, 3)
    run_load(incremental.daily_changes, 2)
    stats_df = incremental.read_daily_stats(spark, str(tmp_path))
    assert_matches_sql(stats_df, load_query_sql()["merge_late_daily_stats"], odd_data)


@pytest.mark.parametrize("consumed, late_arrivals", [(90_000, 1), (5, 0)])
def test_late_row_counts_once_and_rewrites_only_its_partition(
    spark, tmp_path, consumed, late_arrivals
):
    on_time_rows = [
        make_prediction(seconds=60),
        make_prediction(seconds=30, polled=86_400),
    ]
    late_rows = [make_prediction(seconds=180, consumed_at=at(consumed))]
    daily_path = f"{tmp_path}/daily"
    files_per_run = []
    for index, rows in enumerate([on_time_rows, late_rows, []]):
        write_rows(tmp_path / f"history/{index}.parquet", rows, schemas.PREDICTIONS)
        incremental.update_daily(spark, f"{tmp_path}/history", daily_path, 1)
        files_per_run.append(
            set(incremental.get_daily_table(spark, daily_path).read().inputFiles())
        )

    (unchanged_file,) = files_per_run[0] & files_per_run[1]
    assert "2024-02-06" in unchanged_file and files_per_run[1] == files_per_run[2]
    stats_df = incremental.read_daily_stats(spark, daily_path)
    metrics_df = stats_df.select("arrivals", "avg_minutes", "late_arrivals")
    assert_rows(metrics_df, [(2, 2.0, late_arrivals), (1, 0.5, 0)])
