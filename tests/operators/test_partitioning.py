import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from railwait.operators.partitioning import ensure_min_parallelism, split_hot_keys
from tests.support import physical_plan, collect_sorted_rows


def get_strategy_by_key(df) -> dict:
    result_df = split_hot_keys(
        df,
        ["key"],
        ordinary=lambda subset_df: subset_df.groupBy("key")
        .count()
        .withColumn("way", lit("ordinary")),
        hot=lambda subset_df: subset_df.groupBy("key")
        .count()
        .withColumn("way", lit("hot")),
    )
    results = collect_sorted_rows(result_df)
    assert sum(count for _, count, _ in results) == df.count()
    assert len({key for key, _, _ in results}) == len(results)
    return {key: strategy for key, _, strategy in results}


def test_skewed_keys_use_hot_key_strategy(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 3 == 1, None).otherwise(row_id)
    strategies = get_strategy_by_key(spark.range(30_000).select(key.alias("key")))
    assert strategies[-1] == strategies[None] == "hot"
    assert list(strategies.values()).count("hot") < len(strategies) / 10


def test_uniform_keys_and_small_tables_use_ordinary_strategy(spark):
    for df in (spark.range(300_000), spark.range(50).withColumn("id", lit(1))):
        strategies = get_strategy_by_key(df.select((col("id") % 5_000).alias("key")))
        assert set(strategies.values()) == {"ordinary"}


@pytest.mark.parametrize(
    "size, hot_rows", [(30_000, 0), (300_000, 0), (300_000, 100_000)]
)
def test_partition_size_stays_bounded_as_table_grows(spark, size, hot_rows):
    key = when(col("id") >= hot_rows, floor(col("id") / 5))
    partitioned_df = split_hot_keys(
        spark.range(size).select(key.alias("key")),
        ["key"],
        ordinary=lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
        hot=lambda subset_df: subset_df.withColumn("task", lit(-1)),
        rows_per_task=5_000,
    )
    partition_sizes = dict(partitioned_df.groupBy("task").count().collect())
    assert (
        sum(partition_sizes.values()) == size and partition_sizes.pop(-1, 0) >= hot_rows
    )
    assert max(partition_sizes.values()) < 6_000
    assert (
        partitioned_df.distinct().count()
        == partitioned_df.select("key").distinct().count()
    )


def test_repartitions_only_scans_with_low_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in physical_plan(
        ensure_min_parallelism(spark.range(99, numPartitions=cores))
    )
    assert (
        2
        * ensure_min_parallelism(
            spark.range(99, numPartitions=1)
        ).rdd.getNumPartitions()
        >= cores
    )
