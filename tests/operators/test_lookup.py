import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from railwait.operators.lookup import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_lookup,
    join_salted,
)
from railwait.session import session_settings
from tests.support import assert_rows, physical_plan, table


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 0])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcasts_only_small_lookups_without_changing_results(how, limit):
    df = table([("a", 1), ("a", 1), (None, 2), ("x", 3)], "key string, n int")
    lookup_df = table(
        [("a", "A"), (None, "none"), ("b", "B")], "key string, name string"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how, limit)

    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (limit > 0)
    unmatched = [("x", 3, None)] if how == "left" else []
    assert_rows(
        joined_df, [("a", 1, "A"), ("a", 1, "A"), (None, 2, "none"), *unmatched]
    )


def test_hot_key_spans_partitions_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(8000).withColumn("key", when(col("id") >= 0, "hot"))
    joined_df = join_lookup(
        df, table([("hot", 1)], "key string, n int"), ["key"], broadcast_bytes=0
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 2000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_salts_hot_key_and_matches_unsalted_join(how):
    df = table([(n, 0 if n % 3 else n or None) for n in range(300)], "id int, key int")
    lookup_df = table(
        [(key, -key) for key in [0, *range(0, 200, 2)]], "key int, value int"
    )
    joined_df = join_salted(df, lookup_df, ["key"], "id", how)
    assert_rows(joined_df, df.join(lookup_df, "key", how).collect())
    assert "_salt" in physical_plan(joined_df)


def test_adds_broadcast_hint_only_within_size_threshold():
    df = table([("x" * 100,)], "name string")
    assert broadcast_if_small(df, 115) is df and broadcast_if_small(df, 116) is not df
