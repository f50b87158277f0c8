"""Lookup joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from railwait.operators.partitioning import shuffle_partition_count

BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 64


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a DataFrame of scalar columns."""
    row_bytes = lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within ``broadcast_bytes``.

    Intended for joins without hot keys, since larger inputs fall back to a shuffle.
    """
    return broadcast(df) if size_in_bytes(df) <= broadcast_bytes else df


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to a lookup table that grows with ``df``.

    Each key's rows are distributed across all partitions by hashing the ``salt_by`` column, and
    lookup rows are replicated only for the salts in use. ``df`` is read twice.
    """
    salt = pmod(xxhash64(salt_by), lit(shuffle_partition_count(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Run a null-safe inner or left join to a lookup table with few rows per key.

    The lookup is measured with :func:`size_in_bytes` unless ``lookup_bytes`` supplies that value.
    If it fits within ``broadcast_bytes``, it is broadcast and ``df`` is not shuffled. Otherwise,
    each key is salted across ``SALT_BUCKETS`` buckets.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if (
        size_in_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    ) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), join_conditions, how).drop(
            *key_aliases.values()
        )

    # Include the input partition ID in the salt so that duplicate rows are distributed too.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(SALT_BUCKETS))
    all_salts = explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    joined_df = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_lookup_salt", all_salts).hint("merge"),
        [*join_conditions, col("_salt") == col("_lookup_salt")],
        how,
    )
    return joined_df.drop("_salt", "_lookup_salt", *key_aliases.values())
