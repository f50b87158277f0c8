"""Gold layer: predictions with a non-null wait, including zero or negative waits and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from railwait import schemas
from railwait.sources.parquet import read_parquet_or_empty, replace_parquet


def filter_valid_waits(predictions: DataFrame) -> DataFrame:
    """Return the predictions with a non-null wait, keeping all columns."""
    return predictions.where("seconds IS NOT NULL")


def to_gold(predictions: DataFrame) -> DataFrame:
    return filter_valid_waits(predictions).select(*schemas.GOLD_COLUMNS)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the gold table, or return an empty DataFrame before the first transform."""
    return read_parquet_or_empty(spark, path, schemas.GOLD).select(
        *schemas.GOLD_COLUMNS
    )


def write_gold(predictions: DataFrame, path: str) -> int:
    """Overwrite the gold table as unpartitioned Parquet and return the row count."""
    return replace_parquet(to_gold(predictions), path)
