"""Readers for the named tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from railwait import schemas
from railwait.sources.parquet import read_parquet, stream_parquet

TABLE_SCHEMAS = {
    "feed_endpoints": schemas.FEED_ENDPOINTS,
    "feed_snapshots": schemas.FEED_SNAPSHOTS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "bronze_files": schemas.BRONZE_FILES,
    "predictions": schemas.PREDICTIONS,
    "stations": schemas.STATIONS,
    "staged_files": schemas.STAGED_FILES,
    "lake_files": schemas.LAKE_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
