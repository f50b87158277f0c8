"""Lookup table mapping exact station names to coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from railwait import schemas
from railwait.errors import JobFailed
from railwait.sources.parquet import read_parquet


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the station lookup from Parquet or a manually maintained ``.csv`` file with a header.

    Station names must be non-null and unique. A duplicate join key would silently multiply that
    station's predictions in every map.
    """
    if path.endswith(".csv"):
        stations = spark.read.csv(
            path,
            schemas.STATIONS,
            escape='"',
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
    else:
        stations = read_parquet(spark, path, schemas.STATIONS)
    counts = stations.groupBy("station").count()
    invalid_row = counts.where(isnull("station") | (col("count") > 1)).first()
    if invalid_row is not None:
        raise JobFailed(
            f"{path} has a missing or repeated station name: {invalid_row['station']!r}"
        )
    return stations
