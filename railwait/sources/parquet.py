"""Parquet helpers that read with an explicit schema and count rows while writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from railwait.sources.storage import Location

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(columns)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exactly the columns in ``schema``, regardless of the table's partition layout."""
    struct_type = _to_struct_type(schema)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist. Other errors propagate."""
    table = Location(spark, path)
    for location in (table, StagedOverwrite(table).outgoing, table):
        if location.exists():
            return read_parquet(spark, location.path, schema)
    return create_empty_df(spark, schema)


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file under a folder once, regardless of age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    # Without this, a file name containing brackets makes Spark read sibling files twice.
    reader = reader.option("recursiveFileLookup", True)
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so convert the file name to a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a folder that has no readers yet and return the row count, in a single pass."""
    metrics = Observation()
    observed_df = df.observe(metrics, count("*").alias("rows"))
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return metrics.get["rows"]


class StagedOverwrite:
    """A table overwrite that becomes visible to readers only once it is fully written.

    Data is written to a hidden sibling staging folder, which is then swapped with the table by
    renaming. The staging folder therefore holds the previous data until the next overwrite.
    """

    def __init__(self, table: Location) -> None:
        self._table = self._written_to = table
        self._spare = table.sibling(f".spare-{table.name}")
        # Holds the previous data during the swap.
        self.outgoing = table.sibling(f".outgoing-{table.name}")

    def write(self, df: DataFrame) -> int:
        if self.outgoing.exists():
            self.outgoing.rename(self._spare if self._table.exists() else self._table)
        if self._table.has_entries():
            self._written_to = self._spare
        return write_parquet(df, self._written_to.path)

    def switch(self) -> None:
        if self._written_to is self._spare:
            self._table.rename(self.outgoing)
            self._spare.rename(self._table)
            self.outgoing.rename(self._spare)


def replace_parquet(df: DataFrame, path: str) -> int:
    """Overwrite a table and return the row count. A failure leaves the existing data intact."""
    overwrite = StagedOverwrite(Location(df.sparkSession, path))
    row_count = overwrite.write(df)
    overwrite.switch()
    return row_count
