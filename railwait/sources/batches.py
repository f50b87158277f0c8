"""Idempotent Parquet appends: each batch is committed once, even if a failed job is retried."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railwait.sources.parquet import read_parquet, read_parquet_or_empty, write_parquet
from railwait.sources.storage import Location


@dataclass(frozen=True)
class Batch:
    """A batch identifier made up of a writer id and an increasing per-writer sequence number."""

    writer: str
    number: int = 0

    @classmethod
    def fresh(cls) -> "Batch":
        """Create a batch with a new, unique writer id."""
        return cls(uuid.uuid4().hex)

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"


class AppendTable:
    """An append-only table with one subdirectory per batch, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._root = Location(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    def holds(self, batch: Batch) -> bool:
        return self._folder(batch).exists()

    def append(
        self,
        df: DataFrame,
        batch: Batch,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Append ``df`` unless the batch is already committed; return the number of rows written.

        ``before_commit`` is called with the staged data before it becomes visible to readers.
        """
        if self.holds(batch):
            return 0
        staging_dir = self._root / "_writing" / str(batch)
        row_count = write_parquet(df, staging_dir.path, self._partition_by)
        if before_commit is not None:
            before_commit(
                read_parquet(staging_dir.spark, staging_dir.path, self._schema)
            )
        staging_dir.rename(self._folder(batch))
        return row_count

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read the whole table, or only ``batch`` if given."""
        directory = self._root if batch is None else self._folder(batch)
        return read_parquet_or_empty(directory.spark, directory.path, self._schema)

    def _folder(self, batch: Batch) -> Location:
        return self._root / f"batch={batch}"
