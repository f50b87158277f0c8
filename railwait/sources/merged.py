"""Atomic, exactly-once batch upserts into Parquet.

Each batch writes the partitions it changes to a new folder, then commits a small manifest listing
every partition's current folders. Readers see the previous version until that commit.
"""

from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from railwait.sources.batches import Batch
from railwait.sources.parquet import create_empty_df
from railwait.sources.storage import Location, ManagedFolders, VersionLog

# Superseded data is retained for this many versions so that in-progress reads can finish.
READABLE_VERSIONS = 10

# Partition value used for unpartitioned tables.
_UNPARTITIONED_KEY = "all"

# Maps a partition's segment folders, oldest first, to the number of batches in each.
_PartitionSegments = dict[str, int]


@dataclass
class _Manifest:
    """Metadata for one table version: each writer's last batch and each partition's segments."""

    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    pieces: dict[str, _PartitionSegments] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return set().union(*self.pieces.values())


def _manifests(root: Location) -> VersionLog:
    return VersionLog(root / "_manifests")


def _read_manifest(root: Location, version: int) -> _Manifest:
    return _Manifest() if version < 1 else _Manifest(**_manifests(root).read(version))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders unused by any retained version of the tables at or directly under ``path``.

    A running job deletes only those it wrote itself; the table's owner must clean up the rest.
    """
    root = Location(spark, path)
    tables = (
        [root] if _manifests(root).newest() else [root / name for name in root.names()]
    )
    return [folder for table in tables for folder in _list_superseded(table)]


def _list_superseded(root: Location) -> list[str]:
    latest = _manifests(root).newest()
    retained_manifests = (
        _read_manifest(root, latest - age) for age in range(READABLE_VERSIONS)
    )
    in_use = set().union(*(manifest.folders() for manifest in retained_manifests))
    # Skip folders for later versions, whose writes may still be in progress.
    candidates = (
        name
        for name in root.names()
        if _data_folder_prefix(0) < name < _data_folder_prefix(latest + 1)
    )
    return [(root / name).path for name in candidates if name not in in_use]


def _data_folder_prefix(version: int) -> str:
    return f"data-{version:012d}"


class MergedTable:
    """A keyed table that accepts batch upserts from one writer at a time.

    ``merge`` reduces rows of the table's schema to one per key. It must give the same result
    when applied incrementally. ``partition`` must be a low-cardinality function of the key, such
    as a date. A batch touches only the partitions it has rows for.

    Affected partitions are fully rewritten by default. Set ``in_pieces`` to store them as segments
    when they are much larger than a batch. Each batch is then compacted only with the newest
    segments up to its accumulated size, like carries in a binary counter, and the rest are merged
    on read. After a million batches, a row has been rewritten about twenty times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
        in_pieces: bool = False,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._merge = merge
        self._partition = None if partition is None else partition.cast("string")
        self._in_pieces = in_pieces
        self._version = 0
        self._own = ManagedFolders()
        self._recently_used: deque[set[str]] = deque(maxlen=READABLE_VERSIONS)

    def last_batch(self, writer: str) -> int | None:
        return self._current().applied.get(writer)

    def read(self) -> DataFrame:
        return self._merged(self._current().pieces)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that could contain the keys in ``df``."""
        return self._merged(self._reached(df, self._current().pieces))

    def apply(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert the changes, skipping any batch that is not newer than its writer's last one.

        ``changes`` may be evaluated twice, so cache it if it is expensive to compute.
        """
        manifest = self._current()
        if batch is not None:
            if (
                batch.writer in manifest.applied
                and batch.number <= manifest.applied[batch.writer]
            ):
                return
            manifest.applied[batch.writer] = batch.number
        manifest.version += 1

        affected_parts = self._reached(changes, manifest.pieces)
        to_rewrite = {
            part: self._to_rewrite(segments)
            for part, segments in affected_parts.items()
        }
        if any(to_rewrite.values()):
            existing_df = self._stored(to_rewrite)
            changes = existing_df.union(changes.select(*existing_df.columns))
        folder = self._own.make(self._root, _data_folder_prefix(manifest.version))
        written_parts = self._write(self._merge(changes), folder)

        for part, segments in to_rewrite.items():
            for name in segments:
                del manifest.pieces[part][name]
        for part in written_parts:
            batch_count = 1 + sum(to_rewrite.get(part, {}).values())
            manifest.pieces.setdefault(part, {})[folder.name] = batch_count
        self._commit(manifest)

    def _to_rewrite(self, segments: _PartitionSegments) -> _PartitionSegments:
        selected: _PartitionSegments = {}
        for name, batch_count in reversed(segments.items()):
            if self._in_pieces and batch_count > 1 + sum(selected.values()):
                break
            selected[name] = batch_count
        return selected

    def _current(self) -> _Manifest:
        self._version = _manifests(self._root).newest(self._version)
        return _read_manifest(self._root, self._version)

    def _write(self, df: DataFrame, folder: Location) -> list[str]:
        """Write the rows by partition and return the partition values written."""
        if self._partition is None:
            df.write.parquet((folder / f"part={_UNPARTITIONED_KEY}").path)
            return [_UNPARTITIONED_KEY]
        # Rebalance to avoid small files and split oversized partitions.
        df = df.withColumn("part", self._partition).hint("rebalance", "part")
        df.write.mode("append").partitionBy("part").parquet(folder.path)
        return [
            name.removeprefix("part=")
            for name in folder.names()
            if name.startswith("part=")
        ]

    def _commit(self, manifest: _Manifest) -> None:
        _manifests(self._root).add(manifest.version, asdict(manifest))
        self._recently_used.append(manifest.folders())
        in_use = set().union(*self._recently_used)
        for folder in self._own:
            if folder.name not in in_use:
                self._own.remove(folder)

    def _reached(
        self, df: DataFrame, parts: Mapping[str, _PartitionSegments]
    ) -> Mapping[str, _PartitionSegments]:
        if self._partition is None or not parts:
            return parts
        partition_values = df.select(self._partition).distinct().collect()
        return {part: parts[part] for (part,) in partition_values if part in parts}

    def _stored(self, parts: Mapping[str, _PartitionSegments]) -> DataFrame:
        paths = [
            (self._root / name / f"part={part}").path
            for part, segments in parts.items()
            for name in segments
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merged(self, parts: Mapping[str, _PartitionSegments]) -> DataFrame:
        df = self._stored(parts)
        return (
            self._merge(df)
            if any(len(segments) > 1 for segments in parts.values())
            else df
        )
