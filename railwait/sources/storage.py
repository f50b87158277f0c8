"""Folder and marker file operations on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on any Hadoop file system. Use it for metadata only; data I/O goes through Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def sibling(self, name: str) -> "Location":
        return Location(
            self.spark, self.path.rstrip("/").removesuffix(self.name) + name
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for use on any cluster node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_mounted(self) -> bool:
        """Return whether the path is local or mounted, so that tasks can write to the same file."""
        return self.qualified().startswith("file:")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def has_entries(self) -> bool:
        return any(self.entries())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(self.entries())

    def entries(self) -> Iterator[str]:
        """Lazily yield the folder's entry names in the order the file system returns them."""
        if self.exists():
            listing = self._file_system.listStatusIterator(self._hadoop_path)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.sibling(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, failing if the target already exists."""
        if self._file_system.exists(target._hadoop_path):
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


@dataclass(frozen=True)
class VersionLog:
    """A folder of small JSON documents with consecutive version numbers starting at 1."""

    folder: Location

    def newest(self, known_version: int = 0) -> int:
        """Return the latest version or 0, using exponential search to avoid a full listing."""
        step = 1
        while step:
            if self._file(known_version + step).exists():
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    def read(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def add(self, version: int, document: dict) -> None:
        self._file(version).create_text(json.dumps(document))

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:012d}.json"


class ManagedFolders:
    """Tracks uniquely named folders created by this run, the only ones the library deletes."""

    def __init__(self) -> None:
        self._made: set[Location] = set()

    def __iter__(self) -> Iterator[Location]:
        return iter(list(self._made))

    def make(self, parent: Location, prefix: str) -> Location:
        folder = parent / f"{prefix}-{uuid.uuid4().hex[:16]}"
        folder.make_folder()
        self._made.add(folder)
        return folder

    def remove(self, folder: Location) -> None:
        self._made.remove(folder)
        folder._file_system.delete(folder._hadoop_path, True)

    def remove_at_exit(self, folder: Location) -> None:
        self._made.remove(folder)
        folder._file_system.deleteOnExit(folder._hadoop_path)
