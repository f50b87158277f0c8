"""Executor-side I/O for the files and URLs in a partition."""

import hashlib
import http.client
import os
import sys
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEB_SCHEMES = ("http", "https")

# Larger responses are recorded as errors so that one oversized feed cannot crash a task.
MAX_RESPONSE_BYTES = 64 * 1024 * 1024

_REQUESTS_IN_FLIGHT = 16
_ROWS_IN_MEMORY = 256
_CHUNK_BYTES = 8 * 1024 * 1024
_RESPONSE_CHUNK_BYTES = 64 * 1024


class FileSystemCache:
    """Resolves Hadoop-style paths, opening each file system once per task."""

    def __init__(self) -> None:
        self._open: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, path = rest.lstrip("/").partition("/")
        root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root not in self._open:
            self._open[root] = fs.FileSystem.from_uri(root)
        system, prefix = self._open[root]
        return system, f"{prefix.rstrip('/')}/{path}"


def for_each_row(
    action: Callable[[FileSystemCache, dict], dict],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the action's result into each row, using a thread pool for concurrent I/O."""
    systems = FileSystemCache()

    def iter_results() -> Iterator[dict]:
        with ThreadPoolExecutor(_REQUESTS_IN_FLIGHT) as pool:
            in_flight = deque()
            for row in _rows(batches):
                in_flight.append(
                    pool.submit(lambda row: row | action(systems, row), row)
                )
                if len(in_flight) == _REQUESTS_IN_FLIGHT:
                    yield in_flight.popleft().result()
            yield from (future.result() for future in in_flight)

    return _iter_record_batches(iter_results(), schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_IN_MEMORY):
            yield from batch.slice(start, _ROWS_IN_MEMORY).to_pylist()


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("bytes") or b"")
        if len(buffer) == _ROWS_IN_MEMORY or buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def list_folders(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's direct entries that belong to shard ``share`` of ``shares``."""
    systems = FileSystemCache()

    def iter_entries() -> Iterator[dict]:
        for folder in _rows(batches):
            resolved = systems.resolve(folder["file_path"])
            for name, *metadata in _list_entries(
                *resolved, folder["share"], folder["shares"]
            ):
                values = (
                    folder["layer"],
                    f"{folder['file_path']}/{name}",
                    name,
                    *metadata,
                )
                yield dict(zip(schema.names, values))

    return _iter_record_batches(iter_entries(), schema)


def _list_entries(
    system: fs.FileSystem, folder: str, shard: int, num_shards: int
) -> Iterator[tuple]:
    """Yield the name, size, modification time and folder flag of each entry in a shard.

    On a mounted file system, names are streamed and ``stat`` is called only for this shard's
    entries. A remote store returns all names and sizes at once, so shard 0 handles them all.
    """
    if not isinstance(system, fs.LocalFileSystem):
        if shard == 0:
            for info in system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                yield info.base_name, info.size, info.mtime, not info.is_file
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if zlib.crc32(os.fsencode(entry.name)) % num_shards != shard:
                continue
            try:
                stat = entry.stat()
            except FileNotFoundError:
                continue
            modified_at = datetime.fromtimestamp(stat.st_mtime, timezone.utc)
            yield entry.name, stat.st_size, modified_at, entry.is_dir(
                follow_symlinks=False
            )


def write_file(systems: FileSystemCache, row: dict) -> dict:
    with _open_atomic(*systems.resolve(row["file_path"])) as target:
        target.write(row["bytes"])
    return {"bytes": b""}


def remove_file(folders: frozenset[str], systems: FileSystemCache, row: dict) -> dict:
    """Delete the file if it is a direct child of one of ``folders``. Safe to retry."""
    if row["file_path"].rpartition("/")[0] in folders:
        system, path = systems.resolve(row["file_path"])
        with suppress(FileNotFoundError):
            system.delete_file(path)
    return {}


def read_file(systems: FileSystemCache, row: dict) -> dict:
    system, path = systems.resolve(row["file_path"])
    with system.open_input_stream(path, compression=None) as source:
        return {"bytes": source.read()}


def digest_file(systems: FileSystemCache, row: dict) -> dict:
    digest = hashlib.sha256()
    system, path = systems.resolve(row["file_path"])
    with system.open_input_stream(path, compression=None) as source:
        while chunk := source.read(_CHUNK_BYTES):
            digest.update(chunk)
    return {"sha256": digest.hexdigest()}


def copy_file(systems: FileSystemCache, row: dict) -> dict:
    """Atomically copy ``file_path`` to ``target_path``."""
    digest = hashlib.sha256()
    try:
        source_system, source_path = systems.resolve(row["file_path"])
        with (
            source_system.open_input_stream(source_path, compression=None) as source,
            _open_atomic(*systems.resolve(row["target_path"])) as target,
        ):
            while chunk := source.read(_CHUNK_BYTES):
                digest.update(chunk)
                target.write(chunk)
    except OSError as exc:
        return {"error": str(exc)}
    return {"sha256": digest.hexdigest()}


def copy_range(systems: FileSystemCache, row: dict) -> dict:
    """Copy a byte range of ``file_path`` to ``offset`` in a temp file shared with other tasks."""
    digest = hashlib.sha256()
    try:
        system, path = systems.resolve(row["file_path"])
        _, temp_path = systems.resolve(row["draft_path"])
        os.makedirs(os.path.dirname(temp_path), exist_ok=True)
        with (
            system.open_input_file(path) as source,
            open(
                os.open(temp_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as temp_file,
        ):
            if source.size() != row["size_bytes"]:
                raise OSError(f"{path} has changed since it was listed")
            # Size the file first: a network mount may pad a write past EOF over another range.
            temp_file.truncate(row["target_bytes"])
            temp_file.seek(row["offset"])
            range_stream = source.get_stream(row["start"], row["length"])
            while chunk := range_stream.read(_CHUNK_BYTES):
                digest.update(chunk)
                temp_file.write(chunk)
            inode = os.fstat(temp_file.fileno()).st_ino
    except OSError as exc:
        return {"error": str(exc)}
    return {"sha256": digest.hexdigest(), "inode": str(inode)}


def finish_draft(systems: FileSystemCache, row: dict) -> dict:
    """Rename a complete temp file to ``target_path``, or delete it on error. Safe to retry."""
    _, temp_path = systems.resolve(row["draft_path"])
    _, target_path = systems.resolve(row["target_path"])
    try:
        if row["error"] is not None:
            raise OSError(row["error"])
        if (
            os.path.exists(temp_path)
            or str(os.stat(target_path).st_ino) != row["inode"]
        ):
            os.replace(temp_path, target_path)
    except OSError as exc:
        with suppress(OSError):
            os.remove(temp_path)
        return {"sha256": None, "error": str(exc)}
    return {}


@contextmanager
def _open_atomic(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temp file for writing and rename it to ``path`` only on success."""
    folder = path.rpartition("/")[0]
    system.create_dir(folder)
    temp_path = f"{folder}/.uploading-{uuid.uuid4().hex}"
    stream = system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        system.move(temp_path, path)
    except OSError:
        system.delete_file(temp_path)
        raise


def fetch_url(
    timeout: float, schemes: tuple[str, ...], systems: FileSystemCache, row: dict
) -> dict:
    """Fetch the row's URL once. Transport failures set ``error``; HTTP error statuses do not."""
    url = row["url"]
    scheme = url.partition(":")[0].lower()
    metadata = {"fetched_at": datetime.now(timezone.utc)}
    try:
        if scheme not in schemes:
            raise ValueError(f"the scheme is not one of {', '.join(schemes)}")
        if scheme in WEB_SCHEMES:
            return metadata | _fetch_with_timeout(url, timeout)
        return (
            metadata | {"status": 200} | read_file(systems, {"file_path": unquote(url)})
        )
    except (OSError, ValueError, http.client.HTTPException) as exc:
        return metadata | {"error": f"{type(exc).__name__}: {exc}"}


def _fetch_with_timeout(url: str, timeout: float) -> dict:
    """Fetch in a thread that can be abandoned, since a socket timeout only covers one read."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(_read_response, url, timeout)
    pool.shutdown(wait=False)
    if not wait([future], timeout).done:
        raise TimeoutError(f"no whole response within {timeout} seconds")
    return future.result()


def _read_response(url: str, timeout: float) -> dict:
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(_RESPONSE_CHUNK_BYTES):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole response within {timeout} seconds")
            if len(body) > MAX_RESPONSE_BYTES:
                raise ValueError(
                    f"the response is longer than {MAX_RESPONSE_BYTES} bytes"
                )
        if getattr(response, "length", None):
            raise http.client.IncompleteRead(bytes(body), response.length)
        return {"status": response.status, "bytes": bytes(body)}
