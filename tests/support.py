"""Helpers for building small test DataFrames and comparing Spark results with DuckDB."""

import io
import json
import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railwait.sources.tables import TABLE_SCHEMAS, table_path

# A Monday, at midnight.
START = datetime(2024, 2, 5, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def local_session() -> SparkSession:
    """Return a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    fields = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def table(rows: Iterable[Sequence | dict], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(_arrow_table(rows, schema))


def write_rows(path: Path | str, rows: Iterable[Sequence | dict], schema: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, schema), path)


def make_prediction(
    arrival_id="a", line_name="Red", station="Quay", seconds=60, polled=0, **overrides
):
    """Build a prediction row ingested ``polled`` seconds after ``START`` and consumed 10s later."""
    return {
        "arrival_id": arrival_id,
        "line_name": line_name,
        "station": station,
        "seconds": seconds,
        "ingested_at": at(polled),
        "batch_index": 0,
        "consumed_at": at(polled + 10),
        **overrides,
    }


def message(
    offset: int, value: str | bytes | None, partition: int = 0, sent: float = 0
) -> tuple:
    """Build a topic message row timestamped ``sent`` seconds after ``START``."""
    encoded = value.encode() if isinstance(value, str) else value
    return offset, partition, "raw", None, encoded, at(sent)


def make_snapshot(
    snapshot_id: int, body: object, status: int = 200, fetch_time: float = 0
) -> tuple:
    """Build a feed response row, serializing a non-string body as JSON."""
    text = body if isinstance(body, str) else json.dumps(body)
    return snapshot_id, "feed/red", at(fetch_time), status, text, None


def record(seconds: object = 60, **overrides) -> dict:
    """Build a prediction record in the raw feed format."""
    return {
        "id": "a",
        "lineName": "Red",
        "stationName": "Quay",
        "timeToStation": seconds,
        **overrides,
    }


def evaluate(
    column_fn: Callable[[Column], Column], data_type: str, values: Iterable
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = table(([value] for value in values), f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    task_counts.extend(stage.numTasks for stage in stages if stage)


def remove_last_commit(checkpoint_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after its batch was written."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_path / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_path / "commits" / name).unlink(missing_ok=True)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, datetime))
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        return (
            exact_values,
            timestamps,
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def reference_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute the connected components of an edge list by brute force."""
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components
