"""Read-only data lake reports: health checks, audits, named queries and incremental tables."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railwait import schemas
from railwait.audits import exports, feeds, lake, payloads
from railwait.audits import predictions as prediction_audits
from railwait.audits import topic as topic_audits
from railwait.catalog import discover_queries
from railwait.commands.inputs import read_inputs
from railwait.errors import JobFailed
from railwait.functions.file_names import RAW_PREFIX
from railwait.jobs import incremental
from railwait.plans import routes
from railwait.sources.bronze import read_bronze
from railwait.sources.parquet import read_parquet, replace_parquet
from railwait.sources.stations import read_stations
from railwait.sources.topic import open_topic
from railwait.streaming import delivery, lines, trains

# Check name -> (audit function, required inputs).
AUDITS = {
    "availability": (feeds.availability, ["snapshots", "endpoints"]),
    "outages": (feeds.outages, ["snapshots"]),
    "frozen": (feeds.frozen_spells, ["snapshots"]),
    "preview": (topic_audits.preview, ["topic"]),
    "budgets": (topic_audits.error_budgets, ["topic"]),
    "lag": (topic_audits.consumer_lag, ["topic", "bronze"]),
    "reconciliation": (topic_audits.reconcile, ["topic", "bronze"]),
    "gaps": (topic_audits.offset_gaps, ["bronze"]),
    "profile": (payloads.profile, ["bronze"]),
    "drift": (payloads.schema_drift, ["bronze"]),
    "exports": (exports.audit_exports, ["staging"]),
    "delay": (prediction_audits.landing_delay, ["predictions"]),
    "quality": (prediction_audits.daily_quality, ["predictions", "stations"]),
    "unlocated": (prediction_audits.unlocated_stations, ["predictions", "stations"]),
    "spellings": (prediction_audits.name_repairs, ["predictions", "stations"]),
    "strays": (routes.stray_names, ["predictions", "stations"]),
}

# These directories contain multiple table versions, so a plain Parquet reader cannot read them.
INCREMENTAL_TABLES = {
    "latest": incremental.read_latest,
    "daily": incremental.read_daily_stats,
    "board": trains.read_board,
    "windows": lines.read_windows,
    "sessions": lines.read_sessions,
    "landings": delivery.read_landings,
}


def health(
    spark: SparkSession,
    bronze: str,
    staging: str,
    gold: str,
    *,
    layout: str | None = None,
) -> DataFrame:
    """Report the contents of each layer's directory and whether the raw files parse."""
    return lake.check_folder_health(spark, bronze, staging, gold, layout)


def scan(
    spark: SparkSession, layers: Iterable[tuple[str, str]], *, output: str | None = None
) -> DataFrame | dict:
    """List the files in the given layer directories, and report missing layers."""
    return _return_or_write(lake.scan_layers(spark, dict(layers)), output)


def audit(
    spark: SparkSession,
    check: str,
    *,
    endpoints: str | None = None,
    snapshots: str | None = None,
    topic: str | None = None,
    bronze: str | None = None,
    staging: str | None = None,
    predictions: str | None = None,
    stations: str | None = None,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
    since: date | None = None,
    output: str | None = None,
) -> DataFrame | dict:
    """Run one audit on the pipeline's data; preview the result or write it in full."""
    audit_fn, required_inputs = AUDITS[check]
    inputs = {
        "endpoints": (endpoints, partial(read_parquet, schema=schemas.FEED_ENDPOINTS)),
        "snapshots": (snapshots, partial(read_parquet, schema=schemas.FEED_SNAPSHOTS)),
        "topic": (topic, lambda *args: open_topic(*args).read()),
        "bronze": (
            bronze,
            partial(read_bronze, layout=layout, prefix=prefix, since=since),
        ),
        "staging": (staging, exports.lines_of_folder),
        "predictions": (predictions, partial(read_parquet, schema=schemas.PREDICTIONS)),
        "stations": (stations, read_stations),
    }
    return _return_or_write(
        audit_fn(*read_inputs(spark, check, required_inputs, inputs)), output
    )


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame | dict:
    """Run a named query on a data directory; preview the result or write it in full."""
    queries = discover_queries()
    if name not in queries:
        raise JobFailed(f"there is no query called {name}")
    return _return_or_write(queries[name](spark, data_dir), output)


def read(
    spark: SparkSession, table: str, folder: str, *, output: str | None = None
) -> DataFrame | dict:
    """Show the current version of an incremental table, or write it as Parquet."""
    return _return_or_write(INCREMENTAL_TABLES[table](spark, folder), output)


def _return_or_write(rows: DataFrame, output: str | None) -> DataFrame | dict:
    return rows if output is None else {"rows": replace_parquet(rows, output)}
