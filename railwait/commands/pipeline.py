"""Pipeline stages that move predictions from the feeds to the dashboard and the target store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from railwait import schemas
from railwait.errors import JobFailed
from railwait.functions.file_names import RAW_PREFIX
from railwait.jobs.consume import MAX_ERRORS, DrainCounts, drain_topic
from railwait.jobs.dashboard import refresh_dashboard
from railwait.jobs.export import export_gold
from railwait.jobs.fetch import (
    ARCHIVE_SCHEMES,
    TIMEOUT_SECONDS,
    WEB_SCHEMES,
    fetch_snapshots,
)
from railwait.jobs.ingest import (
    MAX_FAILURES,
    IngestCounts,
    ingest_new_snapshots,
    is_successful_response,
)
from railwait.jobs.load import LoadCounts, load_exports
from railwait.jobs.pipeline import AllResponsesFailed, run_cycle
from railwait.jobs.transform import TransformCounts, rebuild_gold, rejected_records
from railwait.jobs.upload import UploadCounts, export_and_upload_gold, upload_exports
from railwait.plans.waits import preview
from railwait.sources.bronze import read_bronze
from railwait.sources.gold import read_gold
from railwait.sources.parquet import read_parquet, replace_parquet
from railwait.sources.stations import read_stations
from railwait.sources.topic import open_topic


def fetch(
    spark: SparkSession,
    endpoints: str,
    snapshots: str,
    *,
    timeout: float = TIMEOUT_SECONDS,
    archive: bool = False,
) -> dict:
    """Poll every endpoint once and store the responses and failures.

    Fails after storing the results if every request failed.
    """
    endpoints_df = read_parquet(spark, endpoints, schemas.FEED_ENDPOINTS)
    schemes = ARCHIVE_SCHEMES if archive else WEB_SCHEMES
    responses_df = fetch_snapshots(
        endpoints_df, snapshots, timeout=timeout, schemes=schemes
    )
    counts_df = responses_df.agg(
        count_if(is_successful_response()), count_if(~is_successful_response())
    )
    success_count, failure_count = counts_df.first()
    if failure_count and not success_count:
        raise JobFailed(f"all {failure_count} requests failed, see {snapshots}")
    return {"answered": success_count, "failed": failure_count}


def ingest(
    spark: SparkSession,
    snapshots: str,
    topic: str,
    journal: str,
    *,
    max_failures: int = MAX_FAILURES,
) -> IngestCounts:
    """Publish the predictions in the new feed responses.

    Fails if there were responses and every one of them failed.
    """
    counts = ingest_new_snapshots(
        snapshots, open_topic(spark, topic), journal, max_failures
    )
    if counts.is_feed_dead:
        raise AllResponsesFailed(counts, journal)
    return counts


def consume(
    spark: SparkSession,
    topic: str,
    bronze: str,
    progress: str,
    *,
    quarantine: str | None = None,
    max_errors: int | None = MAX_ERRORS,
    batch_limit: int | None = None,
) -> DrainCounts:
    """Drain the topic into the bronze layer. Fails if the error budget is exceeded."""
    source = open_topic(spark, topic)
    return drain_topic(
        source,
        bronze,
        progress,
        quarantine,
        max_errors=max_errors,
        batch_limit=batch_limit,
    )


def transform(
    spark: SparkSession,
    bronze: str,
    gold: str,
    *,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
    quarantine: str | None = None,
) -> TransformCounts:
    """Rebuild gold from the entire bronze layer."""
    bronze_df = read_bronze(spark, bronze, layout, prefix)
    if quarantine:
        replace_parquet(rejected_records(bronze_df), quarantine)
    return rebuild_gold(bronze_df, gold)


def analyze(spark: SparkSession, gold: str) -> DataFrame:
    """Show the gold table's size and a ten-row preview."""
    return preview(read_gold(spark, gold))


def cycle(
    spark: SparkSession,
    snapshots: str,
    lake: str,
    *,
    topic: str | None = None,
    max_errors: int | None = MAX_ERRORS,
) -> tuple[dict, DataFrame]:
    """Run ingest, consume, transform and report in order, and log the outcome.

    Fails after ingest if every new response failed. Safe to rerun after any failure.
    """
    result = run_cycle(
        spark, snapshots, lake, topic and open_topic(spark, topic), max_errors
    )
    counts = {
        "ingest": result.ingest,
        "consume": result.consume,
        "transform": result.transform,
    }
    return counts, result.report


def dashboard(spark: SparkSession, gold: str, stations: str, output: str) -> None:
    """Write the data for every dashboard panel."""
    refresh_dashboard(read_gold(spark, gold), read_stations(spark, stations), output)


def export(
    spark: SparkSession, gold: str, staging: str, *, files: int | None = None
) -> dict:
    """Stage gold as JSON files, overwriting the previous export."""
    return {"files": len(export_gold(read_gold(spark, gold), staging, files))}


def upload(
    spark: SparkSession, staging: str, target: str, *, clock: datetime | None = None
) -> UploadCounts:
    """Upload new staged exports to date-partitioned keys. Tries all, then fails if any failed."""
    return _require_all_uploaded(
        upload_exports(spark, staging, target, clock and lit(clock))
    )


def ship(
    spark: SparkSession,
    gold: str,
    staging: str,
    target: str,
    *,
    files: int | None = None,
    clock: datetime | None = None,
) -> UploadCounts:
    """Export gold and move it to the target store, replacing the same day's earlier upload."""
    gold_df = read_gold(spark, gold)
    return _require_all_uploaded(
        export_and_upload_gold(gold_df, staging, target, files, clock and lit(clock))
    )


def load(spark: SparkSession, store: str, output: str, progress: str) -> LoadCounts:
    """Append the store's new export files to a table, and quarantine invalid lines."""
    return load_exports(spark, store, output, progress)


def _require_all_uploaded(counts: UploadCounts) -> UploadCounts:
    if counts.failed:
        raise JobFailed(f"some files are left for the next upload: {counts}")
    return counts
