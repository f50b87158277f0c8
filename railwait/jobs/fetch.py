"""Poll feed endpoints from the executors and store every response or failure."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, make_valid_utf8, sha2, xxhash64

from railwait import schemas
from railwait.functions.json_text import array_length
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.file_tasks import WEB_SCHEMES, fetch_url
from railwait.sources.files import apply_file_action

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 10
ARCHIVE_SCHEMES = (*WEB_SCHEMES, "file", "hdfs", "s3", "s3a", "gs")

RESPONSES_SCHEMA = f"{schemas.FEED_SNAPSHOTS}, body_bytes bigint, body_sha256 string"


def fetch_snapshots(
    endpoints: DataFrame,
    path: str,
    batch: Batch | None = None,
    timeout: float = TIMEOUT_SECONDS,
    schemes: Sequence[str] = WEB_SCHEMES,
) -> DataFrame:
    """Request every ``url``, append the results to the snapshot table and return the stored rows.

    Feed responses are non-deterministic, so downstream steps must use the stored rows rather than
    re-evaluate the requests. For the same reason, a ``batch`` that is already stored is not fetched
    again. An existing ``snapshot_id`` is preserved. A URL whose scheme is not in ``schemes`` is
    recorded as a failure.
    """
    batch = batch or Batch.fresh()
    has_ids = "snapshot_id" in endpoints.columns
    fetch_results = apply_file_action(
        endpoints.select("snapshot_id", "url") if has_ids else endpoints.select("url"),
        "snapshot_id" if has_ids else "url",
        partial(fetch_url, timeout, tuple(schemes)),
        "fetched_at timestamp, status int, bytes binary, error string",
    )
    responses = fetch_results.select(
        (col("snapshot_id") if has_ids else xxhash64("url", "fetched_at")).alias(
            "snapshot_id"
        ),
        "url",
        "fetched_at",
        "status",
        make_valid_utf8(col("bytes").cast("string")).alias("body"),
        "error",
        length("bytes").cast("bigint").alias("body_bytes"),
        sha2("bytes", 256).alias("body_sha256"),
    )
    table = AppendTable(endpoints.sparkSession, path, RESPONSES_SCHEMA)
    log.info("stored %d responses in %s", table.append(responses, batch), path)
    return table.read(batch)


def fetch_archive(
    endpoints: DataFrame, path: str, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Fetch archived responses from storage or the web and return a summary row for each."""
    responses = fetch_snapshots(
        endpoints, path, timeout=timeout, schemes=ARCHIVE_SCHEMES
    )
    return responses.select(
        "snapshot_id",
        isnull("error").alias("fetched"),
        "body_bytes",
        "body_sha256",
        array_length(col("body")).alias("n_records"),
        "error",
    )
