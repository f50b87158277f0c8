"""Publish feed responses to the topic as prediction messages enriched with ingest metadata.

Each response is one run. Its body must be a JSON array, whose objects are sent in order. Any other
element counts as a failure, and the run stops as soon as it exceeds ``max_failures``.
"""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from railwait import schemas
from railwait.functions.clock import iso_text
from railwait.functions.json_text import (
    ANY_OBJECT,
    parse_array_as_strings,
    is_valid_json,
    object_texts,
    starts_with_token,
    parse_array,
    append_members,
    escape_decimals,
    unescape_decimals,
    drop_members,
)
from railwait.operators.partitioning import ensure_min_parallelism
from railwait.operators.projection import with_columns_no_pushdown
from railwait.session import run_concurrently
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.parquet import stream_parquet
from railwait.sources.scratch import temporary_folder, write_and_reload
from railwait.sources.topic import Topic, with_payload
from railwait.streaming.runner import run_batches

log = logging.getLogger(__name__)

MAX_FAILURES = 10
INGEST_METADATA_FIELDS = ("ingested_at", "batch_index")

RUNS_SCHEMA = (
    "snapshot_id bigint, url string, outcome string, received int, sent int, failed int"
)
REJECTS_SCHEMA = (
    "snapshot_id bigint, url string, element_index int, reason string, content string"
)

_RUN_COLUMNS = ["snapshot_id", "url", "outcome", "received", "sent", "failed"]


@dataclass(frozen=True)
class IngestCounts:
    runs: int = 0
    failed_runs: int = 0
    received: int = 0
    sent: int = 0
    failed: int = 0

    @property
    def is_feed_dead(self) -> bool:
        """Whether there was at least one response and all of them failed."""
        return 0 < self.runs == self.failed_runs


def is_successful_response() -> Column:
    """Check whether a snapshot's request got a response without an error status."""
    return (col("error").isNull() & (col("status") < 400)).eqNullSafe(True)


def _failure_indices(max_failures: int) -> Column:
    """Return the indices of the first ``max_failures + 1`` NULLs in ``elements``."""
    indices = transform(
        "elements", lambda element, index: when(element.isNull(), index)
    )
    return F.slice(array_compact(indices), 1, max_failures + 1)


def _processed_count(failure_indices: Column, max_failures: int) -> Column:
    """Return the number of ``elements`` a run processes before it finishes or aborts."""
    return coalesce(
        get(failure_indices, max_failures) + 1, array_size("elements"), lit(0)
    )


def with_run_outcomes(
    snapshots: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Add each run's ``outcome`` and counts, computed per row without a shuffle."""
    return _with_outcome_and_counts(
        snapshots, parse_array(col("body"), ANY_OBJECT), max_failures
    )


def _with_outcome_and_counts(
    snapshots: DataFrame, elements: Column, max_failures: int
) -> DataFrame:
    parsed_df = with_columns_no_pushdown(
        snapshots, elements=when(is_successful_response(), elements)
    )
    parsed_df = parsed_df.withColumn("failures", _failure_indices(max_failures))

    received = array_size("elements")
    failed = coalesce(array_size("failures"), lit(0))
    processed = _processed_count(col("failures"), max_failures)
    body = col("body")
    outcome = (
        when(~is_successful_response(), "request_failed")
        .when(
            received.isNull() & ~starts_with_token(body, "[") & is_valid_json(body),
            "not_array",
        )
        .when(received.isNull(), "invalid_json")
        .when(failed > max_failures, "too_many_failures")
        .when(processed == failed, "nothing_sent")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {
            "outcome": outcome,
            "received": received,
            "sent": processed - failed,
            "failed": failed,
        }
    )


def build_run_report(
    snapshots: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Return each poll's outcome and its received, sent and failed counts."""
    return with_run_outcomes(snapshots, max_failures).select(*_RUN_COLUMNS)


def _build_enriched_messages(runs: DataFrame) -> DataFrame:
    """Build one message per sent object, adding the poll time and its index in the response.

    These metadata fields overwrite fields with the same names. All other fields pass through.
    """
    processed = F.slice("elements", 1, col("sent") + col("failed"))
    elements = runs.withColumn("stamp", iso_text("fetched_at")).select(
        "snapshot_id",
        "fetched_at",
        "stamp",
        posexplode(processed).alias("place", "text"),
    )

    text = col("text")
    # Check for an underscore first: few feed records have one, and it is much cheaper to search
    # for than the field names.
    has_metadata_key = text.contains('"ingested_at":') | text.contains('"batch_index":')
    may_have_metadata = text.contains("_") & has_metadata_key
    metadata = concat(lit('"ingested_at":"'), "stamp", lit('","batch_index":'), "place")
    return (
        elements.where(text.isNotNull())
        .withColumn(
            "bare",
            when(
                may_have_metadata, drop_members(text, INGEST_METADATA_FIELDS)
            ).otherwise(text),
        )
        .withColumn("bare", unescape_decimals(col("bare")))
        .select(
            append_members(col("bare"), metadata).cast("binary").alias("msg_value"),
            col("fetched_at").alias("msg_timestamp"),
            col("snapshot_id").cast("string").alias("origin"),
        )
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return published messages with their snapshot ID, metadata, arrival ID and field count."""
    fields = col("fields")
    return (
        with_payload(messages)
        .withColumn("fields", from_json("payload", "map<string,string>"))
        .select(
            col("origin").cast("bigint").alias("snapshot_id"),
            fields["batch_index"].cast("int").alias("batch_index"),
            fields["ingested_at"].alias("ingested_at"),
            fields["id"].alias("arrival_id"),
            size(fields).alias("n_fields"),
            "payload",
        )
    )


def get_run_rejects(runs: DataFrame) -> DataFrame:
    """Return the rejected responses (NULL ``element_index``) and rejected individual elements.

    ``runs`` must have the columns added by :func:`with_run_outcomes`.
    """

    def build_reject(index: Column, reason: Column, content: Column) -> Column:
        return struct(
            index.alias("element_index"),
            reason.alias("reason"),
            content.alias("content"),
        )

    def build_element_reject(text: Column, index: Column) -> Column:
        reject = build_reject(index, lit("not_object"), coalesce(text, lit("null")))
        return when(array_contains("failures", index), reject)

    response_reject = build_reject(
        lit(None).cast("int"), col("outcome"), coalesce("error", "body")
    )
    element_rejects = when(
        col("failed") > 0,
        transform(parse_array_as_strings(col("body")), build_element_reject),
    )
    rejects = array_append(
        coalesce(element_rejects, array()),
        when(col("outcome") != "ok", response_reject),
    )
    return runs.select("snapshot_id", "url", inline(array_compact(rejects)))


def get_run_table(spark: SparkSession, journal_path: str) -> AppendTable:
    """Return the audit table that records every run."""
    return AppendTable(spark, f"{journal_path}/runs", RUNS_SCHEMA)


def get_reject_table(spark: SparkSession, journal_path: str) -> AppendTable:
    """Return the quarantine table for rejected responses and elements."""
    return AppendTable(spark, f"{journal_path}/quarantine", REJECTS_SCHEMA)


def ingest_snapshots(
    snapshots: DataFrame,
    topic: Topic,
    journal_path: str,
    batch: Batch | None = None,
    max_failures: int = MAX_FAILURES,
) -> IngestCounts:
    """Publish the responses' predictions, and record the runs and rejects under ``journal_path``.

    A run fails if it sends nothing or exceeds ``max_failures``, without blocking other runs.
    Retrying a ``batch`` is idempotent: it completes missing writes without creating duplicates.
    Each body is parsed once, and the messages and both tables are derived from the stored result.
    """
    spark, batch = snapshots.sparkSession, batch or Batch.fresh()
    json_objects = object_texts(col("sealed"))
    escaped_df = ensure_min_parallelism(snapshots).withColumn(
        "sealed", escape_decimals(col("body"))
    )
    has_failed = col("outcome") != "ok"
    body_on_failure = when(has_failed | (col("failed") > 0), col("body")).alias("body")
    columns = [
        *_RUN_COLUMNS,
        "fetched_at",
        "elements",
        "failures",
        "error",
        body_on_failure,
    ]
    metrics = Observation()
    runs = (
        _with_outcome_and_counts(escaped_df, json_objects, max_failures)
        .select(columns)
        .observe(
            metrics,
            count("*").alias("runs"),
            count_if(has_failed).alias("failed_runs"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("received", "sent", "failed")
            ),
        )
    )
    with temporary_folder(spark, "runs") as temp_dir:
        runs, _ = write_and_reload(runs, temp_dir)
        run_concurrently(
            spark,
            [
                lambda: topic.publish(_build_enriched_messages(runs), batch),
                lambda: get_run_table(spark, journal_path).append(
                    runs.select(*_RUN_COLUMNS), batch
                ),
                lambda: get_reject_table(spark, journal_path).append(
                    get_run_rejects(runs), batch
                ),
            ],
        )
    counts = IngestCounts(**metrics.get)
    log.log(logging.WARNING if counts.failed_runs else logging.INFO, "%s", counts)
    return counts


def ingest_new_snapshots(
    snapshots_path: str,
    topic: Topic,
    journal_path: str,
    max_failures: int = MAX_FAILURES,
) -> IngestCounts:
    """Ingest responses added to a snapshot table since the last call with this ``journal_path``."""
    batch_counts = []

    def ingest_batch(responses: DataFrame, batch: Batch) -> None:
        batch_counts.append(
            astuple(
                ingest_snapshots(responses, topic, journal_path, batch, max_failures)
            )
        )

    stream = stream_parquet(topic.spark, snapshots_path, schemas.FEED_SNAPSHOTS)
    run_batches(stream, ingest_batch, f"{journal_path}/progress")
    return IngestCounts(*map(sum, zip(*batch_counts)))
