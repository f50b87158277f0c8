"""Transform the raw layer to gold and report why records are excluded."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    is_variant_null,
    lit,
    min_by,
    posexplode,
    when,
)

from railwait.functions.file_names import is_raw_name
from railwait.functions.json_text import (
    parse_array_as_strings,
    integer_value,
    starts_with_token,
    parse_records,
)
from railwait.operators.projection import with_columns_no_pushdown
from railwait.schemas import GOLD_COLUMNS, POSITION_KEYS, POSITION_SORT_KEYS
from railwait.sources.bronze import filter_files_with_offsets
from railwait.sources.gold import to_gold, filter_valid_waits, write_gold

log = logging.getLogger(__name__)

# Feed fields used in gold. The wait time is a variant to preserve its JSON type for validation.
FEED_RECORD_SCHEMA = (
    "struct<id string, lineName string, stationName string, timeToStation variant>"
)


@dataclass(frozen=True)
class TransformCounts:
    rows: int
    invalid_files: int
    dropped_records: int
    rejected_records: int


def _with_records(files: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        files, records=parse_records(col("content"), FEED_RECORD_SCHEMA)
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode ``records`` into the gold columns, setting ``reason`` on invalid rows."""
    record = col("record")
    wait = col("record.timeToStation")
    records = coalesce("records", array(lit(None).cast(FEED_RECORD_SCHEMA)))
    reason = (
        when(col("seconds").isNotNull(), None)
        .when(~col("is_valid"), "invalid_json")
        .when(record.isNull(), "not_object")
        .when(wait.isNull(), "wait_absent")
        .when(is_variant_null(wait), "wait_null")
        .otherwise("wait_not_integer")
    )
    gold_values = (
        record["id"],
        record["lineName"],
        record["stationName"],
        integer_value(wait),
    )
    return (
        files.withColumn("is_valid", col("records").isNotNull())
        .select("*", posexplode(records).alias("element_index", "record"))
        .withColumns(dict(zip(GOLD_COLUMNS, gold_values)))
        .withColumn("reason", reason)
        .drop("records", "record", "is_valid")
    )


def parse_raw_records(files: DataFrame) -> DataFrame:
    """Parse each raw file once into one row per record. An invalid file yields a single row."""
    return _explode_records(_with_records(files.where(is_raw_name(col("file_name")))))


def transform_to_gold(files: DataFrame) -> DataFrame:
    """Transform a batch or streaming DataFrame of raw files into gold rows."""
    return to_gold(parse_raw_records(files))


def rejected_records(files: DataFrame) -> DataFrame:
    """Return each file or record excluded from gold, with the reason and its raw content."""
    content = col("content")
    element = coalesce(
        get(parse_array_as_strings(content), "element_index"), lit("null")
    )
    is_element = starts_with_token(content, "[") & (col("reason") != "invalid_json")
    rejected = parse_raw_records(files).where(col("reason").isNotNull())
    raw_content = when(is_element, element).otherwise(content)
    return rejected.select(
        "file_name", "element_index", "reason", raw_content.alias("content")
    )


def rebuild_gold(files: DataFrame, gold_path: str) -> TransformCounts:
    """Overwrite gold from all raw files, counting excluded records in the same pass.

    Records with a missing or null wait time count as dropped. Records that are not JSON objects
    or have a non-integer wait time count as rejected.
    """
    return rebuild_gold_from_records(parse_raw_records(files), gold_path)


def rebuild_gold_from_records(records: DataFrame, gold_path: str) -> TransformCounts:
    """Like :func:`rebuild_gold`, but for the output of :func:`parse_raw_records`."""
    reason = col("reason")
    observation = Observation()
    records = records.select(*GOLD_COLUMNS, "reason").observe(
        observation,
        count_if(reason == "invalid_json").alias("invalid_files"),
        count_if(reason.isin("wait_absent", "wait_null")).alias("dropped_records"),
        count_if(reason.isin("not_object", "wait_not_integer")).alias(
            "rejected_records"
        ),
    )
    counts = TransformCounts(rows=write_gold(records, gold_path), **observation.get)
    log.info("%s", counts)
    return counts


def build_deduplicated_gold(files: DataFrame) -> DataFrame:
    """Build gold rows deduplicated by message position, keeping the first valid file by name.

    Files are parsed first so that only four fields per record are shuffled, and partial
    aggregation removes duplicate messages within each task.
    """
    valid_files = _with_records(filter_files_with_offsets(files)).where(
        col("records").isNotNull()
    )
    deduplicated = valid_files.groupBy(*POSITION_SORT_KEYS).agg(
        min_by("records", "file_name").alias("records")
    )
    return filter_valid_waits(_explode_records(deduplicated)).select(
        *POSITION_KEYS, "element_index", *GOLD_COLUMNS
    )
