"""Naming conventions for raw files, staged exports and uploaded objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    translate,
    try_to_timestamp,
    url_decode,
)

from railwait.functions.clock import iso_text, utc_date

RAW_PREFIX = "arrivals_raw_"
EXPORT_PREFIX = "transformed_"
JSON_SUFFIX = ".json"

EXPORT_GLOB = f"{EXPORT_PREFIX}*{JSON_SUFFIX}"

_LINEAGE_PATTERN = rf"\A{RAW_PREFIX}\d{{8}}T\d{{12}}_p\d+_o\d+\.json\z"


def is_raw_name(name: Column, prefix: str = RAW_PREFIX) -> Column:
    return name.startswith(prefix) & name.endswith(JSON_SUFFIX)


def is_export_name(name: Column) -> Column:
    return name.startswith(EXPORT_PREFIX) & name.endswith(JSON_SUFFIX)


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def source_file_name() -> Column:
    """Return the decoded source file name. Spark URL-encodes it but leaves plus signs literal."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def record_name(consumed_at: Column, partition: Column, offset: Column) -> Column:
    """Build a raw record name, e.g. ``arrivals_raw_20240308T013405286000_p2_o17.json``."""
    return concat(
        lit(RAW_PREFIX),
        translate(iso_text(consumed_at), "-:.", ""),
        lit("_p"),
        partition.cast("string"),
        lit("_o"),
        offset.cast("string"),
        lit(JSON_SUFFIX),
    )


def is_record_name(name: Column) -> Column:
    return name.rlike(_LINEAGE_PATTERN)


def parse_lineage(name: Column) -> dict[str, Column]:
    """Parse a :func:`record_name` into time, partition and offset, each NULL if out of range."""

    def extract_between(start: str, end: str) -> Column:
        return substring_index(substring_index(name, start, -1), end, 1)

    timestamp_str = concat(extract_between(RAW_PREFIX, "_"), lit("Z"))
    return {
        "consumed_at": try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmssSSSSSSX")),
        "msg_partition": extract_between("_p", "_").try_cast("int"),
        "msg_offset": extract_between("_o", ".").try_cast("bigint"),
    }


def build_object_key(uploaded_at: Column, name: Column) -> Column:
    """Build an export's object key, ``gold/YYYY/MM/DD/<name>``, from the UTC upload date."""
    date_path = translate(utc_date(uploaded_at).cast("string"), "-", "/")
    return concat_ws("/", lit("gold"), date_path, name)


def parse_key_date(path: Column | str) -> Column:
    """Extract the date from a path ending in a :func:`build_object_key` key; NULL otherwise."""
    date_path = regexp_extract(path, r"gold/(\d{4}/\d\d/\d\d)/[^/]*\z", 1)
    return translate(date_path, "/", "-").try_cast("date")
