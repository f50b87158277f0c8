"""Storage layer statistics and health checks. Counts include empty and hidden files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    when,
)

from railwait.audits.payloads import json_root_type
from railwait.functions.display import bytes_text, megabytes_text
from railwait.functions.file_names import JSON_SUFFIX, base_name
from railwait.operators.ordering import top_rows_per_key
from railwait.operators.projection import union_all
from railwait.sources.bronze import detect_layout, read_bronze
from railwait.sources.files import list_files, with_content
from railwait.sources.storage import Location

log = logging.getLogger(__name__)

EXPECTED_LAYERS = ("bronze", "gold", "staging")

_KIND_METRICS = {
    "objects": "object",
    "lists": "list",
    "others": "other",
    "invalid": "invalid",
}


def _create_layer_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    layers = lit(list(names)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(layers).alias("layer"))


def _find_missing_layers(spark: SparkSession, layers: Mapping[str, str]) -> list[str]:
    return [
        layer for layer, path in layers.items() if not Location(spark, path).exists()
    ]


def _total(size: Column) -> Column:
    return coalesce(F.sum(size), lit(0))


def scan_layers(spark: SparkSession, layers: Mapping[str, str]) -> DataFrame:
    """List the files in each layer. A missing directory yields one row with ``present`` false."""
    missing_layers = _create_layer_names_df(spark, _find_missing_layers(spark, layers))
    listing = union_all([list_files(spark, layers), missing_layers])
    is_present = col("file_name").isNotNull().alias("present")
    return listing.select("layer", is_present, "file_name", "size_bytes")


def compute_layer_stats(
    listing: DataFrame, expected_layers: Sequence[str] = EXPECTED_LAYERS
) -> DataFrame:
    """Compute file counts and sizes per layer, with zeros for expected layers without files."""
    size = col("size_bytes")
    padded_listing = union_all(
        [listing, _create_layer_names_df(listing.sparkSession, expected_layers)]
    )
    return padded_listing.groupBy("layer").agg(
        (count(size) > 0).alias("present"),
        count(size).alias("files"),
        count_if(size == 0).alias("empty_files"),
        _total(size).alias("total_bytes"),
        bytes_text(_total(size)).alias("bytes_text"),
        megabytes_text(_total(size)).alias("size_text"),
    )


def get_first_files_per_layer(listing: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` files in each layer, ordered by path."""
    first_files = top_rows_per_key(listing, ["layer"], ["file_path"], limit)
    file_name = base_name("file_path").alias("file_name")
    return first_files.select("layer", "position", "file_path", file_name, "size_bytes")


def health(bronze: DataFrame, staging: DataFrame, gold: DataFrame) -> DataFrame:
    """Report layer sizes and bronze JSON validity as one ``value`` per ``layer`` and ``metric``.

    Each input has one row per file with a ``size_bytes`` column. Gold also requires ``file_path``,
    and bronze requires ``file_name`` and, for JSON files, ``content``.
    """
    size = col("size_bytes")

    def compute_metrics(
        layer: str, files: DataFrame, **extra_metrics: Column
    ) -> DataFrame:
        metrics = {"files": count("*"), "bytes": _total(size), **extra_metrics}
        totals = files.agg(*(expr.alias(name) for name, expr in metrics.items()))
        unpivoted = totals.unpivot([], list(metrics), "metric", "value")
        return unpivoted.select(lit(layer).alias("layer"), "*")

    root_type = when(
        col("file_name").endswith(JSON_SUFFIX), json_root_type(col("content"))
    )
    classified_bronze = bronze.select(size, root_type.alias("kind"))
    kind_metrics = {
        metric: count_if(col("kind") == kind) for metric, kind in _KIND_METRICS.items()
    }
    parquet_size = when(col("file_path").endswith(".parquet"), size)
    parquet_metrics = {
        "parquet_files": count(parquet_size),
        "parquet_bytes": _total(parquet_size),
    }
    return union_all(
        [
            compute_metrics(
                "bronze", classified_bronze, json_files=count("kind"), **kind_metrics
            ),
            compute_metrics("staging", staging),
            compute_metrics("gold", gold, **parquet_metrics),
        ]
    )


def check_folder_health(
    spark: SparkSession,
    bronze_path: str,
    staging_path: str,
    gold_path: str,
    layout: str | None = None,
) -> DataFrame:
    """Run :func:`health` on storage directories, reporting zeros for missing or empty ones.

    If the bronze layer is stored as a table, each record counts as one file.
    """
    layers = {"bronze": bronze_path, "staging": staging_path, "gold": gold_path}
    for layer in _find_missing_layers(spark, layers):
        log.warning("the %s layer is missing: %s", layer, layers[layer])
    files = list_files(spark, layers)
    bronze, staging, gold = (files.where(col("layer") == layer) for layer in layers)
    if (layout or detect_layout(spark, bronze_path)) == "files":
        is_json = col("file_name").endswith(JSON_SUFFIX)
        bronze = union_all(
            [with_content(bronze.where(is_json)), bronze.where(~is_json)]
        )
    else:
        bronze = with_size(read_bronze(spark, bronze_path, layout))
    return health(bronze, staging, gold)


def with_size(files: DataFrame) -> DataFrame:
    """Add a ``size_bytes`` column with the byte length of ``content``."""
    return files.withColumn("size_bytes", octet_length("content"))
