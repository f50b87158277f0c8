"""Validate staged exports line by line against the gold schema before upload.

Each line is a row with ``file_name``, ``size_bytes`` and ``line`` columns. Every file has at least
one row; an empty file is represented by a blank line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, octet_length, split, when

from railwait.functions.file_names import EXPORT_GLOB, is_export_name, source_file_name
from railwait.functions.json_text import integer_value, parse_object, strip_whitespace
from railwait.jobs.upload import list_staged_exports
from railwait.sources.storage import Location


def explode_export_lines(files: DataFrame) -> DataFrame:
    """Filter to export files and explode their ``content`` into one row per line."""
    return (
        files.where(is_export_name(col("file_name")))
        .withColumn("size_bytes", octet_length("content").cast("bigint"))
        .select(
            "file_name", "size_bytes", explode(split("content", "\n")).alias("line")
        )
    )


def lines_of_folder(spark: SparkSession, staging: str) -> DataFrame:
    """Read the exports in ``staging`` as one row per line. Large files are split across tasks."""
    blank_line = lit("").alias("line")
    placeholder_rows = list_staged_exports(spark, staging).select(
        "file_name", "size_bytes", blank_line
    )
    if not Location(spark, staging).exists():
        return placeholder_rows
    lines = spark.read.text(staging, lineSep="\n", pathGlobFilter=EXPORT_GLOB)
    return placeholder_rows.union(
        lines.select(source_file_name(), "_metadata.file_size", "value")
    )


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count valid and invalid lines per file and assign each file a verdict.

    A valid line is a JSON object with an integer ``seconds`` field. Blank lines are ignored.
    """
    record = parse_object(col("line"), "struct<seconds variant>")
    is_valid = integer_value(col("seconds")).isNotNull()
    good_lines = col("good_lines")
    bad_lines = col("bad_lines")
    return (
        lines.withColumn("seconds", record["seconds"])
        .groupBy("file_name", "size_bytes")
        .agg(
            count_if(is_valid).alias("good_lines"),
            count_if(~is_valid & (strip_whitespace(col("line")) != "")).alias(
                "bad_lines"
            ),
        )
        .withColumn(
            "verdict",
            when(bad_lines > 0, "damaged")
            .when(good_lines == 0, "empty")
            .otherwise("ok"),
        )
    )
