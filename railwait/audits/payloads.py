"""JSON payload profiling and schema drift detection for the bronze layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    json_array_length,
    json_object_keys,
    map_entries,
    size,
    transform,
    transform_values,
    when,
)

from railwait.functions.file_names import JSON_SUFFIX, is_raw_name
from railwait.functions.json_text import (
    parse_array_as_strings,
    is_valid_json,
    json_type,
    starts_with_token,
    parse_records,
)
from railwait.sources.scratch import materialize


def json_root_type(content: Column) -> Column:
    """Classify the JSON root as ``object``, ``list``, ``other`` or ``invalid``."""
    return (
        when(~is_valid_json(content), "invalid")
        .when(starts_with_token(content, "{"), "object")
        .when(starts_with_token(content, "["), "list")
        .otherwise("other")
    )


def profile(files: DataFrame, max_keys: int = 10) -> DataFrame:
    """Return each JSON file's root type, item count and first ``max_keys`` keys in source order.

    For arrays, the keys come from the first element if it is an object.
    """
    content = col("content")
    is_object = col("kind") == "object"
    is_list = col("kind") == "list"
    starts_with_object = is_list & content.rlike(r"\A\s*\[\s*\{")
    sample = when(is_object, content).when(
        starts_with_object, parse_array_as_strings(content)[0]
    )
    item_count = when(is_object, size("keys")).when(is_list, json_array_length(content))
    return (
        files.where(col("file_name").endswith(JSON_SUFFIX))
        .withColumn("kind", json_root_type(content))
        .withColumn("keys", coalesce(json_object_keys(sample), array()))
        .withColumn("first_keys", F.slice("keys", 1, max_keys))
        .select("file_name", "kind", item_count.alias("n_items"), "first_keys")
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report each top-level bronze field's JSON types, with frequency and first/last seen times."""
    content = col("content")

    def infer_field_types(record: Column, index: Column) -> Column:
        string_values = parse_records(content, "map<string,string>")[index]
        return transform_values(
            record, lambda key, value: json_type(value, string_values[key])
        )

    # Append a NULL sentinel field to each record to get the total record count in the same pass.
    records = transform(
        parse_records(content, "map<string,variant>"), infer_field_types
    )
    fields = array_append(array_distinct(map_entries("record")), None)
    field_stats = materialize(
        files.where(is_raw_name(col("file_name")))
        .select("modified_at", explode(array_compact(records)).alias("record"))
        .select("modified_at", inline(fields).alias("field", "json_type"))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    total_records = field_stats.where(col("field").isNull()).select("records").scalar()
    type_count = count_if(col("json_type") != "null").over(Window.partitionBy("field"))
    return field_stats.where(col("field").isNotNull()).select(
        "field",
        "json_type",
        "records",
        (col("records") / total_records).alias("share"),
        "first_seen",
        "last_seen",
        (type_count > 1).alias("mixed"),
    )
