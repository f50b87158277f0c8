"""Helpers for reading corpus tables and broadcasting tokenizer models."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from railwait.sources.tables import table_path

# Vocabulary files used by the named queries and the pipeline.
TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_needed(documents: DataFrame) -> DataFrame:
    """Repartition a table only if it has so few row groups that most cores would be idle.

    Also caps Arrow batches at a few megabytes unless the session already sets a limit. Spark's
    default 10,000-row batches are held in memory several times over, outside the executor heap.
    """
    spark = documents.sparkSession
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    num_cores = spark.sparkContext.defaultParallelism
    partition_ids = documents.select(spark_partition_id().alias("task"))
    has_few_partitions = partition_ids.where(col("task") >= num_cores).isEmpty()
    if has_few_partitions and 2 * partition_ids.distinct().count() < num_cores:
        return documents.repartition(num_cores)
    return documents


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes converted to the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string"))


def text_or_empty() -> Column:
    return coalesce(valid_utf8_text(), lit(""))


def filter_without_pushdown(documents: DataFrame, predicate: Column) -> DataFrame:
    """Filter on an expensive predicate without letting Spark push it below a repartition."""
    flagged = documents.select(
        struct("*").alias("row"), explode(array(predicate)).alias("keep")
    )
    return flagged.where("keep").select("row.*")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing NULL text with an empty string."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def broadcast_vocabulary(
    spark: SparkSession, loader: Callable[[bytes], object], path: str
) -> Callable:
    """Broadcast a vocabulary file and return a function that lazily loads it within a task.

    Python workers cache broadcasts between tasks, so each worker loads the file only once.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_vocabulary():
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = loader(broadcast.value["file"])
        return broadcast.value["loaded"]

    return get_vocabulary
