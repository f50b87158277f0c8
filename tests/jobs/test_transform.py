"""The malformed files in these tests are synthetic."""

import json
import os
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from railwait import schemas
from railwait.jobs import bronze_upkeep
from railwait.jobs.transform import TransformCounts, rebuild_gold, rejected_records
from railwait.sources.bronze import read_bronze, stream_bronze
from railwait.sources.gold import read_gold, write_gold
from railwait.sources.storage import Location
from railwait.sources.tables import read_table, table_path
from railwait.streaming.gold import refresh_gold
from tests.support import START, assert_rows, physical_plan, record, table

FILES = {
    "20240205T000000000000_p0_o1.json": json.dumps(record(15), indent=2),
    "20240206T000000000000_p0_o2.json": json.dumps(
        [record(0), 7, record("90"), record(None)]
    ),
    "odd name [1] 100%.json": json.dumps(
        record(-4, stationName="Émbry"), ensure_ascii=False
    ),
    "cut.json": '{"id": "a", "timeTo',
    "empty.json": "",
    "unfinished.json.tmp": json.dumps(record()),
}
EXPECTED_GOLD_ROWS = [
    ("a", "Red", "Quay", 15),
    ("a", "Red", "Quay", 0),
    ("a", "Red", "Émbry", -4),
]


def create_raw_folder(parent, prefix="arrivals_raw_") -> str:
    (parent / "raw").mkdir()
    for name, content in FILES.items():
        (parent / "raw" / f"{prefix}{name}").write_text(content, encoding="utf-8")
    return str(parent / "raw")


def test_rebuild_gold_from_raw_files_is_idempotent(spark, tmp_path):
    bronze_df = read_bronze(spark, create_raw_folder(tmp_path))
    gold_path = str(tmp_path / "gold")
    for _ in range(2):
        counts = rebuild_gold(bronze_df, gold_path)
    assert counts == TransformCounts(
        rows=3, invalid_files=2, dropped_records=1, rejected_records=2
    )
    assert_rows(read_gold(spark, gold_path), EXPECTED_GOLD_ROWS)


def test_nested_directories_are_detected_as_files_layout(spark, tmp_path):
    (tmp_path / "bronze/2024/empty").mkdir(parents=True)
    create_raw_folder(tmp_path / "bronze/2024")
    rebuild_gold(read_bronze(spark, f"{tmp_path}/bronze"), f"{tmp_path}/gold")
    assert_rows(read_gold(spark, f"{tmp_path}/gold"), EXPECTED_GOLD_ROWS)


def test_failed_rebuild_preserves_previous_gold(spark, tmp_path):
    bronze_df = read_bronze(spark, create_raw_folder(tmp_path))
    gold_path = f"{tmp_path}/gold"
    rebuild_gold(bronze_df, gold_path)
    failing_df = bronze_df.withColumn(
        "content", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(PySparkException):
        rebuild_gold(failing_df, gold_path)
    assert_rows(spark.read.parquet(gold_path), EXPECTED_GOLD_ROWS)


@pytest.mark.parametrize("renames", range(3))
def test_gold_stays_readable_after_interrupted_swap(
    spark, tmp_path, monkeypatch, renames
):
    def rename_or_fail(location, target):
        remaining_calls.pop()
        original_rename(location, target)

    gold_path = f"{tmp_path}/gold"
    remaining_calls = [True] * renames
    original_rename = Location.rename
    write_gold(table(EXPECTED_GOLD_ROWS[:1], schemas.GOLD), gold_path)
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Location, "rename", rename_or_fail)
        write_gold(table(EXPECTED_GOLD_ROWS[:2], schemas.GOLD), gold_path)
    assert_rows(read_gold(spark, gold_path), EXPECTED_GOLD_ROWS[: 1 + (renames == 2)])
    write_gold(table(EXPECTED_GOLD_ROWS, schemas.GOLD), gold_path)
    assert_rows(spark.read.parquet(gold_path), EXPECTED_GOLD_ROWS)


def test_rejected_records_include_their_content(spark, tmp_path):
    rejects_df = rejected_records(
        read_bronze(spark, create_raw_folder(tmp_path), "files")
    )
    assert_rows(
        rejects_df.select("element_index", "reason", "content"),
        [
            (0, "invalid_json", FILES["cut.json"]),
            (0, "invalid_json", ""),
            (1, "not_object", "7"),
            (2, "wait_not_integer", json.dumps(record("90"), separators=(",", ":"))),
            (3, "wait_null", json.dumps(record(None), separators=(",", ":"))),
        ],
    )


def test_batch_and_streaming_reads_support_custom_file_prefix(spark, tmp_path):
    raw_dir = create_raw_folder(tmp_path, "old_")
    rebuild_gold(
        read_bronze(spark, raw_dir, "files", "old_"), str(tmp_path / "rebuilt")
    )
    bronze_stream = stream_bronze(spark, raw_dir, "files", "old_")
    refresh_gold(
        bronze_stream,
        str(tmp_path / "followed"),
        str(tmp_path / "progress"),
        every=None,
    )
    for name in ("rebuilt", "followed"):
        assert_rows(read_gold(spark, str(tmp_path / name)), EXPECTED_GOLD_ROWS)


def test_restored_file_with_old_mtime_is_loaded_into_gold(spark, tmp_path):
    raw_dir = create_raw_folder(tmp_path)
    gold_path = str(tmp_path / "gold")
    restored_file = Path(raw_dir) / "arrivals_raw_restored.json"
    for _ in range(2):
        refresh_gold(
            stream_bronze(spark, raw_dir, "files"),
            gold_path,
            f"{tmp_path}/progress",
            None,
        )
        restored_file.write_text(json.dumps(record(77)))
        os.utime(restored_file, (START.timestamp(), START.timestamp()))
    assert_rows(
        read_gold(spark, gold_path), [*EXPECTED_GOLD_ROWS, ("a", "Red", "Quay", 77)]
    )


@pytest.mark.parametrize("layout", ["files", "records"])
def test_missing_bronze_layer_produces_empty_gold(spark, tmp_path, layout):
    bronze_df = read_bronze(spark, str(tmp_path / "none"), layout)
    counts = rebuild_gold(bronze_df, str(tmp_path / "gold"))
    assert counts == TransformCounts(0, 0, 0, 0)
    assert_rows(read_gold(spark, str(tmp_path / "gold")), [])


def test_read_bronze_raises_on_layout_mismatch(spark, odd_data):
    with pytest.raises(PySparkException, match="not in the records layout"):
        read_bronze(spark, table_path(odd_data, "bronze_files"), "records").collect()


def test_compaction_partitions_by_date_and_preserves_source_files(spark, tmp_path):
    bronze_df = read_bronze(spark, create_raw_folder(tmp_path), "files")
    target = tmp_path / "table"
    assert [bronze_upkeep.compact_files(bronze_df, str(target)) for _ in range(2)] == [
        5,
        0,
    ]
    assert len(list(target.glob("*/consume_date=2024-02-0[56]"))) == 2
    assert len(list((tmp_path / "raw").iterdir())) == len(FILES)

    recent_df = read_bronze(spark, str(target), since=date(2024, 2, 6))
    assert recent_df.count() == 4
    assert re.search(r"PartitionFilters: .*consume_date", physical_plan(recent_df))
    rebuild_gold(read_bronze(spark, str(target)), str(tmp_path / "gold"))
    assert_rows(read_gold(spark, str(tmp_path / "gold")), EXPECTED_GOLD_ROWS)


def test_backfill_is_idempotent(spark, tmp_path, odd_data):
    messages_df = read_table(spark, odd_data, "topic_messages")
    target = str(tmp_path)
    loaded = bronze_upkeep.load_valid_files(
        read_table(spark, odd_data, "bronze_files"), target
    )
    inserted = bronze_upkeep.backfill_from_topic(messages_df, target)
    assert loaded > 0 and inserted > 0
    assert bronze_upkeep.backfill_from_topic(messages_df, target) == 0
    assert (
        bronze_upkeep.get_message_table(spark, target).read().count()
        == loaded + inserted
    )
