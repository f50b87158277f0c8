"""Tests for the data lake audits. The corrupt files are synthetic."""

from pyspark.sql.functions import spark_partition_id

from railwait.audits.lake import check_folder_health, scan_layers
from railwait.sources.files import list_files
from tests.support import assert_rows, collect_sorted_rows


def write_files(folder, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content, encoding="utf-8")
    return str(folder)


def test_scan_reports_empty_hidden_and_nested_files_and_missing_layers(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    layers = {
        "full": write_files(
            tmp_path / "a b", {"_SUCCESS": "", ".x.crc": "12", "d/e/é:[1]%": "é"}
        ),
        "empty": str(tmp_path / "empty"),
        "missing": str(tmp_path / "missing"),
    }
    assert_rows(
        scan_layers(spark, layers),
        [
            ("full", True, "_SUCCESS", 0),
            ("full", True, ".x.crc", 2),
            ("full", True, "é:[1]%", 2),
            ("missing", False, None, None),
        ],
    )


def test_flat_folder_listing_is_distributed_across_tasks(spark, tmp_path):
    names = [f"{i}.json" for i in range(400)]
    files_df = list_files(
        spark, {"flat": write_files(tmp_path, dict.fromkeys(names, ""))}
    )
    assert_rows(files_df.select("file_name"), zip(names))
    assert files_df.select(spark_partition_id()).distinct().count() > 1


def test_folder_health_reports_metrics_per_layer(spark, tmp_path):
    raw_files = {
        "a.json": "{\n}",
        "b.json": "[]",
        "c.json": "null",
        "d.json": "",
        "e.JSON": "{",
    }
    bronze = write_files(tmp_path / "bronze", raw_files)
    gold = write_files(tmp_path / "gold", {"part.parquet": "1234", "_SUCCESS": ""})
    report = collect_sorted_rows(
        check_folder_health(spark, bronze, str(tmp_path / "missing"), gold)
    )

    def get_metrics(layer):
        return {metric: value for name, metric, value in report if name == layer}

    json_type_counts = {"objects": 1, "lists": 1, "others": 1, "invalid": 1}
    assert get_metrics("bronze") == {
        "files": 5,
        "bytes": 10,
        "json_files": 4,
        **json_type_counts,
    }
    assert get_metrics("gold") == {
        "files": 2,
        "bytes": 4,
        "parquet_files": 1,
        "parquet_bytes": 4,
    }
    assert get_metrics("staging") == {"files": 0, "bytes": 0}
