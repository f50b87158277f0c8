from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from railwait import schemas
from railwait.jobs import dashboard, queries
from railwait.sources.gold import read_gold, to_gold
from railwait.sources.tables import read_table
from tests.support import assert_rows, at, collect_sorted_rows, table

WAITS = {
    "Quay": [15, 119, 0],
    "Mill": [120, 299],
    "Heath": [1800],
    "Unlisted": [60],
    None: [9],
}


@pytest.fixture
def stations():
    return table(
        [("Quay", 1.0, 2.0), ("Mill", 3.0, 4.0), ("Heath", 5.0, 6.0)], schemas.STATIONS
    )


def test_refresh_writes_all_panels_and_overwrites_previous_output(
    spark, tmp_path, stations
):
    def read_panel(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select(*columns or "*")

    gold_rows = [
        ("a", "Red", station, wait)
        for station, waits in WAITS.items()
        for wait in waits
    ]
    dashboard.refresh_dashboard(
        table(gold_rows, schemas.GOLD), stations, str(tmp_path), at(3725)
    )

    assert_rows(read_panel("refresh"), [(at(3725), "01:02:05")])
    assert_rows(
        read_panel("kpi"), [(8, 4, 302.75 / 60, 0.0, "5.0 min", "0.0 min", "8")]
    )
    assert_rows(
        read_panel("map", "color"), zip(["red"] * 3 + ["orange"] * 2 + ["green"])
    )
    assert_rows(
        read_panel("histogram", "bin", "arrivals"),
        [(0, 3), (1, 2), (2, 1), (4, 1), (29, 1)],
    )
    assert_rows(
        read_panel("shortest", "position", "station", "avg_minutes"),
        [(1, "Quay", 0.7), (2, "Unlisted", 1.0), (3, "Mill", 3.5), (4, "Heath", 30.0)],
    )
    assert_rows(
        read_panel("next", "position", "station", "minutes").where("position <= 3"),
        [(1, "Quay", 0.0), (2, None, 0.2), (3, "Quay", 0.2)],
    )

    dashboard.refresh_dashboard(
        read_gold(spark, str(tmp_path / "none")), stations, str(tmp_path)
    )
    assert_rows(read_panel("kpi"), [(0, 0, None, None, None, None, "0")])
    assert all(read_panel(name).isEmpty() for name in dashboard.PANELS if name != "kpi")


def test_panel_failure_preserves_all_previous_panels(spark, tmp_path):
    old_df, new_df = (table([(value,)], "value int") for value in (1, 2))
    dashboard.write_panels({"kpi": old_df, "map": old_df}, str(tmp_path), at(0))
    failing_df = new_df.withColumn("value", raise_error("made-up failure").cast("int"))
    with pytest.raises(PySparkException):
        dashboard.write_panels(
            {"kpi": new_df, "map": failing_df}, str(tmp_path), at(10)
        )
    assert_rows(spark.read.parquet(f"{tmp_path}/kpi", f"{tmp_path}/map"), [(1,), (1,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/refresh"), [(at(0), "00:00:00")])


def test_preview_returns_gold_rows_and_exact_row_count(spark, any_data):
    gold_counts = Counter(
        collect_sorted_rows(to_gold(read_table(spark, any_data, "predictions")))
    )
    preview_rows = collect_sorted_rows(queries.analyze_gold(spark, any_data))
    assert [row[-1] for row in preview_rows] == [gold_counts.total()] * min(
        10, gold_counts.total()
    )
    assert Counter(row[:-1] for row in preview_rows) <= gold_counts
