import pytest

from railwait.errors import JobFailed
from railwait.sources.stations import read_stations
from tests.support import assert_rows


def test_reads_csv_with_quoted_names_and_missing_coordinates(spark, tmp_path):
    csv_path = tmp_path / "stations.csv"
    csv_path.write_text(
        'station,lat,lon\n"Quay, ""Old""",-38.2,0.5\nÉmbry,,\n', encoding="utf-8"
    )
    stations_df = read_stations(spark, str(csv_path))
    assert_rows(stations_df, [('Quay, "Old"', -38.2, 0.5), ("Émbry", None, None)])


def test_rejects_duplicate_station_names(spark, tmp_path):
    csv_path = tmp_path / "stations.csv"
    csv_path.write_text("station,lat,lon\nQuay,1,1\nQuay,2,2\n")
    with pytest.raises(JobFailed, match="Quay"):
        read_stations(spark, str(csv_path))
