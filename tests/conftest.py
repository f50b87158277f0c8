import pytest
from pyspark.sql import DataFrame, SparkSession

from railwait.sources.tables import table_path
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import local_session, sample_dir


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def regional_predictions(spark) -> DataFrame:
    """Load sample predictions for lines with branches, merges, loops and temporary closures."""
    return spark.read.parquet(table_path(sample_dir("sf0.1"), "regional_predictions"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
