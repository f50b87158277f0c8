"""Validate and read the optional command inputs required by the selected job."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from railwait.errors import JobFailed

# An input location (None if not provided) and its reader function.
Input = tuple[str | None, Callable[[SparkSession, str], DataFrame]]


def read_inputs(
    spark: SparkSession,
    job_name: str,
    required_names: Sequence[str],
    inputs: Mapping[str, Input],
) -> list[DataFrame]:
    required_inputs = [inputs[name] for name in required_names]
    if any(location is None for location, _ in required_inputs):
        raise JobFailed(
            f"{job_name} needs {' and '.join(f'--{name}' for name in required_names)}"
        )
    return [reader(spark, location) for location, reader in required_inputs]
