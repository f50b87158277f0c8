"""Constant lookup tables for use in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested value; ``F.lit`` would create one per element."""
    return from_json(lit(json.dumps(value)), data_type)
