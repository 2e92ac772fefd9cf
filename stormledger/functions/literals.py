"""Embed configuration values, such as targets and layers, in a query plan as typed literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import Layout, to_ddl


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of the given type. Unlike `lit`, this sends the whole value to Spark at once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def explode_literal_rows(rows: Iterable[Sequence], schema: Layout) -> Column:
    """Build a generator expression for `select` that pairs every input row with each of the literal rows."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return F.inline(typed_literal(records, f"array<struct<{to_ddl(schema)}>>"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Layout
) -> DataFrame:
    """Create a DataFrame of literal rows that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literal_rows(rows, schema))


def infer_numeric_type(values: Iterable[float], integer_type: str = "int") -> str:
    """Return `integer_type` if all values are integers, otherwise double."""
    return integer_type if all(isinstance(value, int) for value in values) else "double"
