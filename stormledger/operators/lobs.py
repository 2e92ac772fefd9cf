"""Line of business (LOB) filters and expressions. Name matching is sensitive to case, whitespace and accents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.literals import typed_literal
from stormledger.settings import Lobs


def filter_by_lob(df: DataFrame, lob_name: str) -> DataFrame:
    """Filter rows to one line of business."""
    return df.filter(F.col("lobname") == lob_name)


def filter_known_lobs(df: DataFrame, lobs: Lobs) -> DataFrame:
    """Keep the rows whose `lobname` is in `lobs`."""
    return df.filter(F.col("lobname").isin(list(lobs)))


def lob_id(lobs: Lobs) -> Column:
    """Map `lobname` to its id, or null if the name is unknown."""
    return F.try_element_at(
        typed_literal(dict(lobs), "map<string, bigint>"), F.col("lobname")
    )


def lob_sums(lobs: Lobs) -> list[Column]:
    """Return one loss sum expression per LOB, in the order of `lobs`. The sum is null for a LOB with no rows."""
    lobname, loss = F.col("lobname"), F.col("loss")
    return [F.sum(F.when(lobname == name, loss)) for name in lobs]
