"""Cell-level diff of two stored tables that distinguishes value mismatches from columns missing in a file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, TimestampType

from stormledger.functions.dates import to_utc_ntz
from stormledger.layouts import quoted
from stormledger.operators.comparison import join_side_by_side, values_differ
from stormledger.plans.reconciliation import (
    DEFAULT_ENCODINGS,
    Encodings,
    read_table_pair,
)
from stormledger.sources.stored_order import GROUP_NO_COLUMN, NumberedTable


def find_cell_differences(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    encodings: Encodings = DEFAULT_ENCODINGS,
) -> DataFrame:
    """One row for each `row_no` and `column_name` at which two tables, text or Parquet, differ in their stored order.

    Columns are matched by name. The `verdict` is `differs`, or tells that the row's file on one side or on both has
    no such column: `left_lacks`, `right_lacks` or `both_lack`. That is a difference even beside a null. A row that
    only the longer table has is listed once, without a column, as `left_only` or `right_only`. `left_value` and
    `right_value` are shown as text, with times in UTC.

    The tables are joined once by position, so no value can make a task larger than the others.
    """
    tables = read_table_pair(spark, left_path, right_path, encodings)
    left, right = (
        _ComparisonSide(table, suffix)
        for table, suffix in zip(tables, ("_file1", "_file2"))
    )
    is_matched = left.has_row & right.has_row

    def compare_cell(name: str) -> Column:
        verdict = (
            F.when(left.lacks(name) & right.lacks(name), "both_lack")
            .when(left.lacks(name), "left_lacks")
            .when(right.lacks(name), "right_lacks")
            .when(
                values_differ(
                    left.value(name),
                    left.type(name),
                    right.value(name),
                    right.type(name),
                ),
                "differs",
            )
        )
        original_name = (left.fields.get(name) or right.fields[name]).name
        return _cell_struct(
            original_name,
            left.text(name),
            right.text(name),
            F.when(is_matched, verdict),
        )

    unmatched_verdict = F.when(~left.has_row, "right_only").when(
        ~right.has_row, "left_only"
    )
    cells = F.array(
        *map(compare_cell, left.fields | right.fields),
        _cell_struct(None, None, None, unmatched_verdict),
    )
    joined_df = join_side_by_side(tables[0].rows, tables[1].rows)
    return joined_df.select("row_no", F.inline(cells)).filter(
        F.col("verdict").isNotNull()
    )


def _cell_struct(*values: Column | str | None) -> Column:
    names = ("column_name", "left_value", "right_value", "verdict")
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in zip(names, values))
    )


class _ComparisonSide:
    """Column accessors for one side of a `join_side_by_side` result, keyed by lowercase column name."""

    def __init__(self, table: NumberedTable, suffix: str) -> None:
        self.fields = {name.lower(): table.rows.schema[name] for name in table.columns}
        self.has_row = F.col(f"row_total{suffix}").isNotNull()
        self._groups, self._suffix = table.groups, suffix

    def lacks(self, name: str) -> Column:
        groups_missing_column = [
            group_no
            for group_no, group in enumerate(self._groups)
            if not group.holds(name)
        ]
        return F.col(GROUP_NO_COLUMN + self._suffix).isin(groups_missing_column)

    def type(self, name: str) -> DataType:
        return self.fields[name].dataType if name in self.fields else NullType()

    def value(self, name: str) -> Column:
        return (
            F.col(quoted(self.fields[name].name + self._suffix))
            if name in self.fields
            else F.lit(None)
        )

    def text(self, name: str) -> Column:
        return (
            to_utc_ntz(self.value(name))
            if self.type(name) == TimestampType()
            else self.value(name)
        )
