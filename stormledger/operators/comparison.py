"""Comparison of two DataFrames by schema, by unordered rows, by key or by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from stormledger.functions.amounts import total
from stormledger.functions.casts import cast_or_null, get_type_kind
from stormledger.functions.literals import create_literal_df
from stormledger.layouts import Layout, quoted
from stormledger.operators.joins import join_on_keys, sum_losses_by_side
from stormledger.operators.losses import OCCURRENCE, fill_null_losses
from stormledger.operators.tables import require_columns, union_tagged
from stormledger.settings import STANDARD_RUN, Simulation

# Absolute tolerance for comparing amounts, in currency units.
TOLERANCE = 1.0

SCHEMA_COMPARISON: Layout = {
    "column_name": "string",
    "left_position": "int",
    "right_position": "int",
    "left_type": "string",
    "right_type": "string",
    "verdict": "string",
}


def compare_schemas(
    spark: SparkSession, left: StructType, right: StructType
) -> DataFrame:
    """Return one row per column in either schema, with its position and type category on each side and a `verdict`."""
    positions = [
        {name: index for index, name in enumerate(schema.names, 1)}
        for schema in (left, right)
    ]
    type_kinds = [
        {field.name: get_type_kind(field.dataType) for field in schema}
        for schema in (left, right)
    ]

    def compare_column(name: str) -> str:
        if name not in right.names:
            return "left_only"
        if name not in left.names:
            return "right_only"
        if (left[name].dataType, left[name].metadata) != (
            right[name].dataType,
            right[name].metadata,
        ):
            return "type_differs"
        return (
            "same" if positions[0][name] == positions[1][name] else "position_differs"
        )

    verdicts = {name: compare_column(name) for name in left.names + right.names}
    rows = [
        (name, *(mapping.get(name) for mapping in positions + type_kinds), verdict)
        for name, verdict in verdicts.items()
    ]
    identical = all(verdict == "same" for verdict in verdicts.values())
    return create_literal_df(spark, rows, SCHEMA_COMPARISON).withColumn(
        "schemas_identical", F.lit(identical)
    )


def compare_rows(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Check whether each group has the same rows on both sides, ignoring order but counting duplicates.

    The comparison is null-safe, and decimals are compared as doubles. `group_cols` must be a subset of `columns`.
    """
    sides = {"left": left, "right": right}
    for side, df in sides.items():
        require_columns(df.columns, columns, f"the {side} table")
    unioned = union_tagged(
        {
            side: cast_decimals_to_double(df.select(*columns))
            for side, df in sides.items()
        },
        "_side",
    )
    row_counts = unioned.groupBy(*columns).agg(
        *(F.count_if(F.col("_side") == side).alias(f"_{side}") for side in sides)
    )
    matched_count = F.least("_left", "_right")
    group_counts = row_counts.groupBy(*group_cols).agg(
        total("_left").alias("left_rows"),
        total("_right").alias("right_rows"),
        total(F.col("_left") - matched_count).alias("only_left"),
        total(F.col("_right") - matched_count).alias("only_right"),
    )
    return group_counts.withColumns(
        {
            "same_count": F.col("left_rows") == F.col("right_rows"),
            "identical": F.col("only_left") + F.col("only_right") == 0,
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal amount columns to double. Decimals with scale 0 are treated as IDs and stay exact."""
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast("double")
            for name in _get_decimal_amount_columns(df)
        }
    )


def _get_decimal_amount_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if get_type_kind(field.dataType) == "decimal" and field.dataType.scale
    ]


def _classify_difference(difference: Column, tolerance: float) -> Column:
    return F.when(difference > tolerance, "over").when(difference < -tolerance, "under")


def compare_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return both `loss` totals and their difference for each key on either side, with a `verdict` for mismatches.

    The verdicts are left_only, right_only, null_mismatch, over and under.
    """
    difference = F.col("left_loss") - F.col("right_loss")
    verdict = (
        F.when(~F.col("in_right"), "left_only")
        .when(~F.col("in_left"), "right_only")
        .when(F.isnull("left_loss") != F.isnull("right_loss"), "null_mismatch")
        .otherwise(_classify_difference(difference, tolerance))
    )
    totals = sum_losses_by_side(
        cast_decimals_to_double(left), cast_decimals_to_double(right), keys
    )
    return totals.select(
        *keys,
        "left_loss",
        "right_loss",
        difference.alias("loss_difference"),
        verdict.alias("verdict"),
    )


def find_differences_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return only the mismatched rows from `compare_by_key`."""
    return compare_by_key(left, right, keys, tolerance).filter(
        F.col("verdict").isNotNull()
    )


def explain_aal_change(
    current: DataFrame,
    prior: DataFrame,
    group_cols: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
) -> DataFrame:
    """Split the change in average annual loss into added, dropped and revalued occurrences."""
    totals = sum_losses_by_side(
        fill_null_losses(current),
        fill_null_losses(prior),
        [*group_cols, *OCCURRENCE],
        ("current", "prior"),
    )
    current_loss = F.col("current_loss")
    prior_loss = F.col("prior_loss")
    metrics = {
        "prior_aal": prior_loss,
        "current_aal": current_loss,
        "added_aal": F.when(~F.col("in_prior"), current_loss),
        "dropped_aal": F.when(~F.col("in_current"), prior_loss),
        "revalued_aal": current_loss - prior_loss,
    }
    return totals.groupBy(*group_cols).agg(
        *(
            (total(expr) / simulation.periods).alias(name)
            for name, expr in metrics.items()
        )
    )


def join_side_by_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Full outer join two DataFrames on `keys`, suffixing the non-key columns with _file1 and _file2.

    The default join key is the row number from `number_rows`. Columns from an unmatched side are null.
    """

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        non_key_cols = [name for name in df.columns if name not in keys]
        return df.selectExpr(
            *map(quoted, keys),
            *(f"{quoted(name)} AS {quoted(name + suffix)}" for name in non_key_cols),
        )

    return join_on_keys(
        add_suffix(left, "_file1"), add_suffix(right, "_file2"), keys, "full"
    )


def with_loss_difference(joined: DataFrame) -> DataFrame:
    """Add `loss_difference` (`loss_file1` - `loss_file2`, as doubles) to the output of `join_side_by_side`.

    Non-numeric loss columns are left unchanged, and the difference is null unless their values parse as numbers.
    """
    loss_cols = ("loss_file1", "loss_file2")
    types = {
        name: field.dataType
        for name, field in zip(loss_cols, joined.select(*loss_cols).schema)
    }
    numeric_losses = {
        name: F.col(name).cast("double")
        for name in loss_cols
        if isinstance(types[name], NumericType)
    }
    parsed_losses = {
        name: F.expr(cast_or_null(f"string({name})", StringType(), "double"))
        for name in loss_cols
    }
    left_loss, right_loss = (parsed_losses | numeric_losses).values()
    return joined.withColumns(
        {**numeric_losses, "loss_difference": left_loss - right_loss}
    )


def sides_differ(columns: Sequence[str], double_cols: Sequence[str] = ()) -> Column:
    """Return a null-safe predicate that is true where a `join_side_by_side` row differs in any of `columns`."""
    differs = F.lit(False)
    for name in columns:
        left_col = F.col(quoted(f"{name}_file1"))
        right_col = F.col(quoted(f"{name}_file2"))
        differs |= ~(
            left_col.cast("double") if name in double_cols else left_col
        ).eqNullSafe(right_col)
    return differs


def find_differences_by_position(
    left: DataFrame, right: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the positions where `loss` differs between two row-numbered DataFrames: unpaired, over or under.

    The output includes the columns of both sides, prefixed with left_ and right_.
    """
    is_unpaired = F.isnull("row_total_file1") | F.isnull("row_total_file2")
    verdict = F.when(is_unpaired, "unpaired").otherwise(
        _classify_difference(F.col("loss_difference"), tolerance)
    )
    output_cols = [
        F.col(quoted(name + suffix)).alias(f"{side}_{name}")
        for side, suffix, df in (("left", "_file1", left), ("right", "_file2", right))
        for name in df.drop("row_no", "row_total").columns
    ]
    return (
        with_loss_difference(join_side_by_side(left, right))
        .select("row_no", *output_cols, "loss_difference", verdict.alias("verdict"))
        .filter(F.col("verdict").isNotNull())
    )


def first_failed_check(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ("row_no",),
    has_gaps: bool = False,
) -> Column:
    """Build an aggregate expression that names the first failed check: shape, columns or values.

    Apply it to the `join_side_by_side` output of two row-numbered DataFrames. It is null if they are identical.
    Decimal amounts are compared as doubles. Strings never equal non-strings, and timestamps never equal
    non-timestamps. `has_gaps` means some of a table's files are missing columns, which fails the columns check.
    """
    same_columns = left.columns == right.columns and not has_gaps
    differs = F.lit(False)
    for left_field, right_field in (
        zip(left.drop(*keys).schema, right.drop(*keys).schema) if same_columns else ()
    ):
        left_col, right_col = (
            F.col(quoted(left_field.name + suffix)) for suffix in ("_file1", "_file2")
        )
        differs |= values_differ(
            left_col, left_field.dataType, right_col, right_field.dataType
        )
    row_counts_differ = F.count("row_total_file1") != F.count("row_total_file2")
    return (
        F.when(row_counts_differ | (len(left.columns) != len(right.columns)), "shape")
        .when(F.lit(not same_columns), "columns")
        .when(F.bool_or(differs), "values")
    )


def values_differ(
    left: Column, left_type: DataType, right: Column, right_type: DataType
) -> Column:
    """Return a null-safe inequality predicate for columns of any type, using the rules of `first_failed_check`."""
    if _value_kind(left_type) != _value_kind(right_type):
        return left.isNotNull() | right.isNotNull()
    is_decimal_amount = any(
        get_type_kind(data_type) == "decimal" and data_type.scale
        for data_type in (left_type, right_type)
    )
    left = _maps_to_sorted_entries(left, left_type)
    right = _maps_to_sorted_entries(right, right_type)
    return ~(left.cast("double") if is_decimal_amount else left).eqNullSafe(right)


def _maps_to_sorted_entries(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to arrays of entries sorted by key, because Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(
            _maps_to_sorted_entries(F.map_entries(value), ArrayType(entry_type))
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _maps_to_sorted_entries(element, data_type.elementType),
        )
    fields = (
        _maps_to_sorted_entries(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _value_kind(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.typeName()


def stack_pairs(
    joined: DataFrame, columns: Sequence[str], shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the `join_side_by_side` output of two equal-length DataFrames into one row per side.

    Each row has its side's `columns`, the pair's `shared_cols` and a `source_tag`. Row numbers for the
    second side continue from the first.
    """

    def build_side_struct(tag: str, row_offset: Column) -> Column:
        side_cols = (
            F.col(quoted(f"{name}_{tag.lower()}")).alias(name) for name in columns
        )
        return F.struct(
            (F.col("row_no") + row_offset).alias("row_no"),
            F.lit(tag).alias("source_tag"),
            *side_cols,
        )

    row_count = F.col("row_total_file1")
    sides = F.inline(
        F.array(
            build_side_struct("File1", F.lit(0)), build_side_struct("File2", row_count)
        )
    )
    return joined.select(sides, *shared_cols, (2 * row_count).alias("row_total"))
