"""Tests for Parquet column types that Spark does not support natively or cannot compare."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.operators.tables import SchemaError
from stormledger.plans.cell_differences import find_cell_differences
from stormledger.plans.reconciliation import compare_files
from stormledger.sources.loss_files import read_losses
from stormledger.sources.parquet import read_parquet, read_merged_schema
from tests.support import assert_same_rows, collect_tuples


def stored(folder, name: str = "a", **columns) -> str:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return f"{folder}/{name}.parquet"


def make_decimal_array(
    values: list[str | None], precision: int, scale: int
) -> pa.Array:
    return pa.array(
        [value and Decimal(value) for value in values], pa.decimal256(precision, scale)
    )


def test_reads_all_float16_values_exactly(spark, tmp_path):
    float16_values = np.arange(2**16, dtype=np.uint16).view(np.float16)
    column = pa.concat_arrays([pa.array(float16_values), pa.nulls(1, pa.float16())])
    actual = read_parquet(spark, stored(tmp_path, loss=column)).toArrow()["loss"]
    assert actual.null_count == 1 and np.array_equal(
        actual[:-1], float16_values.tolist(), equal_nan=True
    )


def test_reads_time_columns_consistently_across_units(spark, tmp_path):
    for dtype, ticks_per_ms in (
        (pa.time32("ms"), 1),
        (pa.time64("us"), 10**3),
        (pa.time64("ns"), 10**6),
    ):
        stored(
            tmp_path,
            dtype.unit,
            at=pa.array([0, 86_399_007 * ticks_per_ms, None], dtype),
        )
    assert_same_rows(
        read_parquet(spark, str(tmp_path)),
        [("00:00:00.000000000",), ("23:59:59.007000000",), (None,)] * 3,
    )
    assert len(read_merged_schema(spark, str(tmp_path))["at"].metadata["stored"]) == 3


def test_reads_decimal256_ids_and_amounts(spark, tmp_path):
    amounts = ["-1234567.891", "1E-30", "0", None]
    ids = make_decimal_array([str(2**63 - 1), "-129", None, "0"], 39, 0)
    df = read_losses(
        spark, stored(tmp_path, eventid=ids, loss=make_decimal_array(amounts, 76, 36))
    )
    assert collect_tuples(df) == [
        (2**63 - 1, -1234567.891),
        (-129, 1e-30),
        (None, 0.0),
        (0, None),
    ]


@pytest.mark.parametrize("digits", [39, 56, 76])
def test_decimal256_converts_to_nearest_double(spark, tmp_path, digits):
    rng, scale = Random(digits), digits - 15
    magnitudes = [rng.randrange(10**length) for length in range(digits + 1)] + [
        10**digits - 1,
        2**32,
        2**64,
        2**128,
    ]
    values = [
        f"{sign * magnitude}E-{scale}" for magnitude in magnitudes for sign in (1, -1)
    ]
    df = read_parquet(
        spark, stored(tmp_path, loss=make_decimal_array(values, digits, scale))
    )
    assert collect_tuples(df) == [(float(value),) for value in values]


@pytest.mark.parametrize(("text", "scale"), [("1E38", 0), (str(2**53 + 1), 2)])
def test_decimal256_read_fails_on_integer_precision_loss(spark, tmp_path, text, scale):
    with pytest.raises(Exception, match="too large to be read"):
        read_parquet(
            spark, stored(tmp_path, eventid=make_decimal_array([text], 50, scale))
        ).collect()


def test_unreadable_columns_fail_only_when_used(spark, tmp_path):
    unused_columns = {
        "at": pa.array([1], pa.time32("ms")),
        "exact": make_decimal_array(["1E40"], 50, 0),
        "eventdate": [20260131],
    }
    path = stored(
        tmp_path, lobid=pa.array([200], pa.uint8()), loss=[1.5], **unused_columns
    )
    df = read_losses(spark, path, ["lobid", "loss"])
    assert collect_tuples(df.select("lobid", "loss")) == [(200, 1.5)]
    with pytest.raises(Exception, match="eventdate is stored as bigint"):
        df.collect()
    with pytest.raises(SchemaError, match="eventdate is stored as bigint"):
        read_losses(spark, path, ["EventDate"])


def test_integer_types_match_native_spark_reader(spark, tmp_path):
    dtypes = [f"{sign}int{bits}" for sign in ("", "u") for bits in (8, 16, 32, 64)]
    path = stored(
        tmp_path,
        **{
            dtype: np.array([np.iinfo(dtype).min, np.iinfo(dtype).max], dtype)
            for dtype in dtypes
        },
    )
    actual_df = read_parquet(spark, path)
    expected_df = spark.read.parquet(path)
    assert (actual_df.dtypes, collect_tuples(actual_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )


def test_map_comparison_ignores_entry_order(spark, tmp_path):
    dtype = pa.list_(pa.struct({"terms": pa.map_(pa.string(), pa.int64())}))

    def write_layers(name: str, *values) -> str:
        return stored(
            tmp_path, name, layers=pa.array([[value] for value in values], dtype)
        )

    left = write_layers(
        "left", {"terms": [("a", 1), ("b", None)]}, {"terms": [("a", 1)]}, None, None
    )
    right = write_layers(
        "right",
        {"terms": [("b", None), ("a", 1)]},
        {"terms": [("a", 2)]},
        {"terms": None},
        None,
    )
    assert compare_files(spark, left, left).identical
    assert_same_rows(
        find_cell_differences(spark, left, right).select("row_no"), [(2,), (3,)]
    )


def test_loss_difference_is_null_for_non_numeric_values(spark, tmp_path):
    left = stored(tmp_path, "a", Loss=["3", "12d", "n/a"])
    right = stored(tmp_path, "b", Loss=["1", "12", "n/a"])
    comparison_df, failed_check = compare_files(spark, left, right)
    assert failed_check == "values"
    assert_same_rows(
        comparison_df.select("row_no", "loss_difference"),
        [(1, 2.0), (2, None), (3, None)],
    )
