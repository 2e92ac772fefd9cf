"""Helpers for building test tables and asserting on results and query plans."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stormledger.layouts import INSURED_VALUES, LOSS_ROW, Layout
from stormledger.session import map_concurrently
from stormledger.sources.files import FileSystemClient

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

LOCATION_SCHEMA: Layout = {
    "line_no": "bigint",
    "locnum": "bigint",
    "accntnum": "bigint",
    "locname": "string",
    "cntrycode": "string",
    "zonecode": "string",
    "latitude": "double",
    "longitude": "double",
    "occtype": "string",
    "bldgclass": "string",
    "yearbuilt": "int",
    "numstories": "int",
    "floorarea": "double",
    **INSURED_VALUES,
}

LINE_SCHEMA: Layout = {"line_no": "bigint", "line_text": "string"}

DEFAULT_LOSS_VALUES = {
    "periodid": 1,
    "eventid": 1,
    "eventdate": datetime(2026, 1, 10),
    "lossdate": datetime(2026, 12, 31),
    "loss": 1.0,
    "region": "NORTH",
    "peril": "WS",
    "weight": 0.000004,
    "lobid": 2,
    "lobname": "AUTO",
    "locationname": "XA_Town_1",
    "locationid": 1,
    "file_id": 1,
}


def data_dir(name: str) -> str:
    """Return the path of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(records: Iterable[dict | Sequence], schema: Layout) -> pa.Table:
    """Build an Arrow table from dicts or positional records. Missing fields are null."""
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def table(
    spark: SparkSession, records: Iterable[dict | Sequence], schema: Layout
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_loss_row(**differences) -> dict:
    """Return a default loss row with the given fields overridden."""
    return {**DEFAULT_LOSS_VALUES, **differences}


def make_loss_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return table(spark, records, LOSS_ROW)


def make_location_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a locations DataFrame. `line_no` defaults to the record's 1-based position."""
    return table(
        spark,
        [{"line_no": line_no, **record} for line_no, record in enumerate(records, 1)],
        LOCATION_SCHEMA,
    )


def write_parquet_file(
    path: Path, records: Iterable[dict | Sequence], schema: Layout = LOSS_ROW
) -> str:
    """Write a single Parquet file with timezone-naive timestamps."""
    arrow_table = make_arrow_table(records, schema)
    naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in arrow_table.schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table.cast(pa.schema(naive_fields)), path)
    return str(path)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Recursively read all files in a folder, including hidden ones, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    data = data.select(list(columns)) if columns else data
    arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        tuple(map(_normalize_timestamp, row))
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def _normalize_timestamp(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], margin: float = 1e-9
) -> None:
    """Assert that rows match in any order, using `margin` as the absolute tolerance for floats."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, margin) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a, b, margin: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=margin)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot change the row order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    result: pa.Table, statement: str, folder: str, margin: float = 1e-9
) -> None:
    expected = run_sql(statement, folder)
    assert result.column_names == expected.column_names
    assert_same_rows(collect_tuples(result), collect_tuples(expected), margin)


def run_query_on_folders(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    folders: Sequence[str],
) -> list[tuple[str, pa.Table]]:
    """Run the query on all folders concurrently, assert its plans are scalable and return (folder, result) pairs."""
    with scalable_plans(spark):
        return list(
            zip(
                folders,
                map_concurrently(
                    spark, lambda folder: query(spark, folder).toArrow(), folders
                ),
            )
        )


def records(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the folder as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        collect_tuples(df.selectExpr("spark_partition_id()", "*").toArrow().select([0]))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_scalable_plan(plan: str) -> None:
    """Assert the plan has no Cartesian or nested loop joins, Python UDFs, or single-partition sorts or windows."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    ), plan
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan), plan


@contextmanager
def scalable_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Assert that every plan executed in the block is scalable. The plans are added to the yielded list on exit."""
    (event_log,) = Path(
        spark.sparkContext._jsc.sc().getConf().get("spark.eventLog.dir")
    ).glob("[!.]*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    plans = []
    listener_bus.waitUntilEmpty(60_000)
    with event_log.open("rb") as events:
        events.seek(0, os.SEEK_END)
        yield plans
        listener_bus.waitUntilEmpty(60_000)
        start_events = [
            line for line in events if b"SparkListenerSQLExecutionStart" in line[:100]
        ]
    plans += [json.loads(line)["physicalPlanDescription"] for line in start_events]
    assert plans, "nothing was executed"
    for plan in plans:
        assert_scalable_plan(plan)


@contextmanager
def _fail_at_commit(committed: bool) -> Iterator[None]:
    original_touch = FileSystemClient.touch

    def failing_touch(fs: FileSystemClient, path: str) -> None:
        if committed:
            original_touch(fs, path)
        raise OSError("stopped by the test")

    with mock.patch.object(FileSystemClient, "touch", failing_touch), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def stop_before_commit() -> AbstractContextManager[None]:
    """Inject and expect a job failure after a store step is written but before its commit marker is created."""
    return _fail_at_commit(committed=False)


def stop_after_commit() -> AbstractContextManager[None]:
    """Inject and expect a job failure immediately after a store step is committed."""
    return _fail_at_commit(committed=True)
