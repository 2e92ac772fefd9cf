"""Tests that compare built-in queries with their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from stormledger.cli import get_builtin_queries
from stormledger.layouts import LOSS_ROW
from stormledger.operators.tables import SchemaError
from stormledger.session import map_concurrently
from stormledger.workspace import materialize
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    make_loss_row,
    run_query_on_folders,
    write_parquet_file,
)

QUERIES = get_builtin_queries()

# Halfway values can round in either direction at six decimal places.
TOLERANCES = {"single_lob_curves": 1.1e-6}

# These queries are covered by dedicated brute-force comparisons or accuracy tests.
QUERIES_WITHOUT_SQL = {
    "approx_event_footprints",
    "approx_loss_quantiles",
    "compare_schemas",
    "ep_confidence_intervals",
    "event_scenario_groups",
    "exposure_clusters",
    "fit_tail_distribution",
    "flag_implausible_losses",
    "impute_building_values",
    "predict_gross_loss",
    "predict_location_aal",
    "prune_accounts",
}


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def test_every_query_has_reference_sql_unless_exempt():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, name, all_tables):
    for data_dir, result in run_query_on_folders(spark, QUERIES[name], all_tables):
        assert_matches_sql(
            result, get_reference_sql(name), data_dir, TOLERANCES.get(name, 1e-9)
        )


@pytest.mark.parametrize(
    "step",
    [
        "SELECT a.id FROM range(3) a, range(3) b",
        "SELECT rank() OVER (ORDER BY -id) FROM range(0, 9, 1, 3)",
    ],
)
def test_unscalable_plan_is_detected_before_checkpoint(spark, step):
    with pytest.raises(AssertionError, match="NestedLoopJoin|SinglePartition"):
        run_query_on_folders(
            spark, lambda session, _: materialize(session.sql(step)), ["unused"]
        )


def test_loss_queries_reject_later_file_missing_loss_column(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    schema_without_loss = {
        name: data_type for name, data_type in LOSS_ROW.items() if name != "loss"
    }
    for name in ("losses_gu", "losses_gr"):
        write_parquet_file(
            tmp_path / f"{name}.parquet/part-2.parquet",
            [make_loss_row()],
            schema_without_loss,
        )
    excluded_queries = {
        "compare_schemas",
        "impute_building_values",
        "read_loss_extract",
    }

    def assert_raises_schema_error(query_name: str) -> None:
        if query_name not in excluded_queries and not QUERIES[
            query_name
        ].__module__.endswith("exposure"):
            with pytest.raises(SchemaError, match="part-2.parquet: loss"):
                QUERIES[query_name](spark, data_dir)

    map_concurrently(spark, assert_raises_schema_error, QUERIES)


@pytest.mark.parametrize("name", ["ep_lob", "stats_lob"])
def test_supports_any_number_of_lines_of_business(spark, tmp_path, name):
    lob_rows = [(n, f"L{n}") for n in range(1, 202)]
    write_parquet_file(
        tmp_path / "lobs.parquet", lob_rows, {"lobid": "bigint", "lobname": "string"}
    )
    for table_name in ("losses_gu", "losses_gr"):
        write_parquet_file(
            tmp_path / f"{table_name}.parquet",
            [make_loss_row(lobname=f"L{n}", loss=n) for n in (1, 200, 201, 202)],
        )
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)).toArrow(),
        get_reference_sql(name),
        str(tmp_path),
    )
