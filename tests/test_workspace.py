"""Tests for work directories, materialization of intermediate results and temporary session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormledger.session import session_settings
from stormledger.workspace import (
    CHECKPOINT_SETTING,
    create_local_folder,
    materialize_with_metric,
    new_work_path,
)
from tests.support import make_loss_row, collect_tuples, write_parquet_file


def test_work_paths_are_unique_and_under_checkpoint_directory(spark):
    first_path = new_work_path(spark, "a")
    second_path = new_work_path(spark, "a")
    assert first_path != second_path
    assert first_path.removeprefix("file:").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_cluster_requires_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_local_folder(master)


def test_materialized_dataframe_is_independent_of_source(spark, tmp_path):
    source_df = spark.read.parquet(
        write_parquet_file(
            tmp_path / "a.parquet", [make_loss_row(loss=2.0), make_loss_row(loss=3.0)]
        )
    )
    materialized_df, total_loss = materialize_with_metric(source_df, F.sum("loss"))
    write_parquet_file(tmp_path / "a.parquet", [])
    assert (collect_tuples(materialized_df, "loss"), total_loss) == (
        [(2.0,), (3.0,)],
        5.0,
    )


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
