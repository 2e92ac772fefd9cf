"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or create_local_folder(sc.master)
            )
        return sc.getCheckpointDir()


def create_local_folder(master: str) -> str:
    """Create a temporary fallback for the shared folder. Only supported in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="stormledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a `new_work_path` for temporary tables and delete it on exit."""
    folder = new_work_path(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that all downstream uses see the same values."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame, metric: Column, without: Sequence[str] = ()
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric over all rows in the same pass.

    Columns in `without` are available to the metric but dropped before checkpointing.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("figure")).drop(*without)
    )
    return materialized_df, observation.get["figure"]
