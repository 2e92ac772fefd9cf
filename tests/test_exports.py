"""Tests for the files written by the standalone export and ingestion jobs."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.plans import exports, intake
from stormledger.settings import Simulation
from tests.support import (
    assert_same_rows,
    make_loss_row,
    collect_tuples,
    write_parquet_file,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

SIMULATION = Simulation(years=100, samples=2)
DESCENDING_VALUES = [n / 10 for n in range(99, -1, -1)]


@pytest.fixture
def source(tmp_path) -> str:
    rows = [make_loss_row(periodid=n, loss=n * 37 % 100 / 10) for n in range(100)]
    return write_parquet_file(tmp_path / "in/losses.parquet", rows)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_aal_export_sorts_by_lob_name_and_overwrites_existing_output(
    spark, source, tmp_path
):
    exports.export_aal_by_lob(spark, source, f"{tmp_path}/out", SIMULATION)
    rows = [
        make_loss_row(lobname=name, loss=loss)
        for name, loss in [("b", 400), ("Z", None), (None, 1), ("", 200)]
    ]
    result_df = exports.export_aal_by_lob(
        spark, write_parquet_file(Path(source), rows), f"{tmp_path}/out", SIMULATION
    )
    assert collect_tuples(pq.read_table(tmp_path / "out"), "LobName", "AAL") == [
        ("", 1.0),
        ("Z", 0.0),
        ("b", 2.0),
    ]
    assert collect_tuples(result_df) == [(1, "", 1.0), (2, "Z", 0.0), (3, "b", 2.0)]


def test_event_loss_export_preserves_row_order_across_files(spark, source, tmp_path):
    exports.export_event_losses(spark, source, f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.parquet"))) > 1
    assert collect_tuples(
        pq.read_table(tmp_path / "out"), "row_no", "sum_loss"
    ) == list(enumerate(DESCENDING_VALUES, 1))


def test_lob_curve_export_writes_csv_in_rank_order(spark, source, tmp_path):
    exports.export_lob_curves(spark, source, f"{tmp_path}/out", "AUTO", SIMULATION)
    actual = [
        (int(row["rank_no"]), float(row["loss"]))
        for row in read_csv_rows(tmp_path / "out")
    ]
    assert actual == list(enumerate(DESCENDING_VALUES, 1))


def test_lob_ep_export_writes_all_stages_and_round_trips_through_csv(
    spark, source, tmp_path
):
    result_df = exports.export_lob_ep(spark, source, str(tmp_path), "AUTO", SIMULATION)
    assert [
        float(row["sum_loss"]) for row in read_csv_rows(tmp_path / "event_losses.csv")
    ] == DESCENDING_VALUES
    curve = [
        (int(row["index"]), float(row["loss"]))
        for row in read_csv_rows(tmp_path / "oep_curve.csv")
    ]
    assert curve == list(enumerate(DESCENDING_VALUES))
    csv_rows = collect_tuples(result_df, "eptype", "loss", "returnperiod")
    assert csv_rows == collect_tuples(pq.read_table(tmp_path / "ep_table.parquet"))
    assert ("TCE-OEP", None, 200.0) in csv_rows


def test_invalid_row_is_quarantined_once_with_all_validation_errors(spark, tmp_path):
    sub_millisecond_ts = datetime(2026, 1, 1, microsecond=5)
    rows = [
        make_loss_row(),
        make_loss_row(lossdate=None),
        make_loss_row(periodid=0, loss=-2.0, lobid=None, lossdate=sub_millisecond_ts),
    ]
    counts_df = intake.validate_losses(
        spark, {"GU": write_parquet_file(tmp_path / "in.parquet", rows)}, str(tmp_path)
    )

    problems = [
        "period_out_of_range",
        "negative_loss",
        "wrong_lobid",
        "loss_before_event",
        "sub_millisecond",
    ]
    assert collect_tuples(
        pq.read_table(tmp_path / "quarantine/GU"), "lossdate", "problems"
    ) == [(sub_millisecond_ts, problems)]
    assert_same_rows(
        counts_df.filter("row_count > 0"),
        [("GU", name, 1, -2.0) for name in [*problems, "any_problem"]],
    )
    valid_table = pq.read_table(tmp_path / "sound/GU")
    assert valid_table.num_rows == 2
    assert (valid_table["PeriodId"].type, valid_table["LossDate"].type) == (
        pa.decimal128(38, 0),
        pa.timestamp("ms", tz="UTC"),
    )


def test_split_by_lob_preserves_rows_and_drops_stale_partitions_on_rerun(
    spark, source, tmp_path
):
    intake.split_by_lob(spark, source, f"{tmp_path}/out")
    rows = [
        make_loss_row(lobname="COM", lossdate=datetime(2026, 1, 1, microsecond=5))
    ] * 2 + [make_loss_row(lobname="com")]
    intake.split_by_lob(
        spark, write_parquet_file(Path(source), rows), f"{tmp_path}/out"
    )
    assert [path.name for path in (tmp_path / "out").glob("lob=*")] == ["lob=COM"]
    assert pq.read_table(tmp_path / "out/lob=COM").equals(
        pq.read_table(source).slice(0, 2)
    )
