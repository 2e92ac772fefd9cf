"""Streaming results match batch results over the full input, regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.layouts import get_loss_layout
from stormledger.operators.exceedance import ep_table
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.operators.period_leaders import TOP_OCCURRENCE_COUNT
from stormledger.plans.report_tables import LOB_PLT_COLUMNS
from stormledger.settings import Simulation
from stormledger.streaming import losses as streams
from stormledger.streaming.alerts import raise_large_loss_alerts
from stormledger.streaming.feeds import arriving_changes, arriving_losses
from stormledger.streaming.locations import stream_location_changes
from stormledger.streaming.runner import open_store
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_loss_row,
    make_loss_df,
    scalable_plans,
    stop_after_commit,
    stop_before_commit,
    collect_tuples,
    write_parquet_file,
)

SIMULATION = Simulation(years=5, samples=2)


class LandingDirectory:
    """A streaming source directory of numbered Parquet files with modification times a month apart."""

    def __init__(
        self,
        spark,
        folder: Path,
        changes: bool = False,
        files_per_batch: int | None = None,
    ) -> None:
        folder.mkdir()
        self._folder = folder
        self._layout = CHANGE_SCHEMA if changes else get_loss_layout(*LOB_PLT_COLUMNS)
        self._count = 0
        if changes:
            self.stream = arriving_changes(spark, str(folder))
        else:
            self.stream = arriving_losses(
                spark, str(folder), LOB_PLT_COLUMNS, files_per_batch
            )

    def deliver(self, *rows: dict) -> None:
        self._count += 1
        path = write_parquet_file(
            self._folder / f"{self._count}.partial", rows, self._layout
        )
        os.utime(path, (self._count * 2_600_000,) * 2)
        os.rename(path, self._folder / f"{self._count}.parquet")


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_period_loss_table_recovers_after_restart(spark, tmp_path, stop):
    source = LandingDirectory(spark, tmp_path / "in")

    def run_stream() -> list[tuple]:
        return collect_tuples(
            streams.maintain_plt(source.stream, f"{tmp_path}/out").finish(),
            "periodid",
            "loss",
        )

    source.deliver(make_loss_row(loss=1.0), make_loss_row(periodid=None, loss=None))
    assert_same_rows(run_stream(), [(1, 1.0), (None, None)])
    source.deliver(
        make_loss_row(loss=2.0),
        make_loss_row(loss=2.0),
        make_loss_row(periodid=2, loss=8.0),
    )
    with stop():
        run_stream()
    source.deliver(
        make_loss_row(loss=16.0, lossdate=datetime(2026, 12, 31, microsecond=9))
    )
    assert_same_rows(run_stream(), [(1, 21.0), (2, 8.0), (None, None)])


def test_running_stream_publishes_after_each_batch(spark, tmp_path):
    ground_up = LandingDirectory(spark, tmp_path / "gu")
    gross = LandingDirectory(spark, tmp_path / "gr")
    input_streams = {"GU": ground_up.stream, "GR": gross.stream}
    job = streams.publish_aal(
        input_streams, f"{tmp_path}/out", SIMULATION, interval="100 milliseconds"
    )
    try:
        ground_up.deliver(make_loss_row(loss=50.0))
        job.query.processAllAvailable()
        assert collect_tuples(job.read()) == [("GU", "AUTO", 2, 1, 5.0, 1)]

        ground_up.deliver(make_loss_row(loss=20.0))
        gross.deliver(make_loss_row(loss=None, lobname="MARINE"))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    published_df = open_store(spark, f"{tmp_path}/out").read(streams.AAL)
    assert_same_rows(
        published_df, [("GU", "AUTO", 2, 2, 7.0, 2), ("GR", "MARINE", None, 1, None, 1)]
    )


def test_late_negative_loss_lowers_published_oep_curve(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in")
    delivered_rows = []
    first_batch = [
        make_loss_row(loss=90.0),
        make_loss_row(eventid=2, loss=60.0),
        make_loss_row(periodid=2, loss=70.0),
    ]
    for rows in (first_batch, [make_loss_row(loss=-50.0)]):
        source.deliver(*rows)
        delivered_rows += rows
        published_df = streams.publish_portfolio_ep(
            source.stream, f"{tmp_path}/out", SIMULATION
        ).finish()
        assert_same_rows(
            published_df,
            collect_tuples(
                ep_table(make_loss_df(spark, delivered_rows), simulation=SIMULATION)
            ),
        )


def test_scans_occurrences_only_when_all_top_occurrences_in_period_drop_below_cutoff(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path / "in")
    event_ids = range(TOP_OCCURRENCE_COUNT + 2)

    def process_losses(*losses: tuple[int | None, float]) -> tuple[float, bool]:
        source.deliver(
            *(
                make_loss_row(eventid=event_id or None, loss=loss)
                for event_id, loss in losses
            )
        )
        with scalable_plans(spark) as plans:
            published_df = streams.publish_portfolio_ep(
                source.stream, f"{tmp_path}/out", SIMULATION
            ).finish()
        scans = [
            line for plan in plans for line in plan.splitlines() if "FileScan" in line
        ]
        return dict(collect_tuples(published_df, "eptype", "loss"))["OEP"], any(
            "/occurrences" in scan for scan in scans
        )

    assert process_losses(
        *((event_id, 100.0 - event_id) for event_id in event_ids)
    ) == (100, False)
    with stop_before_commit():
        process_losses(
            *((event_id, -50.0) for event_id in event_ids[: TOP_OCCURRENCE_COUNT - 1])
        )
    assert process_losses((event_ids[-1], -1.0)) == (101 - TOP_OCCURRENCE_COUNT, False)
    assert process_losses((TOP_OCCURRENCE_COUNT - 1, -50.0)) == (
        100 - TOP_OCCURRENCE_COUNT,
        True,
    )


def test_stream_infers_physical_types_from_sample_file(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def write_loss_file(file_id: int, time_unit: str) -> str:
        physical_types = {
            "eventdate": pa.timestamp(time_unit),
            "lossdate": pa.date32(),
            "eventid": pa.string(),
        }
        table = make_arrow_table([make_loss_row()], get_loss_layout(*LOB_PLT_COLUMNS))
        file_schema = pa.schema(
            [
                field.with_type(physical_types.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(table.cast(file_schema), tmp_path / f"in/{file_id}.parquet")
        return f"{tmp_path}/in/{file_id}.parquet"

    stream_df = arriving_losses(
        spark, f"{tmp_path}/in", LOB_PLT_COLUMNS, stored_like=write_loss_file(1, "ns")
    )
    plt_df = streams.maintain_plt(stream_df, f"{tmp_path}/out").finish()
    assert collect_tuples(plt_df, *LOB_PLT_COLUMNS) == [
        tuple(map(make_loss_row().get, LOB_PLT_COLUMNS))
    ]
    write_loss_file(2, "us")
    with pytest.raises(
        Exception, match="2.parquet does not store eventdate in nanoseconds"
    ):
        streams.maintain_plt(stream_df, f"{tmp_path}/out").finish()


@pytest.mark.parametrize(
    ("files_per_batch", "stop"), [(1, stop_after_commit), (None, stop_before_commit)]
)
def test_each_large_occurrence_raises_one_alert(spark, tmp_path, files_per_batch, stop):
    source = LandingDirectory(spark, tmp_path / "in", files_per_batch=files_per_batch)

    def deliver_losses(*losses: tuple[int | None, float]) -> None:
        source.deliver(
            *(make_loss_row(eventid=event_id, loss=loss) for event_id, loss in losses)
        )

    def run_stream() -> list[tuple]:
        alerts_df = raise_large_loss_alerts(
            source.stream, f"{tmp_path}/out", threshold=100
        ).finish()
        return collect_tuples(alerts_df, "eventid", "alert_file_id", "loss_at_alert")

    deliver_losses((1, 60), (2, 100), (3, 500), (3, -450), (None, 99))
    deliver_losses((1, 50), (2, -80))
    with stop():
        run_stream()
    deliver_losses((1, -30), (2, 300), (None, 1))
    assert_same_rows(run_stream(), [(1, 2, 110.0), (2, 1, 100.0), (None, 3, 100.0)])


def test_matches_perspectives_regardless_of_arrival_order(spark, tmp_path):
    ground_up = LandingDirectory(spark, tmp_path / "gu")
    gross = LandingDirectory(spark, tmp_path / "gr")

    def compute_match_states() -> dict:
        matches_df = streams.match_perspectives(
            ground_up.stream, gross.stream, f"{tmp_path}/out"
        ).finish()
        return dict(collect_tuples(matches_df, "eventid", "match_state"))

    ground_up.deliver(make_loss_row(eventid=1, loss=10.0))
    gross.deliver(make_loss_row(eventid=None, loss=1.25))
    assert compute_match_states() == {1: "gu_only", None: "gr_only"}
    ground_up.deliver(make_loss_row(eventid=None, loss=None))
    gross.deliver(make_loss_row(eventid=1, loss=11.0))
    assert compute_match_states() == {1: "matched", None: "gross_higher"}


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_keeps_latest_values_with_late_and_duplicate_changes(spark, tmp_path, stop):
    source = LandingDirectory(spark, tmp_path / "in", changes=True)

    def apply_changes(*changes: tuple[int, int, str, int, float]) -> list[tuple]:
        source.deliver(
            *(
                dict(zip(CHANGE_SCHEMA, (change_id, datetime(2026, 1, day), *rest)))
                for change_id, day, *rest in changes
            )
        )
        latest_df = stream_location_changes(source.stream, f"{tmp_path}/out").finish()
        return sorted(
            collect_tuples(
                latest_df,
                "locnum",
                "change_id",
                "is_deleted",
                "eqcv1val",
                "change_count",
            )
        )

    first_batch = [
        (1, 5, "delete", 1, 3.0),
        (2, 5, "upsert", 2, 4.0),
        (2, 5, "upsert", 2, 4.0),
    ]
    assert apply_changes(*first_batch) == [(1, 1, True, None, 1), (2, 2, False, 4.0, 1)]
    second_batch = [
        *first_batch,
        (3, 4, "upsert", 1, 5.0),
        (4, 5, "upsert", 2, 6.0),
        (5, 9, "purge", 2, 7.0),
    ]
    with stop():
        apply_changes(*second_batch)
    assert apply_changes(*second_batch) == [
        (1, 1, True, None, 2),
        (2, 4, False, 6.0, 2),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "message"),
    [
        ("1", LOB_PLT_COLUMNS[1:], "required column periodid"),
        ("latest", LOB_PLT_COLUMNS, "no file_id"),
    ],
)
def test_stream_fails_on_missing_required_column_or_file_id(
    spark, tmp_path, name, columns, message
):
    source = LandingDirectory(spark, tmp_path / "in")
    write_parquet_file(
        tmp_path / f"in/{name}.parquet", [make_loss_row()], get_loss_layout(*columns)
    )
    with pytest.raises(Exception, match=message):
        raise_large_loss_alerts(source.stream, f"{tmp_path}/out").finish()


def test_stream_rejects_tables_inconsistent_with_checkpoint(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in")
    store = open_store(spark, f"{tmp_path}/out")
    for _ in range(2):
        store.commit({streams.PLT: make_loss_df(spark, [make_loss_row()])})
    source.deliver(make_loss_row())
    with pytest.raises(Exception, match="checkpoint is at batch 0"):
        streams.maintain_plt(source.stream, f"{tmp_path}/out").finish()
