"""Tests for incremental table updates, including recovery from interrupted commits."""

from __future__ import annotations

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stormledger.layouts import LOSS_ROW
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.plans import incremental
from stormledger.sources.store import (
    COMMIT_MARKER,
    TableStore,
    Table,
    define_upsert_table,
    define_additive_table,
)
from tests.support import (
    assert_same_rows,
    make_location_df,
    make_loss_row,
    make_loss_df,
    stop_before_commit,
    table,
    collect_tuples,
    write_parquet_file,
)

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


def test_store_compacts_commits_and_preserves_reader_snapshots(spark, tmp_path):
    upsert_table = define_upsert_table("latest", KEY_VALUE_SCHEMA, ["key"])
    append_table = Table("log", KEY_VALUE_SCHEMA)
    overwrite_table = Table("last", KEY_VALUE_SCHEMA, replaced=True)
    store = TableStore(spark, str(tmp_path), fan_in=2)
    assert store.read(upsert_table).isEmpty()

    batches = [
        [(1, "a"), (None, "b")],
        [(1, None)],
        [(2, "c")],
        [(None, "d")],
        [(3, "e")],
    ]
    snapshots = []
    for rows in batches:
        store.commit(
            dict.fromkeys(
                (upsert_table, append_table, overwrite_table),
                table(spark, rows, KEY_VALUE_SCHEMA),
            )
        )
        snapshots.append(store.read(upsert_table))

    assert_same_rows(snapshots[1], [(1, None), (None, "b")])
    assert_same_rows(snapshots[4], [(1, None), (None, "d"), (2, "c"), (3, "e")])
    assert_same_rows(
        store.read(upsert_table, keys=table(spark, [(None,), (3,)], {"key": "int"})),
        [(None, "d"), (3, "e")],
    )
    assert_same_rows(store.read(append_table), sum(batches, []))
    assert_same_rows(store.read(overwrite_table), batches[-1])
    assert {path.split("/")[-3][:8] for path in snapshots[4].inputFiles()} == {
        "00000003",
        "00000004",
    }


def test_compaction_is_size_tiered_and_superseded_folders_can_be_deleted(
    spark, tmp_path
):
    schema = {"periodid": "bigint", "loss": "double"}
    sums_table = define_additive_table("sums", schema, ["periodid"])
    store = TableStore(spark, str(tmp_path), fan_in=3)
    for step in range(13):
        store.commit({sums_table: table(spark, [(step, 1.0), (None, 1.0)], schema)})
    periods_written = [
        pq.read_table(folder / "sums").num_rows - 1
        for folder in sorted(tmp_path.iterdir())
    ]
    assert periods_written == [1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1, 3, 1]

    for folder in store.superseded():
        shutil.rmtree(folder.removeprefix("file:"))
    assert sorted(int(folder.name[:8]) for folder in tmp_path.iterdir()) == [8, 11, 12]
    store.commit({sums_table: table(spark, [(None, 2.0)], schema)})
    assert_same_rows(
        store.read(sums_table), [*((step, 1.0) for step in range(13)), (None, 15.0)]
    )


@pytest.mark.parametrize(
    ("steps", "message"),
    [
        (["0-whole-a", "0-whole-b"], "two jobs"),
        (["1-changes-a"], "removed"),
        (["0-whole-a", "2-changes-b"], "removed"),
    ],
)
def test_store_rejects_duplicate_or_missing_commits(spark, tmp_path, steps, message):
    for step in steps:
        (tmp_path / step).mkdir()
        (tmp_path / step / COMMIT_MARKER).touch()
    with pytest.raises(RuntimeError, match=message):
        TableStore(spark, str(tmp_path)).next_step()


def test_every_file_is_merged_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"

    def merge() -> list[tuple]:
        merged_df = incremental.merge_new_files(spark, str(input_dir), str(store_dir))
        return sorted(
            collect_tuples(
                merged_df, "eventid", "loss", "row_count", "file_count", "last_file_id"
            )
        )

    schema_without_file_id = {
        name: data_type for name, data_type in LOSS_ROW.items() if name != "file_id"
    }
    write_parquet_file(
        input_dir / "PLT_2.parquet",
        [make_loss_row(loss=4.0)] * 2,
        schema_without_file_id,
    )
    assert merge() == [(1, 8.0, 2, 1, 2)]

    write_parquet_file(
        input_dir / "late.parquet",
        [make_loss_row(file_id=1), make_loss_row(file_id=1, eventid=2, loss=None)],
    )
    with stop_before_commit():
        merge()
    assert merge() == [(1, 9.0, 3, 2, 2), (2, None, 1, 1, 1)]

    stored_files = set(store_dir.rglob("*"))
    assert merge() == [(1, 9.0, 3, 2, 2), (2, None, 1, 1, 1)]
    assert set(store_dir.rglob("*")) == stored_files


def test_rejects_distinct_files_with_the_same_name(spark, tmp_path):
    first_path, second_path = (
        write_parquet_file(tmp_path / f"day{n}/PLT.parquet", [make_loss_row(file_id=n)])
        for n in (1, 2)
    )
    with pytest.raises(ValueError, match="two files are named PLT.parquet"):
        incremental.merge_new_files(
            spark, [first_path, second_path], f"{tmp_path}/store"
        )
    assert collect_tuples(
        incremental.merge_new_files(
            spark, [first_path, first_path], f"{tmp_path}/store"
        ),
        "row_count",
    ) == [(1,)]
    with pytest.raises(ValueError, match="two files are named PLT.parquet"):
        incremental.merge_new_files(spark, f"{tmp_path}/day2", f"{tmp_path}/store")


def test_resends_replace_entire_files_regardless_of_arrival_order(spark, tmp_path):
    def resend(*rows: tuple[int, int, int, float]) -> None:
        records = [
            dict(zip(("file_id", "delivery", "periodid", "loss"), row), lobname="AUTO")
            for row in rows
        ]
        incremental.apply_resends(
            table(spark, records, {**LOSS_ROW, "delivery": "int"}), str(tmp_path)
        )

    def read_restated_losses() -> list[tuple]:
        return sorted(
            collect_tuples(
                incremental.read_restated_period_losses(spark, str(tmp_path)).drop(
                    "lobname"
                )
            )
        )

    original_rows = [
        make_loss_row(loss=10.0),
        make_loss_row(periodid=2, loss=20.0),
        make_loss_row(file_id=2, loss=1.0),
    ]
    incremental.store_original_files(make_loss_df(spark, original_rows), str(tmp_path))
    with stop_before_commit():
        resend((1, 2, 1, 4.0))
    assert read_restated_losses() == [(1, 2, 11.0, 0.0), (2, 1, 20.0, 0.0)]

    resend((1, 2, 1, 4.0), (1, 2, 1, 4.0))
    resend((1, 1, 2, 99.0), (1, 2, 1, 4.0), (1, 2, 1, 4.0), (3, 1, 3, None))
    incremental.store_original_files(make_loss_df(spark, original_rows), str(tmp_path))
    assert read_restated_losses() == [(1, 3, 9.0, -2.0), (3, 1, 0.0, 0.0)]


def test_change_log_merge_is_idempotent_and_stale_upserts_do_not_restore_deleted_rows(
    spark, tmp_path
):
    store_dir = f"{tmp_path}/store"

    def merge(*changes: tuple[int, int, str, int | None, float | None]) -> list[tuple]:
        rows = [
            (change_id, datetime(2026, 1, day), *rest)
            for change_id, day, *rest in changes
        ]
        merged_df = incremental.merge_location_changes(
            table(spark, rows, CHANGE_SCHEMA), store_dir, f"{tmp_path}/unusable"
        )
        return sorted(collect_tuples(merged_df, "locnum", "eqcv1val", "change_id"))

    incremental.store_insured_values(
        make_location_df(spark, [{"locnum": n, "eqcv1val": 1} for n in (1, 2, 3)]),
        store_dir,
    )
    change_log = [
        (1, 5, "delete", 1, None),
        (3, 5, "upsert", 2, None),
        (2, 5, "upsert", 2, 7.0),
        (4, 1, "upsert", 9, 8.0),
    ]
    with stop_before_commit():
        merge(*change_log)
    assert merge() == [(1, 1.0, None), (2, 1.0, None), (3, 1.0, None)]

    expected = [(2, None, 3), (3, 1.0, None), (9, 8.0, 4)]
    assert merge(*change_log) == expected
    assert (
        merge(
            *change_log,
            (5, 2, "upsert", 1, 6.0),
            (6, 9, "Delete", 3, None),
            (7, 9, "delete", None, None),
        )
        == expected
    )
    rejected_rows = collect_tuples(
        pq.read_table(tmp_path / "unusable"), "change_id", "reason"
    )
    assert sorted(rejected_rows) == [(6, "unknown_change_type"), (7, "missing_locnum")]
