"""Tests for all-or-nothing replacement of output folders, including job failures at any step."""

from __future__ import annotations

from contextlib import suppress
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stormledger.session import session_settings
from stormledger.sources import file_tasks
from stormledger.sources.csv_tables import write_csv
from stormledger.sources.files import FileSystemClient, file_name
from stormledger.sources.parquet import write_parquet
from stormledger.sources.publishing import VersionedFolder
from tests.support import read_folder_contents, collect_tuples


def make_publication_files(version: str) -> dict[str, bytes]:
    return {f"{version}_{file_no}": version.encode() for file_no in (1, 2)}


def publish(spark, folder: Path, version: str) -> None:
    with VersionedFolder(spark, str(folder)).draft() as staging_dir:
        for name, content in make_publication_files(version).items():
            (folder.parent / file_name(staging_dir) / name).write_bytes(content)


def published(spark, folder: Path) -> dict[str, bytes]:
    return read_folder_contents(
        folder.parent / file_name(VersionedFolder(spark, str(folder)).current())
    )


def fail_renames_after(patch: pytest.MonkeyPatch, max_renames: int) -> None:
    """Simulate a killed process by failing every rename call after the first `max_renames`."""
    call_counter = count()

    def inject_failure(method):
        def wrapper(*args):
            if next(call_counter) >= max_renames:
                raise InterruptedError
            return method(*args)

        return wrapper

    for name in ("move", "exchange"):
        patch.setattr(
            FileSystemClient, name, inject_failure(getattr(FileSystemClient, name))
        )


@pytest.mark.parametrize("system", ["with_exchange", "without_exchange", "remote"])
@pytest.mark.parametrize("steps", range(7))
def test_crash_at_any_step_leaves_one_complete_version(
    spark, tmp_path, monkeypatch, system, steps
):
    folder = tmp_path / "table [1]"
    if system != "with_exchange":
        monkeypatch.setattr(FileSystemClient, "exchange", lambda *_: False)
        monkeypatch.setattr(FileSystemClient, "is_local", system != "remote")
    publish(spark, folder, "old")
    with monkeypatch.context() as crash_patch, suppress(InterruptedError):
        fail_renames_after(crash_patch, steps)
        publish(spark, folder, "new")
    assert published(spark, folder) in (
        make_publication_files("old"),
        make_publication_files("new"),
    )
    assert folder.exists() or system != "with_exchange"

    publish(spark, folder, "new")
    assert read_folder_contents(folder) == make_publication_files("new")
    retired_paths = VersionedFolder(spark, str(folder)).retired()
    assert [
        read_folder_contents(tmp_path / file_name(path)) for path in retired_paths
    ].count(make_publication_files("old")) == 1


def test_failed_rename_rolls_back_to_previous_version(spark, tmp_path, monkeypatch):
    publish(spark, tmp_path / "table", "old")
    original_move = FileSystemClient.move

    def fail_draft_moves(fs: FileSystemClient, targets: dict[str, str]) -> None:
        if any(".draft-" in source for source in targets):
            raise OSError("refused")
        original_move(fs, targets)

    monkeypatch.setattr(FileSystemClient, "is_local", False)
    monkeypatch.setattr(FileSystemClient, "move", fail_draft_moves)
    with pytest.raises(OSError, match="refused"):
        publish(spark, tmp_path / "table", "new")
    assert [path.name for path in tmp_path.iterdir()] == [
        "table"
    ] and read_folder_contents(tmp_path / "table") == make_publication_files("old")


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_failed_write_preserves_existing_table(spark, tmp_path, write):
    write(spark.range(3), f"{tmp_path}/table")
    original_contents = read_folder_contents(tmp_path / "table")
    with pytest.raises(Exception, match="stopped"):
        write(
            spark.range(0, 9, 1, 1).selectExpr(
                "if(id < 8, id, raise_error('stopped')) AS id"
            ),
            f"{tmp_path}/table",
        )
    assert [path.name for path in tmp_path.iterdir()] == [
        "table"
    ] and read_folder_contents(tmp_path / "table") == original_contents


def test_write_can_overwrite_its_source_table(spark, tmp_path):
    write_parquet(spark.range(2), f"{tmp_path}/table")
    write_parquet(
        spark.read.parquet(f"{tmp_path}/table").selectExpr("id + 5 AS id"),
        f"{tmp_path}/table",
    )
    assert sorted(collect_tuples(pq.read_table(tmp_path / "table"))) == [(5,), (6,)]


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_bulk_rename_runs_on_executors_with_driver_fallback(
    spark, tmp_path, monkeypatch, only_spark_can_open
):
    file_numbers = range(
        0 if only_spark_can_open else -1, 2 * file_tasks.FILES_PER_TASK
    )
    for file_no in file_numbers:
        # File -1 simulates a file already renamed by an earlier task attempt.
        (tmp_path / f"{'new' if file_no < 0 else 'old'} {file_no}").write_text(
            str(file_no)
        )
    root = "viewfs://renamed/in" if only_spark_can_open else f"file:{tmp_path}"
    moved_on_driver = []
    original_move = FileSystemClient.move
    monkeypatch.setattr(
        FileSystemClient,
        "move",
        lambda fs, targets: (
            moved_on_driver.extend(targets),
            original_move(fs, targets),
        ),
    )
    with session_settings(
        spark, {"fs.viewfs.mounttable.renamed.link./in": tmp_path.as_uri()}
    ):
        file_tasks.rename_files(
            spark,
            {
                f"{root}/old {file_no}": f"{root}/new {file_no}"
                for file_no in file_numbers
            },
        )
    assert read_folder_contents(tmp_path) == {
        f"new {file_no}": str(file_no).encode() for file_no in file_numbers
    }
    assert len(moved_on_driver) == len(file_numbers) * only_spark_can_open
