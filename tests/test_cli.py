"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger import cli
from stormledger.layouts import get_loss_layout
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.plans.report_tables import LOB_PLT_COLUMNS
from tests.support import data_dir, make_loss_row, collect_tuples, write_parquet_file


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command, with @ expanded to `tmp_path`, and returns its result table."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_parquet_file(
        tmp_path / "gu/1.parquet",
        [make_loss_row(loss=60.0), make_loss_row(periodid=2, loss=40.0)],
    )
    write_parquet_file(tmp_path / "gr/1.parquet", [make_loss_row(loss=30.0)])

    def run_command(command: str) -> pa.Table:
        cli.main(
            [
                arg.replace("@", str(tmp_path))
                for arg in f"{command} --result @/result".split()
            ]
        )
        return pq.read_table(tmp_path / "result")

    return run_command


def test_report_and_compare_reports(run, tmp_path):
    options = "--years 5 --samples 2 --method exact --return-periods 10 7 --country BE --ep-lob-id LobID"
    summary = run(f"report @/gu --output @/out {options}")
    lob_id_columns = {
        file.parts[-4]: pq.read_schema(file).names[-2]
        for file in tmp_path.glob("out/*/*/Lob/GU/*")
    }
    assert lob_id_columns == {"EP": "LobID", "PLT": "LobId", "STATS": "LobId"}
    metrics_by_folder = {
        folder: metrics
        for folder, *metrics in collect_tuples(summary, "folder", "row_count", "amount")
    }
    assert metrics_by_folder["REPORT_BE_EUR_Losses/EP/Portfolio/GU"] == [4, None]
    assert metrics_by_folder["REPORT_BE_EUR_Losses/STATS/Portfolio/GU"] == [1, 10.0]
    comparison = run(
        "compare-reports @/out/REPORT_BE_EUR_Losses @/out/REPORT_BE_EUR_Losses"
    )
    assert collect_tuples(comparison, "agrees") == [(True,)] * 6


@pytest.mark.parametrize(
    ("line", "row_count"),
    [
        ("validate @/gu @/gr", 20),
        ("aal @/gu", 1),
        ("merge @/gu", 2),
        ("export-line @/gu --lob AUTO", 48),
        ("export-line @/gu --lob AUTO --full-curves", 4),
        ("watch alerts @/gu --threshold 50", 1),
        ("watch match @/gu @/gr", 2),
    ],
)
def test_commands_on_loss_files(run, line, row_count):
    assert run(f"{line} --output @/out").num_rows == row_count


def test_watch_locations_reads_change_feed(run, tmp_path):
    write_parquet_file(
        tmp_path / "feed/1.parquet",
        [(1, make_loss_row()["eventdate"], "delete", 7)],
        CHANGE_SCHEMA,
    )
    assert collect_tuples(
        run("watch locations @/feed --output @/out"), "locnum", "is_deleted"
    ) == [(7, True)]
    with pytest.raises(SystemExit, match="watches 2"):
        run("watch aal @/gu --output @/other")


def test_compare_files_and_check_extract(run, tmp_path):
    assert collect_tuples(
        run("compare-files @/gu @/gr").sort_by("row_no"), "loss_difference"
    ) == [(30.0,), (None,)]
    (tmp_path / "extract.txt").write_text("1,57\n2,38\n")
    differences = run(
        "check-extract @/gu @/extract.txt --layout periods --tolerance 2 --output @/checked"
    )
    assert collect_tuples(differences, "row_no", "verdict") == [(1, "over")]


def test_stack_files_and_compare_cells(run):
    assert collect_tuples(run("stack-files @/gr @/gr").sort_by("row_no"), "Source") == [
        ("File1",),
        ("File2",),
    ]
    with pytest.raises(SystemExit, match="differ in their shape"):
        run("stack-files @/gu @/gr")
    cell_differences = run("compare-files @/gu @/gr --cells").sort_by("row_no")
    assert collect_tuples(cell_differences, "column_name", "verdict") == [
        ("loss", "differs"),
        (None, "left_only"),
    ]


def test_reissue(run, tmp_path):
    options = "--years 5 --samples 2 --method exact --return-periods 10 7 5"
    run(f"report @/gu @/gr --output @/out {options}")
    write_parquet_file(
        tmp_path / "resent/1.parquet",
        [make_loss_row(loss=9.0)],
        get_loss_layout(*LOB_PLT_COLUMNS),
    )
    metrics = run(
        f"reissue @/gu @/gr --report @/out/REPORT_XA_EUR_Losses --resent-gross @/resent {options}"
    )
    assert (
        "EP",
        "Portfolio",
        "GR",
        None,
        "OEP",
        10,
        1,
        1,
        30.0,
        9.0,
    ) in collect_tuples(metrics)
    assert (
        "EP",
        "Portfolio",
        "GU",
        None,
        "OEP",
        5,
        1,
        1,
        40.0,
        40.0,
    ) in collect_tuples(metrics)


def test_apply_terms_and_check_values(run):
    locations_path = f"{data_dir('sf0.001')}/locations.parquet"
    insured_losses = run(
        f"apply-terms @/gu {locations_path} --deductible 15 --location-limit 30 --output @/out"
    )
    assert sorted(collect_tuples(insured_losses, "insured_loss")) == [(25.0,), (30.0,)]
    assert run("check-values @/gu").num_rows == 0


def test_load_and_update_exposure(run, tmp_path):
    (tmp_path / "locations.txt").write_text(
        "LOCNUM\tEQCV1VAL\tEQCV2VAL\tEQCV3VAL\n5\t1\t2\t3\n6\t1\t1\t1\n"
    )
    load_summary = run(
        f"load-exposure @/locations.txt --folders @/out {data_dir('sf0.001')} --rejects @/bad --shard-size 1"
    )
    assert (1, "loccvg", 3, 4, 6, 6, 6, 3.0) in collect_tuples(load_summary)
    write_parquet_file(
        tmp_path / "log/1.parquet",
        [(1, make_loss_row()["eventdate"], "delete", 5)],
        CHANGE_SCHEMA,
    )
    updated_exposure = run(
        f"update-exposure @/log --folders @/out {data_dir('sf0.001')} --rejects @/unusable"
    )
    assert set(collect_tuples(updated_exposure, "shard", "locid")) == {(1, 6)}


@pytest.mark.usefixtures("run")
def test_predefined_query_prints_result(capsys):
    cli.main(["query", "exposure_totals", data_dir("sf0.001"), "--show", "2"])
    assert "total_value" in capsys.readouterr().out
