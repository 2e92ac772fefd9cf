"""Tests for loss report output: file names, schemas, sort order and rerun behavior."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stormledger.layouts import LOSS_ROW
from stormledger.operators.losses import build_period_loss_table
from stormledger.operators.tables import SchemaError
from stormledger.plans import report_check, report_tables
from stormledger.plans.reissue import reissue_report
from stormledger.plans.report import write_country_summaries, write_loss_report
from stormledger.plans.report_check import compare_reports
from stormledger.settings import DECIMAL_EP, EpMethod, Simulation
from stormledger.sources.files import FileSystemClient
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import materialize
from tests.support import (
    assert_same_rows,
    read_folder_contents,
    make_loss_row,
    make_loss_df,
    scalable_plans,
    collect_tuples,
    write_parquet_file,
)

SIMULATION = Simulation(years=5, samples=2)
EP_METHOD = EpMethod(targets=(5, 10, 2))
REPORT_NAME = "REPORT_XA_EUR_Losses"
MILLISECOND_UTC = pa.timestamp("ms", tz="UTC")
ID = pa.decimal128(38, 0)

GROUND_UP_LOSSES = [
    make_loss_row(periodid=1, loss=60.0),
    make_loss_row(periodid=1, loss=40.0, lobname="COM", lobid=3),
    make_loss_row(periodid=2, loss=80.0, locationname="XB_Town"),
    make_loss_row(periodid=3, loss=20.0, lobname="MARINE", lobid=99),
]
GROSS_LOSSES = [
    make_loss_row(periodid=1, loss=30.0),
    make_loss_row(periodid=2, loss=50.0, lobname="GLH", lobid=7),
]


def list_files(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if not path.is_dir()
    )


def read_leaf_file(report_dir: Path, leaf: str, file_number: int = 0) -> pa.Table:
    return pq.read_table(
        report_dir
        / leaf
        / f"REPORT_XA_EUR_{leaf.replace('/', '_')}_{file_number}.parquet"
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> tuple[Path, dict]:
    folder = tmp_path_factory.mktemp("report")
    write_parquet_file(folder / "gu/a.parquet", GROUND_UP_LOSSES[:1])
    write_parquet_file(folder / "gu/b.parquet", GROUND_UP_LOSSES[1:])
    write_parquet_file(folder / "gr/a.parquet", GROSS_LOSSES)
    summary_df = write_loss_report(
        spark,
        f"{folder}/gu",
        f"{folder}/gr",
        f"{folder}/out [1]",
        SIMULATION,
        method=EP_METHOD,
    )
    totals = {
        path: (row_count, amount)
        for path, row_count, amount in collect_tuples(
            summary_df, "folder", "row_count", "amount"
        )
    }
    return folder / "out [1]" / REPORT_NAME, totals


def test_report_contains_only_expected_numbered_files(written):
    report_dir, totals = written
    file_numbers = {"EP/Lob/GU": [1, 2], "EP/Lob/GR": [1, 6]}
    leaves = [folder.removeprefix(f"{REPORT_NAME}/") for folder in totals]
    assert len(leaves) == 12
    assert list_files(report_dir) == sorted(
        f"{leaf}/REPORT_XA_EUR_{leaf.replace('/', '_')}_{n}.parquet"
        for leaf in leaves
        for n in file_numbers.get(leaf, [0])
    )
    assert not [path for path in report_dir.glob("*/*/*/*") if path.is_dir()]


def test_gross_tables_use_gross_input(written):
    report_dir, totals = written
    assert (
        totals[f"{REPORT_NAME}/STATS/Lob/GU"],
        totals[f"{REPORT_NAME}/STATS/Lob/GR"],
    ) == ((3, 20.0), (2, 8.0))
    assert collect_tuples(read_leaf_file(report_dir, "STATS/Lob/GR")) == [
        (5.0, None, None, 7, "GLH"),
        (3.0, None, None, 2, "AUTO"),
    ]


def test_portfolio_plt_sums_losses_across_lobs(written):
    report_dir, _ = written
    assert collect_tuples(
        read_leaf_file(report_dir, "PLT/Portfolio/GU"), "PeriodId", "Loss"
    ) == [(1, 100.0), (2, 80.0), (3, 20.0)]
    assert collect_tuples(
        read_leaf_file(report_dir, "PLT/Lob/GU"), "LobId", "Loss"
    ) == [(2, 80.0), (2, 60.0), (3, 40.0), (99, 20.0)]


def test_report_tables_have_expected_schemas(written):
    report_dir, _ = written
    string_type = pa.string()
    double_type = pa.float64()
    schemas = {
        "EP": {"EPType": string_type, "Loss": double_type, "ReturnPeriod": double_type},
        "STATS": {"AAL": double_type, "Std": double_type, "CV": double_type},
        "PLT": {
            "PeriodId": ID,
            "EventId": ID,
            "EventDate": MILLISECOND_UTC,
            "LossDate": MILLISECOND_UTC,
        }
        | {
            "Loss": double_type,
            "Region": string_type,
            "Peril": string_type,
            "Weight": double_type,
        },
    }
    for kind, portfolio_schema in schemas.items():
        for level, expected in (
            ("Portfolio", portfolio_schema),
            ("Lob", portfolio_schema | {"LobId": ID, "LobName": string_type}),
        ):
            assert pq.read_table(report_dir / kind / level / "GU").schema == pa.schema(
                expected
            )


def test_ep_rows_are_sorted_by_ep_type_then_return_period(written):
    report_dir, _ = written
    ep_types = ["OEP", "AEP", "TCE-OEP", "TCE-AEP"]
    portfolio_ep = read_leaf_file(report_dir, "EP/Portfolio/GU")
    lob_ep = read_leaf_file(report_dir, "EP/Lob/GU", 1)
    for ep_table, return_periods in (
        (portfolio_ep, [10, 5, 10 / 3]),
        (lob_ep, [10, 5, 5]),
    ):
        assert collect_tuples(ep_table, "EPType", "ReturnPeriod") == [
            (ep_type, years) for ep_type in ep_types for years in return_periods
        ]


def test_rerun_after_failure_overwrites_every_leaf_folder(
    spark, written, tmp_path, monkeypatch
):
    report_dir, _ = written
    stale_input = write_parquet_file(
        tmp_path / "earlier.parquet",
        [make_loss_row(lobname="AGR"), make_loss_row(lobname="IND")],
    )
    original_move = FileSystemClient.move

    def fail_on_one_leaf(fs: FileSystemClient, targets: dict[str, str]) -> None:
        if any("EP/Lob/GR" in path for path in targets):
            raise OSError("stopped")
        original_move(fs, targets)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "move", fail_on_one_leaf)
        write_loss_report(
            spark, stale_input, stale_input, str(tmp_path), SIMULATION, method=EP_METHOD
        )
    input_dir = report_dir.parents[1]
    write_loss_report(
        spark,
        f"{input_dir}/gu",
        f"{input_dir}/gr",
        str(tmp_path),
        SIMULATION,
        method=EP_METHOD,
    )

    assert list_files(tmp_path / REPORT_NAME) == list_files(report_dir)
    assert (
        collect_tuples(
            compare_reports(spark, str(report_dir), str(tmp_path / REPORT_NAME)),
            "agrees",
        )
        == [(True,)] * 12
    )


def test_failed_rerun_or_reissue_leaves_existing_report_intact(
    spark, written, tmp_path, monkeypatch
):
    inputs = [str(written[0].parents[1] / name) for name in ("gu", "gr")]
    resent_rows = [
        {**make_loss_row(loss=loss), "delivery": delivery}
        for loss, delivery in ((1.0, 1), (7.0, 2), (7.0, 2))
    ]
    resends_path = write_parquet_file(
        tmp_path / "resent.parquet", resent_rows, {**LOSS_ROW, "delivery": "int"}
    )
    write_loss_report(
        spark,
        *inputs,
        f"{tmp_path}/out",
        SIMULATION,
        method=EP_METHOD,
        ep_lob_id="LobID",
    )
    report_dir = tmp_path / "out" / REPORT_NAME
    original_contents = read_folder_contents(tmp_path / "out")

    def reissue(gross_path: str | None = inputs[1]) -> dict:
        totals_df = reissue_report(
            spark,
            str(report_dir),
            inputs[0],
            gross_path,
            resends_path,
            simulation=SIMULATION,
            method=EP_METHOD,
        )
        return {row[:6]: row[6:] for row in collect_tuples(totals_df)}

    with monkeypatch.context() as patch:
        patch.setattr(
            report_tables, "write_lob_stats", mock.Mock(side_effect=OSError("stopped"))
        )
        with pytest.raises(OSError, match="stopped"):
            write_loss_report(
                spark,
                resends_path,
                None,
                f"{tmp_path}/out",
                SIMULATION,
                method=EP_METHOD,
            )
        with pytest.raises(OSError, match="stopped"):
            reissue()
    with pytest.raises(ValueError, match="without the gross input"):
        reissue(gross_path=None)
    assert read_folder_contents(tmp_path / "out") == original_contents

    totals = reissue()
    assert totals["PLT", "Portfolio", "GU", None, None, None] == (3, 1, 200.0, 14.0)
    assert totals["PLT", "Portfolio", "GR", None, None, None] == (2, 2, 80.0, 80.0)
    assert totals["EP", "Lob", "GU", "COM", "OEP", 10] == (1, 0, 40.0, None)
    assert list_files(report_dir) == [
        name
        for name in list_files(written[0])
        if not name.endswith("EP_Lob_GU_2.parquet")
    ]
    assert "LobID" in read_leaf_file(report_dir, "EP/Lob/GU", 1).column_names
    assert {
        f"{REPORT_NAME}/{name}": data
        for name, data in read_folder_contents(
            tmp_path / f"out/.{REPORT_NAME}.issue-1"
        ).items()
    } == original_contents

    unchanged_totals = {
        key: (row_count, row_count, amount, amount)
        for key, (_, row_count, _, amount) in totals.items()
        if row_count
    }
    assert reissue() == unchanged_totals


def test_write_and_reissue_shuffle_each_input_once_with_size_based_bucket_count(
    spark, written, tmp_path, monkeypatch
):
    inputs = [written[0].parents[1] / name for name in ("gu", "gr")]
    input_bytes = sum(file.stat().st_size for file in inputs[0].iterdir())
    num_buckets = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        report_tables,
        "BYTES_PER_BUCKET",
        input_bytes / (num_buckets - 0.5),
        raising=False,
    )
    resends_path = write_parquet_file(
        tmp_path / "resent.parquet", [make_loss_row(loss=7.0)]
    )
    with scalable_plans(spark) as write_plans:
        write_loss_report(
            spark, *map(str, inputs), f"{tmp_path}/out", SIMULATION, method=EP_METHOD
        )
    with scalable_plans(spark) as reissue_plans:
        reissue_report(
            spark,
            f"{tmp_path}/out/{REPORT_NAME}",
            *map(str, inputs),
            resends_path,
            simulation=SIMULATION,
            method=EP_METHOD,
        )
    for plans in (write_plans, reissue_plans):
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*periodid.*, (\d+)\), [A-Z]", "\n".join(plans)
        )
        assert partition_counts == [str(num_buckets)] * 2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_plt_preserves_sums_and_keeps_each_period_in_one_partition(spark):
    microsecond_timestamp = datetime(2026, 1, 10, microsecond=1)
    edge_cases = [
        {"loss": None},
        {"loss": -2.5, "lobname": None},
        {"lossdate": microsecond_timestamp},
        {"eventdate": None, "weight": None},
    ]
    edge_cases += [{"weight": 0.0}, {"weight": -0.0}]
    losses_df = make_loss_df(
        spark,
        [
            make_loss_row(periodid=period, **overrides)
            for period in (None, 1, 2, 3)
            for overrides in edge_cases
        ]
        * 20,
    )
    bucketed_df = build_period_loss_table(losses_df, buckets=3)
    assert_same_rows(bucketed_df, collect_tuples(build_period_loss_table(losses_df)))
    assert (
        bucketed_df.select("periodid", F.spark_partition_id()).distinct().count() == 4
    )


def test_reissue_requires_published_report(spark, written, tmp_path):
    with pytest.raises(FileNotFoundError, match="no report"):
        reissue_report(
            spark,
            str(tmp_path / REPORT_NAME),
            str(written[0].parents[1] / "gu"),
            None,
            None,
        )


def test_compare_reports_detects_amount_and_column_name_mismatches_and_missing_tables(
    spark, written, tmp_path
):
    report_dir, _ = written
    stats = read_leaf_file(report_dir, "STATS/Lob/GU")
    export_tables = {
        "STATS/Lob/GU": stats.set_column(0, "AAL", pa.array([15.0, 5.25, None])),
        "EP/Lob/GU": read_leaf_file(report_dir, "EP/Lob/GU", 1).rename_columns(
            {"LobId": "LobID"}
        ),
    }
    for leaf, table in export_tables.items():
        (tmp_path / leaf).mkdir(parents=True)
        pq.write_table(table, tmp_path / leaf / "export.parquet")
    results = {
        "/".join(row[:3]): row[3:]
        for row in collect_tuples(
            compare_reports(spark, str(report_dir), str(tmp_path))
        )
    }
    assert results["STATS/Lob/GU"] == (True, 3, 0, 0, 2, 1.25, False)
    assert results["EP/Lob/GU"] == (False, 12, 4, 0, 0, 0.0, False)
    assert results["PLT/Lob/GR"] == (False, 2, 2, 0, 0, None, False)


def test_export_check_repartitions_in_proportion_to_row_count_before_aggregating(
    spark, written, monkeypatch
):
    folder = ReportFolder.published_at(spark, str(written[0]))
    report_df = materialize(report_check.read_report(spark, folder, EP_METHOD))
    key_count = report_df.count()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(report_check, "MATCHED_ROWS_PER_TASK", key_count, raising=False)
    for copies in (cores + 1, 2 * cores + 1):
        export_df = report_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
        )
        with scalable_plans(spark) as plans:
            results = report_check.check_against_export(
                folder, export_df, EP_METHOD.targets
            ).collect()
        assert (
            sum(row.compared_keys for row in results)
            == sum(row.repeated for row in results)
            == key_count
        )
        assert {
            (row.only_in_report, row.only_in_export, row.differing) for row in results
        } == {(0, 0, 0)}
        ((num_partitions, child_node),) = re.findall(
            r"Exchange hashpartitioning\(kind.*periodid.*, (\d+)\).*\n(.*)",
            "".join(plans),
        )
        assert int(num_partitions) == copies + 1 and "Aggregate" not in child_node


def test_missing_input_column_fails_before_writing(spark, tmp_path):
    ground_up_path = write_parquet_file(tmp_path / "gu.parquet", GROUND_UP_LOSSES)
    gross_path = write_parquet_file(
        tmp_path / "gr.parquet",
        GROSS_LOSSES,
        {name: LOSS_ROW[name] for name in LOSS_ROW if name != "weight"},
    )
    with pytest.raises(SchemaError, match="weight"):
        write_loss_report(spark, ground_up_path, gross_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_timestamp_truncation_is_logged_and_does_not_merge_ep_occurrences(
    spark, tmp_path, caplog
):
    rows = [
        make_loss_row(
            eventdate=datetime(2026, 1, 10, microsecond=n),
            loss=5.0,
            locationname="a/b_1",
        )
        for n in (0, 1, 2)
    ]
    for index, row in enumerate(rows):
        write_parquet_file(tmp_path / f"delivered/{index}.parquet", [row])
    with scalable_plans(spark) as plans:
        source = f"{tmp_path}/delivered"
        write_loss_report(
            spark,
            source,
            None,
            f"{tmp_path}/out",
            SIMULATION,
            method=EP_METHOD,
            prefix="STORM",
            currency="CHF",
        )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and source in line
    ]
    assert sorted("loss:double" in scan for scan in scans) == [False, True]

    (report_dir,) = (tmp_path / "out").glob("STORM_a-b~*_CHF_Losses")
    assert collect_tuples(pq.read_table(report_dir / "PLT/Portfolio/GU"), "Loss") == [
        (15.0,)
    ]
    assert (
        dict(
            collect_tuples(
                pq.read_table(report_dir / "EP/Portfolio/GU"), "EPType", "Loss"
            )
        )["OEP"]
        == 5.0
    )
    assert "{'eventdate': 2, 'lossdate': 0}" in caplog.text


@pytest.mark.usefixtures("many_tasks")
def test_large_plt_is_globally_sorted_across_files(spark, tmp_path):
    losses_df = make_loss_df(
        spark, [make_loss_row(periodid=n, loss=float(n * 37 % 500)) for n in range(500)]
    )
    report_tables.write_plt({"GU": losses_df}, ReportFolder(str(tmp_path), "XA"), "Lob")
    tables = [
        read_leaf_file(tmp_path / REPORT_NAME, "PLT/Lob/GU", n)
        for n in range(len(list_files(tmp_path)))
    ]
    assert len(tables) > 1
    assert pa.concat_tables(tables)["Loss"].to_pylist() == list(range(499, -1, -1))


@pytest.mark.usefixtures("many_tasks")
def test_standalone_plt_is_sorted_and_overwritten_without_renaming_part_files(
    spark, tmp_path
):
    losses_df = make_loss_df(
        spark, [make_loss_row(periodid=n, loss=float(n * 37 % 500)) for n in range(500)]
    )
    for use_report_names in (True, False, False):
        report_tables.write_plt(
            {"GU": losses_df},
            ReportFolder(str(tmp_path), "XA"),
            "Lob",
            use_report_names,
        )
    files = [
        tmp_path / REPORT_NAME / name for name in list_files(tmp_path / REPORT_NAME)
    ]
    assert len(files) > 1 and all(file.name.startswith("part-") for file in files)
    assert pa.concat_tables(map(pq.read_table, files))["Loss"].to_pylist() == list(
        range(499, -1, -1)
    )


def test_decimal_ep_is_stored_as_decimal_and_sorted_by_loss(spark, tmp_path):
    report_tables.write_lob_ep(
        {"GU": make_loss_df(spark, GROUND_UP_LOSSES)},
        ReportFolder(str(tmp_path), "XA"),
        SIMULATION,
        DECIMAL_EP,
    )
    lob_ep = read_leaf_file(tmp_path / REPORT_NAME, "EP/Lob/GU", 1)
    assert lob_ep["Loss"].type == lob_ep["ReturnPeriod"].type == pa.decimal128(38, 18)
    assert lob_ep["Loss"].to_pylist()[:12] == [80] * 10 + [60] * 2


def test_lob_stats_skip_and_log_missing_file(spark, tmp_path, caplog):
    paths = [
        f"{tmp_path}/gone.parquet",
        write_parquet_file(tmp_path / "here.parquet", GROSS_LOSSES),
    ]
    stats_df = report_tables.write_lob_stats_from_files(
        spark, {"GR": paths}, ReportFolder(f"{tmp_path}/out"), SIMULATION
    )
    assert_same_rows(stats_df.select("lobname", "aal"), [("GLH", 5.0), ("AUTO", 3.0)])
    assert caplog.text.count("gone.parquet") == 1


def test_each_country_gets_separate_partition_regardless_of_name(spark, tmp_path):
    countries = ["XA", "xa", "", "..", "a/b", "a:b", "Mövelën", "L" * 3000, None]
    source = write_parquet_file(
        tmp_path / "gu.parquet",
        [make_loss_row(locationname=name) for name in countries],
    )
    summaries_df = write_country_summaries(spark, source, f"{tmp_path}/out")
    countries_per_partition = [
        set(pq.read_table(folder)["country"].to_pylist())
        for folder in (tmp_path / "out").glob("report=*")
    ]
    assert sorted(countries_per_partition, key=str) == sorted(
        ({name} for name in countries), key=str
    )
    assert summaries_df.count() == 12 * len(countries)


@pytest.mark.parametrize(
    ("country", "keeps_name"), [("A" * 200, True), ("A" * 201, False)]
)
def test_country_name_is_preserved_within_filename_length_limit(
    spark, tmp_path, country, keeps_name
):
    source = write_parquet_file(
        tmp_path / "gu.parquet", [make_loss_row(locationname=f"{country}_Town")]
    )
    folders = collect_tuples(
        write_loss_report(
            spark, source, None, f"{tmp_path}/out", SIMULATION, method=EP_METHOD
        ),
        "folder",
    )
    names = [
        *(folder for (folder,) in folders),
        *(file.name for file in (tmp_path / "out").rglob("*.parquet")),
    ]
    assert [name.startswith(f"REPORT_{country}_EUR_") for name in names] == [
        keeps_name
    ] * 12


def test_report_folder_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder"):
        ReportFolder("out", country="../XA")
