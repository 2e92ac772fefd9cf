"""Generate small standard tables with nulls, ties, duplicates, hot keys and edge-case strings.

All data is synthetic, including the malformed text lines. Amounts are multiples of 0.25,
so floating-point sums do not depend on summation order.
"""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from stormledger.layouts import (
    EXPORT_ROW,
    INSURED_VALUES,
    LOCATION_FILE,
    LOSS_EXTRACT,
    LOSS_ROW,
)
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.settings import STANDARD_LOBS
from tests.support import LINE_SCHEMA, LOCATION_SCHEMA, data_dir, write_parquet_file

FIXED_TABLES = ("lobs", "target_columns", "target_keys")
PRIOR_LOSS_SCHEMA = {**dict(list(LOSS_ROW.items())[:10]), "loss": "decimal(18,2)"}

STORM = datetime(2026, 1, 31, 23, 30)
EVENT_DATES = [
    *(STORM + timedelta(hours=hours) for hours in (0, 1, 71, 72, 143, 144, 2000)),
    STORM + timedelta(microseconds=250),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 12, 1),
]
LOB_NAMES = [
    "AUTO",
    "AUTO",
    "AUTO",
    "COM",
    "COM",
    "AGR",
    "GLH",
    "IND",
    "auto",
    " AUTO",
    "ÄGR",
    "",
    "MARINE",
]
LOCATION_NAMES = [
    *["XA_Town_1"] * 6,
    "xa_Town",
    "XB_",
    "_Nowhere",
    "Nounderscore",
    "",
    "Mövelën_1",
    "a/b=c%2F:*_x",
    ".._up",
    "__HIVE_DEFAULT_PARTITION__",
    "L" * 3000,
]
MALFORMED_EXTRACT_LINES = [
    "",
    "(120 rows affected)",
    "AUTO,2,1,1",
    "AUTO,2,1,1,4e-6,2026-02-30 00:00:00.000,NULL,NORTH,WS,5",
    "AUTO,2,1,1,4e-6,2026-01-01 00:00:00,NULL,NORTH,WS,5",
    "AUTO,2,1,1,4e-6,NULL,NULL,NORTH,WS,1,250.00",
    "AUTO,two,1,1,4e-6,NULL,NULL,NORTH,WS,5",
    "AUTO,2,1.0,1,4e-6,NULL,NULL,NORTH,WS,5",
    "AUTO,2,99999999999999999999,1,4e-6,NULL,NULL,NORTH,WS,5",
    "AUTO,2,1,1,4e-6,NULL,NULL,NORTH,WS,NaN",
    ",,,,,,,,,",
]
EDGE_CASE_LOCATION_LINES = [
    "",
    '901\t1\t"tab\tand ""quote"""\tXA\t1\t2\t3\t4\t5\t6',
    '"902"\t1\t""\t xa \t+1.\t.5\t-1e2\t\t\t',
    '903\t1\tfive" pipe\tXA\t1\t2\t3\t4\t5\t6',
    "904\t1\tshort",
    "905\t1\tlong\tXA\t1\t2\t3\t4\t5\t6\t7",
    "906\t1\tseparator\tXA\t1,000\t2\t3\t4\t5\t6",
    "n/a\t1\tword\tXA\t1\t2\t3\t4\t5\t6",
]


def write_tables(folder: Path, empty: bool = False, seed: int = 7) -> str:
    """Write each generated table as two part files and copy `FIXED_TABLES`. If `empty`, only the latter have rows."""
    rng = Random(seed)
    ground_up = _generate_losses(rng, 900)
    locations = [_generate_location(rng, 3 * index + 1) for index in range(90)]
    resends = [
        {**row, "file_id": rng.choice([2, 5, 99]), "delivery": rng.choice([1, 2])}
        for row in ground_up
    ]
    prior_losses = [
        {**row, "loss": _to_decimal(row["loss"])}
        for row in _perturb_losses(rng, ground_up, keep=("AGR", "GLH"))
    ]
    tables = {
        "losses_gu": (ground_up, LOSS_ROW),
        "losses_gr": (_perturb_losses(rng, ground_up), LOSS_ROW),
        "losses_prior": (prior_losses, PRIOR_LOSS_SCHEMA),
        "loss_resends": (resends[:200], {**LOSS_ROW, "delivery": "int"}),
        "extract_lines": (
            _add_line_numbers(_make_extract_lines(_perturb_losses(rng, ground_up))),
            LINE_SCHEMA,
        ),
        "locations": (locations, LOCATION_SCHEMA),
        "location_lines": (
            _add_line_numbers(_make_location_file_lines(locations)),
            LINE_SCHEMA,
        ),
        "expected_report": (
            _make_expected_report(_perturb_losses(Random(seed), ground_up)),
            EXPORT_ROW,
        ),
        "location_changes": (_generate_changes(rng), CHANGE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        for part in (0, 1):
            write_parquet_file(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                [] if empty else rows[part::2],
                schema,
            )
    for name in FIXED_TABLES:
        shutil.copyfile(
            Path(data_dir("sf0.001"), f"{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


def _inject_nulls(rng: Random, row: dict, never: str) -> dict:
    return {
        name: None if name != never and rng.random() < 0.06 else value
        for name, value in row.items()
    }


def _amount(rng: Random) -> float:
    return rng.choice(
        [
            0.0,
            -40.25,
            1000.0,
            100_000.0,
            *(round(4 * 10 ** rng.uniform(0, 6.5)) / 4,) * 6,
        ]
    )


def _loss(rng: Random) -> dict:
    eventdate = rng.choice(EVENT_DATES)
    lobname = rng.choice(LOB_NAMES)
    row = {
        "periodid": rng.choice(
            [0, 50_000, 50_001, 250_000, 250_001, 7, 7, 7, *range(1, 250_000, 4_000)]
        ),
        "eventid": rng.randrange(12),
        "eventdate": eventdate,
        "lossdate": eventdate
        + rng.choice([timedelta(), timedelta(days=-1), timedelta(microseconds=999)]),
        "loss": _amount(rng),
        "region": rng.choice(["NORTH", "north", "SOUTH"]),
        "peril": rng.choice(["WS", "WS", "EQ", "ws"]),
        "weight": rng.choice([0.000004] * 5 + [0.5]),
        "lobid": rng.choice([STANDARD_LOBS.get(lobname, 99)] * 5 + [3]),
        "lobname": lobname,
        "locationname": rng.choice(LOCATION_NAMES),
        "locationid": rng.randrange(70),
        "file_id": rng.randrange(1, 7),
    }
    return _inject_nulls(rng, row, never="file_id")


def _generate_losses(rng: Random, count: int) -> list[dict]:
    """Generate losses, a third of them duplicates of one row. One period and one LOB have only null losses."""
    rows = [_loss(rng) for _ in range(2 * count // 3)]
    duplicate_row = {
        **rows[0],
        "periodid": 7,
        "eventid": 3,
        "locationid": 5,
        "lobname": "AUTO",
        "loss": 500.25,
    }
    rows += [duplicate_row] * (count // 3)
    rows += [
        {**_loss(rng), "periodid": 123, "loss": None, "lobname": name}
        for name in ("AUTO", "FRST")
    ]
    rng.shuffle(rows)
    return rows


def _perturb_losses(
    rng: Random, losses: list[dict], keep: tuple[str, ...] = ()
) -> list[dict]:
    """Return a copy with random rows dropped, modified and added, except for the lines of business in `keep`."""
    rows = [
        row for row in (_loss(rng) for _ in range(30)) if row["lobname"] not in keep
    ]
    for row in losses:
        delta = (
            0
            if row["lobname"] in keep
            else rng.choice([0] * 12 + [None, 1, -1, 1.25, -1.25, -300])
        )
        if delta is not None:
            rows.append(
                row if row["loss"] is None else {**row, "loss": row["loss"] + delta}
            )
    return rows


def _to_decimal(amount: float | None) -> Decimal | None:
    return None if amount is None else Decimal(f"{amount:.2f}")


def _make_expected_report(losses: list[dict]) -> list[dict]:
    """Build a report whose period loss table is unaggregated, to produce matching, mismatched and duplicate keys."""
    plt_fields = {"kind": "PLT", "report_level": "Lob", "perspective": "GU"}
    ep_row = {
        "kind": "EP",
        "report_level": "Portfolio",
        "perspective": "GR",
        "eptype": "AEP",
        "target": 2,
    }
    return [ep_row, *({**plt_fields, **row, "amount": row["loss"]} for row in losses)]


def _make_extract_lines(losses: list[dict]) -> list[str]:
    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "milliseconds")
        return "NULL" if value is None else str(value)

    lines = [
        ",".join(format_field(row[name]) for name in LOSS_EXTRACT)
        for row in losses
        if row["lobname"] == "AUTO"
    ]
    return lines + MALFORMED_EXTRACT_LINES


def _generate_location(rng: Random, line_no: int) -> dict:
    row = {
        "line_no": line_no,
        "locnum": rng.choice(
            [5, rng.randrange(65), rng.randrange(65), rng.randrange(400)]
        ),
        "accntnum": rng.choice([1, 1, 2, 3, 4, 5, 6, 7]),
        "locname": rng.choice(LOCATION_NAMES),
        "cntrycode": rng.choice(["XA", "XA", " xa", "XB"]),
        "zonecode": rng.choice(["Z1", "Z1", "Z2", "z2", ""]),
        "latitude": rng.choice([0.0, 999.0, 90.0, *(rng.uniform(-0.08, 0.08),) * 9]),
        "longitude": rng.choice([0.0, 180.0, -180.0, *(rng.uniform(-0.08, 0.08),) * 9]),
        "occtype": rng.choice(["dwelling", "commercial", 'it\'s "odd"']),
        "bldgclass": rng.choice(["masonry", "timber"]),
        "yearbuilt": rng.choice([0, 1950, 1990, 9999]),
        "numstories": rng.choice([0, 1, 2, 30]),
        "floorarea": rng.choice([-1.0, 0.0, 80.0, 900.0]),
        **{
            name: rng.choice([0.0, -1.0, *(abs(_amount(rng)),) * 8])
            for name in INSURED_VALUES
        },
    }
    return _inject_nulls(rng, row, never="line_no")


def _make_location_file_lines(locations: list[dict]) -> list[str]:
    header = "\t".join(name.upper() for name in LOCATION_FILE)
    lines = [
        "\t".join("" if row[name] is None else str(row[name]) for name in LOCATION_FILE)
        for row in locations
    ]
    return [header, *lines, header, *EDGE_CASE_LOCATION_LINES]


def _add_line_numbers(lines: list[str]) -> list[tuple[int, str]]:
    return [(2 * index + 1, line) for index, line in enumerate(lines)]


def _generate_changes(rng: Random) -> list[dict]:
    """Generate changes with out-of-order and tied timestamps, plus duplicates. About a third target one location."""
    changes = []
    for change_id in range(120):
        change = {
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"]
            ),
            "locnum": rng.choice([5, rng.randrange(65), rng.randrange(100)]),
            **{name: abs(_amount(rng)) for name in INSURED_VALUES},
        }
        changed_at = STORM + timedelta(days=rng.randrange(4))
        changes.append(
            {
                **_inject_nulls(rng, change, never=""),
                "change_id": change_id,
                "changed_at": changed_at,
            }
        )
    return changes + rng.choices(changes, k=25)
