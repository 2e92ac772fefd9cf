"""Schemas (column names and types) for input files and output tables."""

from __future__ import annotations

from collections.abc import Mapping

Layout = Mapping[str, str]

# Canonical loss schema used by the operators. Column names in input files are case-insensitive.
LOSS_ROW: Layout = {
    "periodid": "bigint",
    "eventid": "bigint",
    "eventdate": "timestamp",
    "lossdate": "timestamp",
    "loss": "double",
    "region": "string",
    "peril": "string",
    "weight": "double",
    "lobid": "bigint",
    "lobname": "string",
    "locationname": "string",
    "locationid": "bigint",
    "file_id": "bigint",
}

# Positional schema for a headerless loss extract.
LOSS_EXTRACT: Layout = {
    "lobname": "string",
    "lobid": "bigint",
    "eventid": "bigint",
    "periodid": "bigint",
    "weight": "double",
    "eventdate": "timestamp",
    "lossdate": "timestamp",
    "region": "string",
    "peril": "string",
    "loss": "double",
}

# Positional schema for a headerless extract of the maximum loss per period.
PERIOD_EXTRACT: Layout = {"periodid": "bigint", "loss": "double"}

# Insured values of building, contents and business interruption, for each peril.
EARTHQUAKE_VALUES = ("eqcv1val", "eqcv2val", "eqcv3val")
WIND_VALUES = ("wscv1val", "wscv2val", "wscv3val")
INSURED_VALUES: Layout = dict.fromkeys(EARTHQUAKE_VALUES + WIND_VALUES, "double")

# Required header columns for a location file, in their usual order.
LOCATION_FILE: Layout = {
    "locnum": "bigint",
    "accntnum": "bigint",
    "locname": "string",
    "cntrycode": "string",
    **INSURED_VALUES,
}

# Schemas for the six report tables.
REPORT_ID_TYPE = "decimal(38,0)"
LOB_LABELS: Layout = {"LobId": REPORT_ID_TYPE, "LobName": "string"}
EP_PORTFOLIO: Layout = {"EPType": "string", "Loss": "double", "ReturnPeriod": "double"}
EP_LOB: Layout = {**EP_PORTFOLIO, **LOB_LABELS}
STATS_PORTFOLIO: Layout = {"AAL": "double", "Std": "double", "CV": "double"}
STATS_LOB: Layout = {**STATS_PORTFOLIO, **LOB_LABELS}
PLT_PORTFOLIO: Layout = {
    "PeriodId": REPORT_ID_TYPE,
    "EventId": REPORT_ID_TYPE,
    "EventDate": "timestamp",
    "LossDate": "timestamp",
    "Loss": "double",
    "Region": "string",
    "Peril": "string",
    "Weight": "double",
}
PLT_LOB: Layout = {**PLT_PORTFOLIO, **LOB_LABELS}

# Report table schemas keyed by (kind, level).
REPORT_TABLES = {
    ("EP", "Lob"): EP_LOB,
    ("EP", "Portfolio"): EP_PORTFOLIO,
    ("PLT", "Lob"): PLT_LOB,
    ("PLT", "Portfolio"): PLT_PORTFOLIO,
    ("STATS", "Lob"): STATS_LOB,
    ("STATS", "Portfolio"): STATS_PORTFOLIO,
}

# Schema for an external system's single-table report export. Columns that do not apply to a row's report table are null.
LEAF_LABELS: Layout = {
    "kind": "string",
    "report_level": "string",
    "perspective": "string",
}
EXPORT_ROW: Layout = {
    **LEAF_LABELS,
    "eptype": "string",
    "target": "int",
    **{name.lower(): LOSS_ROW[name.lower()] for name in PLT_LOB if name != "Loss"},
    "amount": "double",
}

# Column type overrides for exceedance tables computed with decimal arithmetic.
EP_DECIMAL_AMOUNTS: Layout = {
    "Loss": "decimal(38,18)",
    "ReturnPeriod": "decimal(38,18)",
}


def to_ddl(schema: Layout) -> str:
    """Convert the schema to a DDL string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def lowercase_layout(schema: Layout) -> Layout:
    """Lowercase an output schema's column names to match those used by the operators."""
    return {name.lower(): data_type for name, data_type in schema.items()}


def get_loss_layout(*columns: str) -> Layout:
    """Return the loss schema restricted to the given columns."""
    return {name: LOSS_ROW[name] for name in columns}
