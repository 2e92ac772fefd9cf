"""Populate the columns of a target table whose schema is known only from the database catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stormledger.functions.literals import create_literal_df
from stormledger.operators.tables import SchemaError, conform_to_schema

EXPOSURE_CURRENCY = "USD"
BLANK = " "
FALLBACK_DEFAULT = "0"

# Sentinel for a missing date in an exposure database.
UNSET_DATE = "9999-12-31 00:00:00"

# Columns of the two target tables that default to a currency, the sentinel date or a blank.
COVERAGE_CURRENCIES = ("VALUECUR", "LIMITCUR", "DEDUCTCUR", "NONRANKINGDEDUCTCUR")
DETAIL_DATES = ("STARTDATE", "COMPDATE", "YEARUPGRAD", "YEARSPNKLR")
DETAIL_CURRENCIES = (
    "SITELIMCUR",
    "SITEDEDCUR",
    "COMBINEDLIMCUR",
    "COMBINEDDEDCUR",
    "NONRANKINGSITEDEDCUR",
    "NONRANKINGCOMBINEDDEDCUR",
)
DETAIL_BLANKS = (
    "MMI_VERSION",
    "RMSCLASS",
    "ISOCLASS",
    "ATCCLASS",
    "FIRECLASS",
    "USERCLASS",
    "ATCOCC",
    "SICOCC",
    "ISOOCC",
    "IBCOCC",
    "USEROCC",
)

# Mapping from database catalog types to Spark types.
SPARK_TYPES = {
    "bigint": "bigint",
    **dict.fromkeys(("int", "integer", "smallint", "tinyint", "bit"), "int"),
    **dict.fromkeys(
        ("float", "double", "real", "decimal", "numeric", "money"), "double"
    ),
    **dict.fromkeys(("varchar", "nvarchar", "char", "nchar"), "string"),
    **dict.fromkeys(("datetime", "datetime2", "timestamp"), "timestamp_ntz"),
}

# The value a database converts FALLBACK_DEFAULT to in a date column.
EPOCH_DATE = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class FillRules:
    """Rules for populating the columns of one target table. The first matching rule below takes precedence.

    Foreign keys are omitted unless they are `generated` or `mapped`. Other columns without a rule default to 0.

    Attributes:
        table: Table name in the catalog.
        generated: ID columns, copied from the source column of the same name.
        mapped: Mapping from target column to source column.
        null: Columns set to null.
        blank: Columns set to a single space.
        zero: Columns set to 0.
        specific: Column-specific default values.
    """

    table: str
    generated: Sequence[str] = ()
    mapped: Mapping[str, str] = field(default_factory=dict)
    null: Sequence[str] = ()
    blank: Sequence[str] = ()
    zero: Sequence[str] = ()
    specific: Mapping[str, str | int] = field(default_factory=dict)

    def by_column(self) -> dict[str, tuple[str, str | None]]:
        """Map each configured column to its highest-precedence rule and its constant as a string, if any."""
        ascending_precedence = [
            {name: ("specific", str(value)) for name, value in self.specific.items()},
            dict.fromkeys(self.zero, ("zero", "0")),
            dict.fromkeys(self.blank, ("blank", BLANK)),
            dict.fromkeys(self.null, ("null", None)),
            dict.fromkeys(self.mapped, ("mapped", None)),
            dict.fromkeys(self.generated, ("generated", None)),
        ]
        return {
            name: fill for rule in ascending_precedence for name, fill in rule.items()
        }


def build_coverage_rules(
    peril: int = 1, currency: str = EXPOSURE_CURRENCY
) -> FillRules:
    """Build the fill rules for the coverage table."""
    return FillRules(
        "loccvg",
        generated=["LOCCVGID"],
        mapped={
            name: name.lower()
            for name in ("LOCID", "VALUEAMT", "LOSSTYPE", "LABELID", "COVGMODE")
        },
        specific={
            "PERIL": peril,
            "ISVALID": 1,
            "BIPOI": 12,
            **dict.fromkeys(COVERAGE_CURRENCIES, currency),
        },
    )


def build_earthquake_detail_rules(currency: str = EXPOSURE_CURRENCY) -> FillRules:
    """Build the fill rules for the earthquake-detail table."""
    return FillRules(
        "eqdet",
        generated=["EQDETID"],
        mapped={"LOCID": "locid"},
        blank=DETAIL_BLANKS,
        specific={
            "PCNTCOMPLT": 100,
            "ISVALID": 1,
            "DI": -1,
            **dict.fromkeys(DETAIL_DATES, UNSET_DATE),
            **dict.fromkeys(DETAIL_CURRENCIES, currency),
        },
    )


def with_constants(df: DataFrame, rules: FillRules) -> DataFrame:
    """Add the `specific` and `blank` constant columns, to preview a load without a catalog."""
    constants = {**rules.specific, **dict.fromkeys(rules.blank, BLANK)}
    data_cols = [name for name in df.columns if name != "shard"]
    return df.select(
        *data_cols,
        *(F.lit(value).alias(name.lower()) for name, value in constants.items()),
        "shard",
    )


def build_column_plan(
    columns: DataFrame, keys: DataFrame, table_rules: Sequence[FillRules]
) -> DataFrame:
    """Return the catalog columns of the given tables, each with its `fill_rule` and constant `fill_value`."""
    join_keys = ["table_name", "column_name"]
    rules_df = create_literal_df(
        columns.sparkSession,
        [
            (rules.table, name, *fill)
            for rules in table_rules
            for name, fill in rules.by_column().items()
        ],
        dict.fromkeys([*join_keys, "rule", "value"], "string"),
    )
    fk_flags_df = keys.groupBy(*join_keys).agg(
        F.bool_or(F.col("referenced_table").isNotNull()).alias("is_foreign")
    )
    fill_rule = (
        F.when(F.col("rule").isin("generated", "mapped"), F.col("rule"))
        .when(F.col("is_foreign"), "omitted")
        .otherwise(F.coalesce("rule", F.lit("default")))
    )
    fill_value = F.when(fill_rule == "default", FALLBACK_DEFAULT).when(
        fill_rule != "omitted", F.col("value")
    )
    return (
        columns.filter(F.col("table_name").isin([rules.table for rules in table_rules]))
        .join(rules_df, join_keys, "left")
        .join(fk_flags_df, join_keys, "left")
        .select(
            *join_keys,
            "ordinal_position",
            "data_type",
            fill_rule.alias("fill_rule"),
            fill_value.alias("fill_value"),
        )
    )


def fetch_column_plan(
    columns: DataFrame, keys: DataFrame, table_rules: Sequence[FillRules]
) -> dict[str, list[Row]]:
    """Collect `build_column_plan` by table, in catalog order. Raise `SchemaError` on an unknown table or type."""
    plan = build_column_plan(columns, keys, table_rules).collect()
    plans_by_table: dict[str, list[Row]] = {rules.table: [] for rules in table_rules}
    for column in sorted(
        plan, key=lambda column: (column.ordinal_position, column.column_name)
    ):
        if column.fill_rule != "omitted" and column.data_type not in SPARK_TYPES:
            raise SchemaError(
                f"{column.table_name}.{column.column_name} has the unknown type {column.data_type}"
            )
        plans_by_table[column.table_name].append(column)
    for table, table_plan in plans_by_table.items():
        if not table_plan:
            raise SchemaError(f"the catalog has no table {table}")
    return plans_by_table


def conform_to_target(
    df: DataFrame, rules: FillRules, plan: Sequence[Row]
) -> DataFrame:
    """Conform prepared rows to the columns and types in the table's plan, with `shard` as the last column.

    A mapped column whose source column is missing is omitted, so that the database populates it.
    """
    exprs, schema = {}, {}
    for column in plan:
        name = column.column_name
        source_col = rules.mapped.get(column.column_name, column.column_name.lower())
        is_from_source = column.fill_rule in ("generated", "mapped")
        if column.fill_rule == "omitted" or (
            is_from_source and source_col not in df.columns
        ):
            continue
        schema[name] = SPARK_TYPES[column.data_type]
        use_epoch_date = (
            schema[name] == "timestamp_ntz" and column.fill_value == FALLBACK_DEFAULT
        )
        exprs[name] = (
            source_col
            if is_from_source
            else F.lit(EPOCH_DATE if use_epoch_date else column.fill_value)
        )
    return conform_to_schema(
        df.select(*exprs.values(), "shard").toDF(*exprs, "shard"),
        {**schema, "shard": "bigint"},
    )
