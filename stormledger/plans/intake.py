"""Jobs that profile and validate incoming loss files before a report is built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.amounts import total
from stormledger.functions.casts import can_cast_fail, cast_or_null
from stormledger.functions.literals import create_literal_df
from stormledger.layouts import (
    LOSS_ROW,
    PLT_LOB,
    REPORT_ID_TYPE,
    get_loss_layout,
    lowercase_layout,
    quoted,
)
from stormledger.operators.lobs import filter_known_lobs, lob_id
from stormledger.operators.losses import with_millisecond_dates
from stormledger.operators.tables import (
    conform_to_schema,
    matching_condition_names,
    union_tagged,
    union_merging_schemas,
)
from stormledger.operators.validation import summarize_files, build_loss_row_checks
from stormledger.plans.report_tables import LOB_PLT_COLUMNS
from stormledger.session import map_concurrently
from stormledger.settings import STANDARD_LOBS, STANDARD_RUN, Lobs, Simulation
from stormledger.sources.loss_files import (
    read_losses,
    read_perspectives,
    require_readable,
)
from stormledger.sources.parquet import (
    MILLISECONDS,
    ParquetSource,
    SchemaGroup,
    read_parquet,
    save_table,
    list_schema_groups,
    write_parquet,
)

ANY_PROBLEM = "any_problem"


def summarize_input_files(
    spark: SparkSession, sources: Mapping[str, ParquetSource]
) -> DataFrame:
    """Union the inputs of all perspectives and return summary statistics for each file."""
    loss_dfs = read_perspectives(spark, sources, [*LOB_PLT_COLUMNS, "file_id"])
    return summarize_files(union_tagged(loss_dfs, "perspective"), ["perspective"])


def read_with_report_schema(spark: SparkSession, source: ParquetSource) -> DataFrame:
    """Read all rows as `file_id` plus the ten report columns, regardless of each file's column types and order.

    Dates are truncated to milliseconds. An ID or amount that does not fit the report's type fails the job.
    """
    schema = {**get_loss_layout("file_id"), **lowercase_layout(PLT_LOB)}
    return with_millisecond_dates(read_losses(spark, source, schema, layout=schema))


def find_invalid_values(
    spark: SparkSession, source: ParquetSource, keys: Sequence[str] = ()
) -> DataFrame:
    """Find all stored values that would fail a report: fractional IDs, non-numeric amounts or invalid timestamps.

    A report fails on the first invalid value; this lists them all in one pass, so a delivery only needs to be sent
    back once. Each result has the `file_name`, zero-based `row_index` within that file, the row's `keys`,
    `column_name`, `stored_type` and `value`. Columns whose stored type always casts safely are not read.
    """

    def find_invalid_in_group(group: SchemaGroup) -> DataFrame:
        df = group.read(spark)
        struct_exprs = [
            "named_struct('column_name', '', 'stored_type', '', 'value', NULL)"
        ]
        for field in (
            field for field in df.schema if field.name.lower() in LOB_PLT_COLUMNS
        ):
            name = field.name.lower()
            value = quoted(field.name)
            require_readable(name, field.dataType, LOSS_ROW[name])
            if can_cast_fail(field.dataType, LOSS_ROW[name]):
                invalid_expr = f"IF({cast_or_null(value, field.dataType, LOSS_ROW[name])} IS NULL, string({value}), NULL)"
                labels = f"'column_name', '{name}', 'stored_type', '{group.stored_types[name]}'"
                struct_exprs.append(f"named_struct({labels}, 'value', {invalid_expr})")
        id_cols = "_metadata.file_name", "_metadata.row_index", *map(quoted, keys)
        exploded_df = df.selectExpr(
            *id_cols, f"inline(array({', '.join(struct_exprs)}))"
        )
        return exploded_df.withColumn("value", F.col("value").cast("string")).filter(
            F.col("value").isNotNull()
        )

    return union_merging_schemas(
        list(
            map(
                find_invalid_in_group,
                list_schema_groups(spark, source, [*LOB_PLT_COLUMNS, *keys]),
            )
        )
    )


def validate_losses(
    spark: SparkSession,
    sources: Mapping[str, ParquetSource],
    output: str,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Split loss rows into valid and invalid, and return the row count and total loss for each problem.

    Invalid rows are written unchanged to `quarantine/<perspective>`, once each, with an array of their `problems`.
    Valid rows are cast to the report types and written to `sound/<perspective>`, ready for use as report input.
    """
    checks = build_loss_row_checks(simulation, lobs)
    loss_dfs = {
        name: read_losses(spark, source, LOB_PLT_COLUMNS, optional=LOSS_ROW)
        for name, source in sources.items()
    }
    is_invalid = F.greatest(*checks.values())

    def split_and_write(perspective: str) -> DataFrame:
        df = loss_dfs[perspective]
        extra_schema = get_loss_layout(
            *(name for name in df.columns if name not in LOB_PLT_COLUMNS)
        )
        schema = {
            **PLT_LOB,
            **{
                name: REPORT_ID_TYPE if dtype == "bigint" else dtype
                for name, dtype in extra_schema.items()
            },
        }
        write_parquet(
            conform_to_schema(df.filter(~is_invalid), schema),
            f"{output}/sound/{perspective}",
            unit=MILLISECONDS,
        )
        invalid_df = df.filter(is_invalid).withColumn(
            "problems", matching_condition_names(checks)
        )
        return save_table(invalid_df, f"{output}/quarantine/{perspective}").select(
            "loss", "problems"
        )

    invalid_dfs = dict(
        zip(loss_dfs, map_concurrently(spark, split_and_write, loss_dfs))
    )
    problem = F.explode(F.array_append("problems", ANY_PROBLEM)).alias("problem")
    stats_df = (
        union_tagged(invalid_dfs, "perspective")
        .select("perspective", problem, "loss")
        .groupBy("perspective", "problem")
        .agg(F.count("*").alias("row_count"), total("loss").alias("loss_total"))
    )
    key_schema = {"perspective": "string", "problem": "string"}
    all_keys_df = create_literal_df(
        spark, product(sources, [*checks, ANY_PROBLEM]), key_schema
    )
    return all_keys_df.join(stats_df, list(key_schema), "left").fillna(0)


def split_by_lob(
    spark: SparkSession, source: ParquetSource, output: str, lobs: Lobs = STANDARD_LOBS
) -> DataFrame:
    """Write each known LOB's rows unchanged to a `lob=<name>` partition, and return statistics per LOB.

    The write needs no shuffle, so a skewed LOB is written by as many tasks as read it.
    """
    df = read_parquet(spark, source, ["lobname", "periodid", "loss"], in_utc=False)
    saved_df = save_table(
        filter_known_lobs(df, lobs).withColumn("lob", F.col("lobname")), output, ["lob"]
    )
    stats_df = saved_df.groupBy(F.col("lobname").alias("lobname")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("periodid").alias("period_count"),
        F.sum("loss").cast("double").alias("total_loss"),
    )
    return stats_df.select(
        "lobname",
        lob_id(lobs).alias("lobid"),
        "row_count",
        "period_count",
        "total_loss",
    )
