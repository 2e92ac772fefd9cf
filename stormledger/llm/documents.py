"""Helpers for adding results to a documents DataFrame that may have arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import lookup
from stormledger.operators.tables import make_unique_column_name


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def identity() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of how they are used downstream."""
    struct_col = make_unique_column_name(df, "result")
    # The optimiser inlines a projected expression into every filter on it, but never a generator such as `explode`.
    with_struct = df.withColumn(struct_col, F.explode(F.array(struct_expr)))
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join findings, one (`identity`, value) row per identity, as `output_col`. Unmatched documents get null.

    The documents are not shuffled as long as the findings are small enough to broadcast.
    """
    join_key = make_unique_column_name(docs, f"{output_col}_identity")
    return lookup(
        docs.withColumn(join_key, identity()),
        findings.toDF(join_key, output_col),
        join_key,
        "left",
    ).drop(join_key)


def without(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the documents whose `identity` is not in `identities` (an anti join)."""
    flag_col = make_unique_column_name(docs, "listed")
    flagged = join_findings(
        docs, identities.distinct().withColumn("listed", F.lit(True)), flag_col
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column, preserving nulls. If `n_chars` exists, update it wherever the text changed."""
    new_text_col = make_unique_column_name(docs, "new_text")
    with_new_text = docs.withColumn(new_text_col, F.explode(F.array(text)))
    is_changed = F.col(new_text_col) != F.col("text")
    updates = {"text": F.when(is_changed, F.col(new_text_col)).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(new_text_col).try_cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_changed, length).otherwise(F.col("n_chars"))
    return with_new_text.withColumns(updates).drop(new_text_col)
