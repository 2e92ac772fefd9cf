"""Small test corpora. All texts, keys and personal data are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Document
from tests.support import table

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "identity hash start words window hits hits_identity listed listed_identity is_first result new_text count row "
    "fingerprint first order key lane draw cell place before rank repeat turn token log_weight _salt a.b `c` "
    "shard node task dimensions query_id score cluster weight bucket row_no"
).split()

# The id of the edge-case document that repeats a single word.
REPETITIVE_DOC_ID = 2**63 - 2


def generate_text(rng: Random, n_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "és",
        "vor",
        "an",
        "the",
        "sch",
        "ing",
        "ña",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[Document]:
    """Return documents with null, empty and very long texts, duplicate rows, and null, duplicate and extreme ids."""
    rng = Random(3)
    passage = generate_text(rng, 70)
    other_passage = generate_text(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, f"{generate_text(rng, 9)} {passage}"),
        (5, f"{other_passage}\n\n{passage} 😀 end\u0000"),
        *[(6, f"É {generate_text(rng, 60)}\r\n")] * 2,
        (None, f"{passage}\n{other_passage}"),
        (None, None),
        (-(2**63), "a" * 3000),
        (REPETITIVE_DOC_ID, "ab " * 1000 + "a" * 70),
        (7, f"{generate_text(rng, long_doc_words)} {other_passage}"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, {"doc_id": "bigint", "text": "string"})


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "notes": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_columns_preserved(result_df: DataFrame, original_df: DataFrame) -> None:
    assert result_df.dtypes[: len(original_df.columns)] == original_df.dtypes
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in CONFLICTING_COLUMN_NAMES
    )


def assert_same_nested_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal, including nested values, ignoring row order."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    assert Counter(map(to_hashable, actual)) == Counter(map(to_hashable, expected))
