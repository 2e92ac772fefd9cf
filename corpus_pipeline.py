"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the directory of standard tables.
Null text is treated as empty, empty input produces empty output, and extra columns are passed through.
An input column whose name collides with one added by the mixing stage is prefixed with `input_`.
See the operators in `stormledger.llm` for details.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm.decontamination import drop_contaminated
from stormledger.llm.importance import fit_to_labels, keep_resampled
from stormledger.llm.mixing import mix_sources, tempered_mixture
from stormledger.llm.personal_data import redact_personal_data
from stormledger.llm.queries import read_table
from stormledger.llm.simhash import drop_near_duplicates
from stormledger.session import build_session
from stormledger.workspace import new_work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and resample towards those labelled good. With no good text, keep all non-blank rows."""
    return keep_resampled(
        docs, fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Repeated rows and texts with no words are also deduplicated."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped."""
    return redact_personal_data(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by temperature-scaled weight, ordered by position. Oversample small sources so no document is dropped."""
    return mix_sources(docs, tempered_mixture(docs)).orderBy("position")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("pii", hide_personal_data),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, writing stage outputs to the shared work directory."""
    return run_stages(spark, sf_dir, new_work_path(spark, "corpus"))


def run_stages(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Run each stage, write its result as Parquet to `output/<stage name>`, and read it back for the next stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, tables)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    run_stages(build_session(), **vars(parser.parse_args()))
