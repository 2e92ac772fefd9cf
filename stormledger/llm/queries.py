"""Queries that run each operator with default settings on a folder of standard tables, one output row per document.

Long values are reported as SHA-256 digests, so that two runs or two systems can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.literals import typed_literal
from stormledger.llm import personal_data, secret_scan
from stormledger.llm.clustering import cluster_vectors
from stormledger.llm.decontamination import find_contamination
from stormledger.llm.html_extraction import (
    extract_main_text,
    train_page_model,
    build_training_pages,
)
from stormledger.llm.importance import fit_to_labels, resample
from stormledger.llm.mixing import mix_sources, tempered_mixture
from stormledger.llm.neighbours import build_index, search_index
from stormledger.llm.repetition import apply_quality_rules
from stormledger.llm.simhash import find_near_duplicate_groups
from stormledger.llm.substring_dedup import remove_repeated_passages
from stormledger.llm.suffix_dedup import remove_earlier_strings
from stormledger.llm.target_sampling import resample_by_importance, fit_target_model


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("items")).alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report all secret spans in each document, with counts and a digest of the pattern-matched ones."""
    spans = F.col("secrets")
    pattern_spans = F.filter(
        spans, lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    scanned_df = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return scanned_df.select(
        "doc_id",
        *_span_report_columns(spans, pattern_spans, secret_scan.SECRET_PATTERNS),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise the remaining text."""
    return remove_earlier_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarise each document's remaining words."""
    normalised_text = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics, its failed rules, and whether it passes the quality filter."""
    quality_df = apply_quality_rules(read_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of the unobfuscated ones."""
    spans = F.col("personal_data")
    unobfuscated_spans = F.filter(spans, lambda span: ~span["disguised"])
    pii_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return pii_df.select(
        "doc_id",
        *_span_report_columns(spans, unobfuscated_spans, personal_data.PII_KINDS),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight, with those labelled good as the target, and whether it is sampled."""
    docs = read_table(spark, folder, "documents")
    return resample(docs, fit_to_labels(docs, read_table(spark, folder, "labels")))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave documents so that source proportions follow the temperature-scaled weights throughout."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_mixture(docs)).orderBy("position")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Train an extraction model and use it to extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(
        pages, train_page_model(build_training_pages(pages))
    ).select("page_id", "url", "text", "n_chars")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest other embeddings by cosine similarity."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with per-cluster and total inertia and a centroid digest."""
    assignments, centroids, _ = cluster_vectors(read_table(spark, folder, "embeddings"))
    inertia_by_cluster = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(28,0)")))
        .collect()
    )
    inertias = typed_literal(
        [str(inertia_by_cluster.get(cluster, 0)) for cluster in range(len(centroids))],
        "array<string>",
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.withColumns(
        {
            "cluster_inertia": F.get(inertias.try_cast("array<bigint>"), "cluster"),
            "inertia": F.lit(str(sum(map(int, inertia_by_cluster.values())))).try_cast(
                "bigint"
            ),
            "centroid_sha256": F.get(
                typed_literal(digests, "array<string>"), "cluster"
            ),
        }
    )


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight, with the benchmark as the target, and its rank if in the 25% sample."""
    docs = read_table(spark, folder, "documents")
    return resample_by_importance(
        docs, fit_target_model(read_table(spark, folder, "benchmark"), docs)
    ).drop("n_words")


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def serialise(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return _count(F.filter(base_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return [
        *map(count_kind, kinds),
        F.sha2(serialise(base_spans), 256).alias("base_sha256"),
        serialise(spans).alias("spans"),
    ]
