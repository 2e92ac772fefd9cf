"""Tests for the built-in corpus queries, compared against brute force on the standard tables."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from stormledger.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256_hex, listed
from tests.support import data_dir, run_sql, collect_tuples


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return table(folder, "documents", "doc_id", "text")


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_leading_columns(df, expected_schema: str) -> list[tuple]:
    columns = [tuple(column.split()) for column in expected_schema.split(", ")]
    assert df.dtypes[: len(columns)] == columns
    return sorted(row[: len(columns)] for row in df.collect())


def test_benchmark_decontamination(spark, folder, docs):
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(items),
            sha256_hex(",".join(sorted(map(str, items)))),
            bool(spans),
        )
        for doc_id, n_words, spans, items in brute_force.contamination(
            docs, table(folder, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_leading_columns(
        queries.benchmark_decontamination(spark, folder), schema
    ) == sorted(expected)
    assert sorted(
        collect_tuples(run_sql(queries_sql.BENCHMARK_DECONTAMINATION, folder))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query, find, kinds",
    [
        (
            queries.secret_spans,
            brute_force.pattern_secrets,
            ["assign", "access", "hex"],
        ),
        (
            queries.personal_data_spans,
            brute_force.plain_personal_data,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, folder, docs, query, find, kinds):
    result_df = query(spark, folder)
    count_columns = [(f"n_{kind}", "bigint") for kind in kinds]
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        *count_columns,
        ("base_sha256", "string"),
        ("spans", "string"),
    ]
    rows = {row.doc_id: row for row in result_df.collect()}
    assert len(rows) == len(docs) and any(row.spans for row in rows.values())
    for doc_id, text in docs:
        spans = find(text)
        counts_by_kind = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert rows[doc_id][1:-1] == (*counts_by_kind, sha256_hex(listed(spans)))
        assert {listed([span]) for span in spans} <= set(rows[doc_id].spans.split(","))
        assert re.search("[0-9@]", text) or not rows[doc_id].spans


def test_suffix_array_dedup(spark, folder, docs):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    deduplicated = brute_force.remove_duplicate_substrings(docs)
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, size, spans, kept_bytes in deduplicated
    ]
    assert collect_leading_columns(
        queries.suffix_array_dedup(spark, folder), schema
    ) == sorted(expected)


def test_substring_dedup(spark, folder, docs):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    expected = [
        (*counts, sha256_hex(" ".join(kept_words)))
        for *counts, kept_words in brute_force.remove_duplicate_passages(docs)
    ]
    assert collect_leading_columns(
        queries.substring_dedup(spark, folder), schema
    ) == sorted(expected)
    assert sorted(
        collect_tuples(run_sql(queries_sql.SUBSTRING_DEDUP, folder))
    ) == sorted(expected)


def test_quality_rules(spark, folder, docs):
    rows = {row.doc_id: row for row in queries.quality_rules(spark, folder).collect()}
    for doc_id, text in docs:
        counts, row = brute_force.compute_repetition_counts(text, []), rows[doc_id]
        assert all(row[name] == counts[name] for name in counts.keys() & row.asDict())
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled = [
        (rows[doc_id], quality)
        for doc_id, quality in table(folder, "labels", "doc_id", "quality")
    ]
    label_matches = [
        row.kept == quality for row, quality in labelled if not row.base_failed
    ]
    assert sum(label_matches) > 0.93 * len(label_matches)


def test_quality_classifier(spark, folder, docs):
    predictions = dict(
        queries.quality_classifier(spark, folder).select("doc_id", "kept").collect()
    )
    label_matches = [
        predictions[doc_id] == quality
        for doc_id, quality in table(folder, "labels", "doc_id", "quality")
    ]
    assert len(predictions) == len(docs) and sum(label_matches) > 0.97 * len(
        label_matches
    )


def test_simhash_near_dedup(spark, folder, docs):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.find_near_duplicates(docs)
    ]
    assert collect_leading_columns(
        queries.simhash_near_dedup(spark, folder), schema
    ) == sorted(expected)


def test_source_mixing(spark, folder, docs):
    stream = queries.source_mixing(spark, folder).collect()
    assert [row.position for row in stream] == list(range(len(stream)))
    assert {row.doc_id for row in stream} == {doc_id for doc_id, _ in docs}
    assert all(row.release <= row.slot < row.deadline for row in stream)


def test_html_extraction(spark, folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = table(folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    schema = "page_id bigint, url string, text string, n_chars bigint"
    assert collect_leading_columns(
        queries.html_extraction(spark, folder), schema
    ) == sorted(expected)


def test_nearest_neighbours(spark):
    folder = data_dir("sf0.1")
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    actual = collect_leading_columns(queries.nearest_neighbours(spark, folder), schema)
    exact = sorted(
        collect_tuples(run_sql(queries_sql.EXACT_NEAREST_NEIGHBOURS, folder))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert sum(
        actual_row == pytest.approx(exact_row, abs=1e-12)
        for actual_row, exact_row in zip(actual, exact)
    ) >= 0.98 * len(exact)


def test_centroid_clustering(spark, folder):
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    actual = collect_leading_columns(queries.centroid_clustering(spark, folder), schema)
    assert actual == sorted(
        collect_tuples(run_sql(queries_sql.CENTROID_CLUSTERING, folder))
    )
    expected, _ = brute_force.kmeans(
        table(folder, "embeddings", "vec_id", "embedding"), 8, 10, 1024, 3
    )
    assert [row[:3] for row in actual] == sorted(expected)


def test_target_resampling(spark, folder, docs):
    schema = (
        "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint"
    )
    expected = sorted(
        brute_force.rank_by_importance(
            docs, table(folder, "benchmark", "item_id", "text")
        )
    )
    assert (
        collect_leading_columns(queries.target_resampling(spark, folder), schema)
        == expected
    )
    assert (
        sorted(collect_tuples(run_sql(queries_sql.TARGET_RESAMPLING, folder)))
        == expected
    )


@pytest.mark.parametrize(
    "query", [queries.nearest_neighbours, queries.centroid_clustering]
)
def test_empty_embeddings_table_returns_no_rows(spark, folder, tmp_path, query):
    pq.write_table(
        pq.read_table(f"{folder}/embeddings.parquet").slice(0, 0),
        tmp_path / "embeddings.parquet",
    )
    assert query(spark, str(tmp_path)).collect() == []
