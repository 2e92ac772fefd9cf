"""End-to-end pipeline tests on a corpus with a test case injected for each stage. All data is synthetic."""

from __future__ import annotations

from itertools import cycle
from random import Random

import pytest

import corpus_pipeline
from stormledger.llm.queries import read_table
from tests.llm.corpus import (
    REPETITIVE_DOC_ID,
    assert_same_nested_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import write_parquet_file

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
EXTRA_COLUMNS = dict.fromkeys(
    ["identity", "hits", "kept", "fingerprint", "rank", "Release", "position", "epoch"],
    "string",
)


def write_corpus(
    folder, texts: list[tuple], labels: list[tuple], benchmark_items: list[str]
) -> str:
    sources = cycle([None, "a", "b", "b"])
    rows = [
        (doc_id, text, None, next(sources), len(text or ""), *EXTRA_COLUMNS)
        for doc_id, text in texts
    ]
    write_parquet_file(
        folder / "documents.parquet", rows, DOCUMENT_SCHEMA | EXTRA_COLUMNS
    )
    write_parquet_file(
        folder / "labels.parquet", labels, {"doc_id": "bigint", "quality": "int"}
    )
    write_parquet_file(
        folder / "benchmark.parquet",
        enumerate(benchmark_items),
        {"item_id": "bigint", "text": "string"},
    )
    return str(folder)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    rng = Random(12)
    clean_rows = [(n, generate_text(rng, 300)) for n in range(100, 220)]
    question = generate_text(rng, 25)
    corrupted_rows = [
        (n, generate_text(rng, 200).replace(" ", "### ")) for n in range(300, 330)
    ]
    pii_text = f"{generate_text(rng, 100)} jo [at] example.com"
    injected_rows = [
        (400, clean_rows[0][1]),
        (401, clean_rows[1][1].replace(" ", "\n")),
        (402, f"{generate_text(rng, 80)} {question}"),
    ]
    texts = [
        *make_edge_case_documents(5000),
        *clean_rows,
        *corrupted_rows,
        *injected_rows,
        (403, pii_text),
    ]
    labels = [(n, int(n < 300)) for n, _ in clean_rows[::2] + corrupted_rows[::2]]
    folder = write_corpus(tmp_path, texts, labels, [question])

    docs = read_table(spark, folder, "documents")
    removed_by_stage = [
        [1, 2, 3, None, REPETITIVE_DOC_ID, *(n for n, _ in corrupted_rows)],
        [6, 400, 401],
        [402],
        [],
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}.parquet")
        previous_docs, docs = docs, read_table(spark, folder, name)
        assert docs.schema == previous_docs.schema
        assert_same_nested_rows(
            [*docs.select("doc_id").collect(), *zip(removed_ids)],
            previous_docs.select("doc_id").collect(),
        )
    redacted = pii_text.replace("jo [at] example.com", "[EMAIL]")
    assert_same_nested_rows(
        docs.exceptAll(previous_docs).select("text", "n_chars").collect(),
        [(redacted, len(redacted))],
    )

    stream = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {(row.input_Release, row.input_position) for row in stream} == {
        ("Release", "position")
    }
    assert [row.position for row in stream] == list(range(len(stream)))
    assert_same_nested_rows(
        [row[: len(docs.columns)] for row in stream if row.epoch == 0], docs.collect()
    )


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, None), (2, "Alone")]])
def test_pipeline_handles_corpus_without_labels_or_text(spark, tmp_path, texts):
    stream = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, [], []))
    assert_same_nested_rows(
        stream.filter("epoch = 0").select("doc_id", "text").collect(), texts[1:]
    )
