"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    source = generate_words(rng, 100)
    benchmark_item = generate_words(rng, 20)
    texts = {
        1: source[:48],
        2: source[:52],
        3: source[:53],
        4: generate_words(rng, 60) + benchmark_item,
        5: generate_words(rng, 60) + ["someone@mail.example"],
        **{doc_id: generate_words(rng, 60) for doc_id in range(10, 59)},
        59: generate_words(rng, 100_000),
    }
    docs = [
        (doc_id, " ".join(words)) for doc_id, words in texts.items()
    ] + EDGE_CASE_DOCUMENTS
    rows = [
        (doc_id, text, None, doc_id and f"s{doc_id % 3}", text and len(text) or None)
        for doc_id, text in docs
    ]
    frame(DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = frame("item_id long, text string", [(1, " ".join(benchmark_item))])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs_df, outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in STAGES.items():
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}

    clean_ids = {5, *range(10, 60)}
    assert set(outputs["quality_rules"]) == clean_ids | {2, 3, 4}
    assert set(outputs["near_copies"]) == clean_ids | {2, 4}
    assert (
        set(outputs["decontamination"])
        == set(outputs["personal_data"])
        == clean_ids | {2}
    )
    masked = outputs["personal_data"][5]
    assert masked.text.endswith(" [EMAIL]") and masked.n_chars == len(masked.text)
    assert all(
        row[:5] == outputs["personal_data"][doc_id]
        for doc_id, row in outputs["mixing"].items()
    )
    corpus_pipeline.main([data_dir, f"{tmp_path}/epoch"])
    assert_rows(spark.read.parquet(f"{tmp_path}/epoch"), docs_df)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, data_dir, name):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    result_columns = ("kept", "n_words", "component_id", "contaminated", "spans")
    docs_df = docs_df.withColumns(
        {column: F.create_map(F.lit(1), F.lit(2)) for column in result_columns}
    )
    result_df = STAGES[name](spark, docs_df, data_dir)
    assert_conflicting_columns_preserved(result_df)
    assert result_df.dtypes[: None if name != "mixing" else -2] == docs_df.dtypes
    assert STAGES[name](spark, docs_df.limit(0), data_dir).collect() == []
