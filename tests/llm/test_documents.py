"""Contract tests for all document operators: empty input and column passthrough."""

import os

import pytest
from pyspark.sql import functions as F

from snapmart.llm import queries
from snapmart.llm.decontamination import find_contamination
from snapmart.llm.jaccard import near_copy_groups
from snapmart.llm.mixing import mix_sources
from snapmart.llm.pii import find_personal_data
from snapmart.llm.quality import judge_documents
from snapmart.llm.substring_dedup import remove_repeated_passages
from snapmart.llm.suffix_dedup import remove_repeated_bytes
from snapmart.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"

OPERATORS = {
    "copy": lambda docs_df: mix_sources(docs_df, epochs=5),
    "component_id": near_copy_groups,
    "n_tokens": lambda docs_df: count_tokens(
        docs_df, os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER)
    ),
    "spans": find_personal_data,
    "contaminated": lambda docs_df: find_contamination(
        docs_df, docs_df.selectExpr("1 item_id", "text")
    ),
    "n_bytes": remove_repeated_bytes,
    "kept": judge_documents,
    "n_words": remove_repeated_passages,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_result_column(
    frame, as_if_large, result
):
    docs_df = with_conflicting_columns(
        frame(DOCUMENT_WITH_SOURCE_SCHEMA, EDGE_CASE_DOCUMENTS)
    ).withColumn(result, F.lit("mine"))
    output_df = OPERATORS[result](docs_df)
    assert_conflicting_columns_preserved(output_df)
    assert dict(output_df.dtypes)[result] != "string"


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(frame, result):
    output_df = OPERATORS[result](frame(DOCUMENT_WITH_SOURCE_SCHEMA, []))
    assert result in output_df.columns and output_df.collect() == []
