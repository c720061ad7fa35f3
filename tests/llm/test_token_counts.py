import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapmart.llm import queries
from snapmart.llm.arrays import PackedTexts
from snapmart.llm.pre_tokens import PreTokenizer
from snapmart.llm.token_counts import count_tokens, pre_token_vocabulary
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assign_doc_ids,
    read_sample_rows,
)
from tests.support import assert_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t'a1!é  \x1c\x85😀²́\U0001e4d0\U00031350",
    "s",
    "re",
    "ll",
    "  ",
    "'S",
]
SPECIAL_TOKEN = "<|endoftext|>"

fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def compute_expected_counts(tokenizer, docs):
    def count_bytes_and_tokens(text):
        return len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False))

    return [(doc_id, *count_bytes_and_tokens(text or "")) for doc_id, text in docs]


@settings(max_examples=400)
@given(texts=st.lists(st.lists(fragments).map("".join)))
def test_pre_tokens_match_reference_tokenizer(tokenizer, texts):
    packed_pre_tokens, offsets = PreTokenizer(()).cut(
        PackedTexts.of(pa.array(texts, pa.string()))
    )
    pre_tokens = packed_pre_tokens.column().cast(pa.string()).to_pylist()
    for n, text in enumerate(texts):
        expected = [
            text[start:end]
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pre_tokens[offsets[n] : offsets[n + 1]] == expected


@pytest.mark.parametrize("broadcast_rows", [0, 20, 1_000_000])
def test_counts_match_tokenizer_for_any_broadcast_size(
    frame, tokenizer, tokenizer_file, broadcast_rows
):
    rng = random.Random(broadcast_rows)
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, SPECIAL_TOKEN], k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts += [
        "<|endof",
        "text|>",
        SPECIAL_TOKEN * 2,
        "long text " * 100_000,
        "x" * 5000,
    ]
    docs = assign_doc_ids(texts) + EDGE_CASE_DOCUMENTS
    result = count_tokens(frame(DOCUMENT_SCHEMA, docs), tokenizer_file, broadcast_rows)
    assert_rows(result.drop("text"), compute_expected_counts(tokenizer, docs))


def test_vocabulary_has_one_row_per_distinct_pre_token(frame, tokenizer_file):
    docs = frame(DOCUMENT_SCHEMA, [(1, "a zzxq zzxq"), (2, "a zzxq")]).repartition(2)
    assert_rows(
        pre_token_vocabulary(docs, tokenizer_file), [("a", 2, 1), (" zzxq", 3, 3)]
    )


def test_rejects_non_byte_level_tokenizers(frame):
    unsupported_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(frame(DOCUMENT_SCHEMA, []), unsupported_file)


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = compute_expected_counts(
        tokenizer, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in expected],
    )
