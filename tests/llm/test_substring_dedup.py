import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm import queries
from snapmart.llm.arrays import mix64
from snapmart.llm.recompression import Grammar
from snapmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assign_doc_ids,
    generate_words,
    generate_repetitive_corpus,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows

phrases = st.tuples(st.lists(st.integers(0, 5), max_size=45), st.integers(1, 4))
sequences = st.lists(phrases, max_size=6).map(
    lambda parts: sum((p * n for p, n in parts), [])
)


def brute_force(docs, window=35):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in docs for ngram in extract_ngrams(split_words(text))
    )
    for doc_id, text in docs:
        words = split_words(text)
        removal_mask = bytearray(len(words))
        for start, ngram in enumerate(extract_ngrams(words)):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = b"\1" * window
        yield doc_id, len(words), sum(removal_mask), [
            w for w, is_removed in zip(words, removal_mask) if not is_removed
        ]


def collect_results(df):
    return [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text))
        for r in df.collect()
    ]


@settings(max_examples=200)
@given(sequences, st.sampled_from([1, 2, 5, 12, 35]))
def test_signatures_identify_window_contents_and_equal_windows_share_anchors(
    tokens, window
):
    grammar = Grammar(mix64(np.array(tokens, np.uint64)))
    starts = np.arange(max(len(tokens) - window + 1, 0))
    ngrams = [tuple(tokens[start : start + window]) for start in starts]
    signatures = list(zip(*grammar.signatures(starts, starts + window)))
    assert len(set(ngrams)) == len(set(signatures)) == len(set(zip(ngrams, signatures)))

    anchor_indices, lows, highs = grammar.anchors(starts, window)
    contexts = [
        (lows[n] - start, highs[n] - start) if n >= 0 else None
        for start, n in zip(starts, anchor_indices)
    ]
    assert len(set(ngrams)) == len(set(zip(ngrams, contexts)))
    assert all(0 <= low < high <= window for low, high in filter(None, contexts))


@pytest.mark.parametrize("window", [35, 6, 1])
def test_matches_brute_force_on_repetitive_and_edge_case_texts(
    frame, as_if_large, window
):
    docs = generate_repetitive_corpus(window) + EDGE_CASE_DOCUMENTS
    docs += [docs[0], (None, docs[1][1]), (docs[2][0], docs[3][1])]
    result = remove_repeated_passages(
        frame(DOCUMENT_SCHEMA, docs).repartition(3), window
    )
    assert_rows(collect_results(result), brute_force(docs, window))


def test_removes_both_occurrences_in_long_text(frame):
    passage = generate_words(random.Random(2), 20_000)
    docs = assign_doc_ids(
        [passage + generate_words(random.Random(3), 80_000) + passage, ["a"] * 50_000]
    )
    assert_rows(
        collect_results(remove_repeated_passages(frame(DOCUMENT_SCHEMA, docs))),
        brute_force(docs),
    )


def test_preserves_whitespace_in_kept_text(frame):
    docs = [(1, " one\n\ntwo\tx y z end\n"), (2, "x  y\nz"), (3, " untouched  text ")]
    assert_rows(
        remove_repeated_passages(frame(DOCUMENT_SCHEMA, docs), 3).select(
            "kept_text", "removed_spans"
        ),
        [("one\n\ntwo\tend\n", [(2, 5)]), ("", [(0, 3)]), (" untouched  text ", [])],
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in brute_force(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)
