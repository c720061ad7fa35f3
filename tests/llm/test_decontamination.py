import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm import queries
from snapmart.llm.decontamination import (
    OverlapRule,
    find_contamination,
    remove_contaminated,
)
from snapmart.llm.suffix_search import SENTINEL, search, build_suffix_array
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
)
from tests.support import assert_rows, count_shuffles

BENCHMARK_SCHEMA = "item_id long, text string"
symbol_sequences = st.lists(st.integers(SENTINEL, 2), max_size=60).map(
    lambda symbols: [*symbols, SENTINEL]
)


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(docs, items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[pos : pos + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in ngram_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= ngram_index[words[pos : pos + length]] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, matched_ids)
        ), contaminated


@settings(max_examples=200)
@given(symbol_sequences, symbol_sequences)
def test_search_finds_all_occurrences_of_every_prefix(text, patterns):
    suffix_array = build_suffix_array(np.array(text))
    matches = {
        (length, start, pos)
        for length, *columns in search(np.array(text), suffix_array, np.array(patterns))
        for start, low, high in zip(*columns)
        for pos in suffix_array[low:high]
    }
    assert matches == {
        (length, start, pos)
        for start in range(len(patterns))
        for length in range(1, patterns.index(SENTINEL, start) - start + 1)
        for pos in range(len(text))
        if text[pos : pos + length] == patterns[start : start + length]
    }


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(shard_bytes=900, benchmark_bytes=900)]
)
def test_matches_brute_force_regardless_of_sharding(frame, rule):
    rng = random.Random(0)
    passages = [
        generate_words(rng, length, 30) for length in (1, 4, 12, 13, 14, 40, 60)
    ] + [["a"] * 20]
    items = [(i * 5, " ".join(words)) for i, words in enumerate(passages)]
    items += [items[3], (99, items[5][1]), (None, "Repeated, ROW!")]
    items += [(7, None), (8, "?!"), (9, "漢字")]
    texts = [
        generate_words(rng, rng.randrange(300), 40)
        + words[rng.randrange(3) :]
        + generate_words(rng, 3)
        for words in passages * 6
    ]
    texts += [
        passages[5][:8],
        passages[5][8:20],
        "-".join(passages[4]).upper(),
        ["a"] * 90_000,
    ]
    docs = assign_doc_ids(texts) + EDGE_CASE_DOCUMENTS
    result_df = find_contamination(
        frame(DOCUMENT_SCHEMA, docs), frame(BENCHMARK_SCHEMA, items), rule
    )
    assert_rows(result_df.drop("text", "longest_match"), brute_force(docs, items))


def test_flags_five_percent_overlap_and_locates_longest_match(frame):
    rng = random.Random(1)
    item = generate_words(rng, 30)
    texts = [generate_words(rng, length) + item[:13] for length in (247, 248)]
    texts += [item[:14] + ["x"] + item, "x"]
    docs_df = frame(DOCUMENT_SCHEMA, assign_doc_ids(texts))
    benchmark_df = frame(BENCHMARK_SCHEMA, assign_doc_ids([item]))
    result_df = find_contamination(docs_df, benchmark_df)
    assert_rows(
        result_df.select("doc_id", "contaminated", "longest_match"),
        [
            (0, True, (13, 247)),
            (1, False, (13, 248)),
            (2, True, (30, 15)),
            (3, False, None),
        ],
    )
    assert count_shuffles(result_df) == 0
    assert_rows(
        remove_contaminated(docs_df, benchmark_df).select("doc_id"), [(1,), (3,)]
    )


def test_long_benchmark_item_is_matched_in_full(frame):
    item = generate_words(random.Random(2), 20_000)
    docs_df = frame(DOCUMENT_SCHEMA, assign_doc_ids([["x", *item], item[5000:9000]]))
    result_df = find_contamination(
        docs_df, frame(BENCHMARK_SCHEMA, assign_doc_ids([item]))
    )
    assert_rows(
        result_df.select("n_hit", "longest_match"),
        [(20_000, (20_000, 1)), (4000, (4000, 0))],
    )


def test_empty_benchmark_removes_no_documents(frame):
    result_df = remove_contaminated(
        frame(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS), frame(BENCHMARK_SCHEMA, [])
    )
    assert_rows(result_df, EDGE_CASE_DOCUMENTS)


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, _, ids, contaminated in brute_force(docs, items)
    ]
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_rows(result_df.select(result_df.columns[:6]), expected)
