import hashlib
import random
import re

import pytest

from snapmart.llm import queries
from snapmart.llm.external_memory import MemoryBudget
from snapmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assign_doc_ids,
    generate_words,
    generate_repetitive_corpus,
    read_sample_rows,
)
from tests.support import assert_rows

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_text")


def brute_force(docs, window=100):
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, kept_bytes


@pytest.mark.parametrize("window", [100, 11])
def test_matches_brute_force_on_repetitive_and_edge_case_texts(frame, window):
    docs = generate_repetitive_corpus(window) + [
        doc for doc in EDGE_CASE_DOCUMENTS if doc[0] != 9005
    ]
    result = remove_repeated_bytes(frame(DOCUMENT_SCHEMA, docs), window)
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(docs, window))


def test_matches_brute_force_with_small_shards_spilling_and_skewed_anchors(
    frame, as_if_large
):
    docs = generate_repetitive_corpus(1)
    result = remove_repeated_bytes(
        frame(DOCUMENT_SCHEMA, docs).repartition(3),
        shard_bytes=3000,
        segments_per_anchor=2,
        memory=MemoryBudget(buffer_bytes=2000, block=100, small_text=16),
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(docs))


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_keeps_short_boilerplate_and_finds_duplicates_across_chunk_boundaries(
    frame, shard_bytes
):
    rng = random.Random(5)
    phrases = [rng.randbytes(60).hex()[:length] for length in range(40, 120)]
    docs = assign_doc_ids(
        [
            [*generate_words(rng, 15), phrase, *generate_words(rng, 15)]
            for phrase in phrases * 3
        ],
        rng,
    )
    result = remove_repeated_bytes(
        frame(DOCUMENT_SCHEMA, docs), shard_bytes=shard_bytes
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(docs))


def test_keeps_only_first_occurrence_in_long_text(frame):
    passage = generate_words(random.Random(2), 30_000)
    docs = assign_doc_ids(
        [passage + generate_words(random.Random(3), 60_000) + passage, "a" * 50_000]
    )
    assert_rows(
        remove_repeated_bytes(frame(DOCUMENT_SCHEMA, docs)).select(*RESULT_COLUMNS),
        brute_force(docs),
    )


def test_duplicate_rows_tie_and_null_ids_sort_last(frame):
    text = " ".join(generate_words(random.Random(4), 30))
    result = remove_repeated_bytes(
        frame(DOCUMENT_SCHEMA, [(doc_id, text) for doc_id in (None, 5, 5, 6)])
    )
    expected = [(5, 0), (5, 0), (6, len(text)), (None, len(text))]
    assert_rows(result.select("doc_id", "n_removed"), expected)


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)
