import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm import queries, set_join
from snapmart.llm.jaccard import deduplicate_near_duplicates, near_copy_groups
from snapmart.llm.partenum import PartEnum
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    lower_ascii,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
signature_schemes = st.sampled_from(
    [PartEnum(), PartEnum(50, 4, 2), PartEnum(90, 5, 1), PartEnum(70, 1, 0)]
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(docs, width=5, threshold_pct=80):
    shingle_sets = [shingles(text, width) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted((len(left), len(right)))
        if (
            sizes[0]
            and 100 * sizes[0] >= threshold_pct * sizes[1]
            and b not in components[a]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    ids = [
        [docs[i][0] for i in component if docs[i][0] is not None]
        for component in components
    ]
    return [
        (docs[i][0], len(shingle_sets[i]), min(ids[i], default=None))
        for i in range(len(docs))
    ]


def generate_near_threshold_corpus(seed):
    """Generate a corpus that exercises the similarity threshold.

    Covers edited copies on both sides of the threshold, a transitive chain of near duplicates and
    texts that share boilerplate.
    """
    rng = random.Random(seed)
    texts = []
    for length in (3, 6, 9, 14, 30, 60, 150, 400):
        source = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, source, rng.randrange(length // 25 + 2))
            for _ in range(25)
        ]
        texts += [source[: length - num_trimmed] for num_trimmed in range(3)]
    chain = generate_words(rng, 400)
    boilerplate = generate_words(rng, 80)
    texts += [chain[pos : pos + 100] for pos in range(0, 300, 9)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(1, 60)) for _ in range(40)
    ]
    texts += [generate_words(rng, 60, vocabulary=2) for _ in range(40)]
    return assign_doc_ids(texts, rng)


@settings(max_examples=300)
@given(signature_schemes, st.integers(1, 400), st.randoms())
def test_similar_sets_share_signatures_in_more_groups_than_larger_set_skips(
    scheme, union_size, rng
):
    elements = np.random.default_rng(rng.getrandbits(32)).integers(
        0, 2**64, union_size, np.uint64
    )
    num_unshared = union_size * (100 - scheme.percent) // 100
    num_smaller_only = rng.randint(0, num_unshared // 2)
    larger = elements[num_smaller_only:]
    smaller = elements[: union_size - num_unshared + num_smaller_only]

    def get_signature_rows(members):
        parts = [
            columns.values()
            for _, columns in scheme.enumerate(members, np.array([len(members)]))
        ]
        return [
            row for part in parts for row in zip(*(values.tolist() for values in part))
        ]

    smaller_signatures = {signature for *_, signature in get_signature_rows(smaller)}
    probes = [row for row in get_signature_rows(larger) if row[0] is not None]
    assert (
        len(
            {group for _, group, signature in probes if signature in smaller_signatures}
        )
        > probes[0][0]
    )


@pytest.mark.parametrize(
    ("width", "scheme"), [(5, PartEnum()), (2, PartEnum(60, 4, 2))]
)
def test_matches_brute_force_near_threshold(frame, width, scheme):
    docs = generate_near_threshold_corpus(width) + EDGE_CASE_DOCUMENTS
    result_df = near_copy_groups(
        frame(DOCUMENT_SCHEMA, docs).repartition(3), width, scheme
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS), brute_force(docs, width, scheme.percent)
    )


def test_threshold_is_inclusive_and_long_text_is_not_truncated(frame, as_if_large):
    rng = random.Random(1)
    exact = generate_words(rng, 104)
    below = generate_words(rng, 104)
    long = generate_words(rng, 60_000)
    texts = [
        exact,
        exact[:84],
        below,
        below[:83],
        long,
        long[:20_000] + generate_words(rng, 40_000),
    ]
    docs = assign_doc_ids(
        [*texts, " ".join(apply_random_edits(rng, long, 500)).upper()]
    )
    components_df = near_copy_groups(frame(DOCUMENT_SCHEMA, docs)).select(
        "doc_id", "component_id"
    )
    assert_rows(components_df, [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5), (6, 4)])


@pytest.fixture
def link_counts(monkeypatch):
    """Return a list that records the edge count of each connected components run."""
    counts, original_connect = [], set_join._connect

    def count_and_connect(edge_dfs, steps):
        counts.append(sum(df.count() for df in edge_dfs))
        return original_connect(edge_dfs, steps)

    monkeypatch.setattr(set_join, "_connect", count_and_connect)
    return counts


def test_edge_count_is_linear_for_large_near_duplicate_group(frame, link_counts):
    rng = random.Random(2)
    source = generate_words(rng, 200)
    docs = assign_doc_ids(
        [source + generate_words(rng, 2) for _ in range(600)] + [source] * 600
    )
    assert_rows(
        near_copy_groups(frame(DOCUMENT_SCHEMA, docs))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert max(link_counts) < 5 * 600


def test_near_duplicates_not_matching_pivot_are_linked_in_batches(
    frame, monkeypatch, link_counts
):
    monkeypatch.setattr(set_join, "_FIRST_BATCH", 2)
    rng = random.Random(4)
    source = generate_words(rng, 150)
    docs = assign_doc_ids(
        [apply_random_edits(rng, source, rng.randrange(3, 7)) for _ in range(400)]
    )
    assert_rows(
        near_copy_groups(frame(DOCUMENT_SCHEMA, docs)).select(*RESULT_COLUMNS),
        brute_force(docs),
    )
    assert len(link_counts) > 2


def test_deduplication_keeps_one_row_per_group(frame):
    text = " ".join(generate_words(random.Random(3), 50))
    docs = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, ""),
        (8, None),
    ]
    assert_rows(
        deduplicate_near_duplicates(frame(DOCUMENT_SCHEMA, docs)),
        [docs[1], (7, ""), (8, None)],
    )


def test_near_copies_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(queries.near_copies(spark, sample_dir), brute_force(docs))
