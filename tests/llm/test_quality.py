import random
import re
from collections import Counter

import numpy as np
import pytest

from snapmart.llm import queries
from snapmart.llm.quality import (
    fit_beta_prior,
    judge_documents,
    filter_by_quality,
    quality_report,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_words,
    generate_repetitive_corpus,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_final_plan

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_signals_match_brute_force_on_edge_case_and_long_texts(frame):
    long_text = " ".join(generate_words(random.Random(0), 100_000, 60))
    multiline_text = "a <b>\n\n \na <b>\n \na <b>\r\n"
    docs = [
        *generate_repetitive_corpus(0),
        *EDGE_CASE_DOCUMENTS,
        (-1, multiline_text),
        (-2, long_text),
    ]
    result = judge_documents(frame(DOCUMENT_WITH_SOURCE_SCHEMA, docs))
    assert_rows(result.select(*BASE_COLUMNS), [brute_force(*doc) for doc in docs])


def test_rejected_documents_list_their_failed_rules(frame):
    words = generate_words(random.Random(1), 60)
    texts = {
        (): " ".join(words[:50]),
        ("too_short",): " ".join(words[:49]),
        ("repeated_words",): " ".join(words + words[:21]),
        ("word_length",): " ".join(word * 3 for word in words),
        ("symbols",): "# ".join(words),
        ("repeated_lines",): " ".join(words) + "\nmenu" * 4,
        ("capitals",): "SHOUTS ".join(words).upper(),
    }
    result = judge_documents(
        frame(DOCUMENT_WITH_SOURCE_SCHEMA, enumerate(texts.values()))
    )
    assert_rows(
        result.select("failed_rules", "kept"), [(rules, not rules) for rules in texts]
    )


def test_drops_low_quality_hosts_unless_sample_size_is_small(frame, as_if_large):
    rng = random.Random(2)
    hosts = {f"site{n}.example": (18, n % 4) for n in range(40)}
    hosts |= {
        "https://WWW.Spam.example/a": (1, 60),
        "spam.example": (1, 0),
        "tiny.example": (1, 3),
    }
    hosts[None] = (1, 60)
    rows = [
        (" ".join(generate_words(rng, 60 if n < n_passing else 5)), host)
        for host, (n_passing, n_failing) in hosts.items()
        for n in range(n_passing + n_failing)
    ]
    filtered = filter_by_quality(
        frame(DOCUMENT_WITH_SOURCE_SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )
    expected = [
        (host, n_passing)
        for host, (n_passing, _) in hosts.items()
        if "pam" not in str(host)
    ]
    assert_rows(filtered.groupBy("source").count(), expected)


@pytest.mark.parametrize(
    "docs",
    [[], generate_repetitive_corpus(1) + EDGE_CASE_DOCUMENTS],
    ids=["empty", "odd"],
)
def test_report_matches_judge_documents_without_recomputing_signals(frame, docs):
    hosts = ["a.example", "b.example", None]
    docs_df = frame(
        DOCUMENT_WITH_SOURCE_SCHEMA,
        [(*doc, hosts[n % len(hosts)]) for n, doc in enumerate(docs)],
    )
    docs_df = with_conflicting_columns(docs_df)
    report = quality_report(docs_df)
    expected = judge_documents(docs_df).drop("text")
    assert report.dtypes == expected.dtypes
    assert_rows(report, expected)
    assert "regexp_extract_all" not in get_final_plan(report)


def test_recovers_beta_prior_from_simulated_hosts(frame):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts = frame(
        "documents long, failures long", zip(sizes.tolist(), failures.tolist())
    )
    prior = fit_beta_prior(hosts, (0.1, 1000))
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 20), rel=0.1)


def test_query_matches_brute_force_and_quality_labels(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(result.select(*BASE_COLUMNS), [brute_force(*doc) for doc in docs])
    assert not re.search("Python|Arrow|- Exchange", get_final_plan(result))

    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    labelled_rows = [
        row for row in result.collect() if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )
