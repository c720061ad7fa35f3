"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from snapmart.llm import queries
from snapmart.llm.pii import BASE_DETECTORS, find_personal_data, mask_personal_data
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assign_doc_ids,
    read_sample_rows,
)
from tests.support import assert_rows, get_final_plan

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def found(frame):
    def detect_pii(*texts):
        rows = (
            find_personal_data(frame(DOCUMENT_SCHEMA, assign_doc_ids(texts)))
            .orderBy("doc_id")
            .collect()
        )
        return [
            [(s.kind, row.text[s.start : s.end], s.score) for s in row.spans]
            for row in rows
        ]

    return detect_pii


def test_base_detectors_match_reference_patterns(frame):
    rng = random.Random(0)
    fragments = [*"0123456789..@@+- ()a_😀\n", "0255", "256", "order "]
    fragments += ["a@b.c", "1.2.3.4", CARD_NUMBER, "+1 555 010"]
    docs = assign_doc_ids(
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)
    )
    docs += EDGE_CASE_DOCUMENTS
    result = find_personal_data(frame(DOCUMENT_SCHEMA, docs), BASE_DETECTORS).collect()
    assert_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in result],
        [(doc_id, brute_force(text)) for doc_id, text in docs],
    )


def test_card_and_iban_matches_require_valid_checksums(found):
    spaced_iban = "GB82 WEST 1234 5698 7654 32"
    compact_iban = "DE89370400440532013000"
    assert found(
        CARD_NUMBER,
        CARD_NUMBER[:-1] + "2",
        f"x {spaced_iban}.",
        spaced_iban[:-1] + "3",
        compact_iban,
    ) == [
        [("card", CARD_NUMBER, 80)],
        [],
        [("iban", spaced_iban, 80)],
        [],
        [("iban", compact_iban, 80)],
    ]


def test_context_words_confirm_weak_matches_and_only_rescore_strong_matches(found):
    secret = "0a1b2c3d" * 4
    assert found(
        "SSN: 123-45-6789",
        "part 123-45-6789",
        "ssn" + " " * 60 + "123-45-6789",
        "call (555) 010-0199",
        f'api_token = "{secret}"',
        f"commit {secret}",
        f"Visa {CARD_NUMBER}",
        f"order {CARD_NUMBER}",
    ) == [
        [("ssn", "123-45-6789", 70)],
        [],
        [],
        [("local_phone", "(555) 010-0199", 65)],
        [("secret", secret, 60)],
        [],
        [("card", CARD_NUMBER, 100)],
        [("card", CARD_NUMBER, 60)],
    ]


def test_context_word_boosts_every_match_within_its_window(found):
    numbers = [f"123-45-678{n}" for n in range(5)]
    text = ", ".join(numbers)
    expected = [("ssn", number, 70) for number in numbers]
    assert found(f"ssn {text}", f"{text} ssn") == [expected[:3], expected[2:]]


def test_handles_long_character_runs_and_many_spans(found):
    runs = ["7" * 300_000, "1 " * 200_000, "a" * 300_000]
    runs += ["a@" + "b." * 100_000, "+1" + "(" * 200_000]
    *spans_per_run, email_spans = found(*runs, "é a@b.co " * 20_000)
    assert [len(spans) for spans in spans_per_run] == [0, 0, 0, 1, 0]
    assert email_spans == [("email", "a@b.co", 90)] * 20_000


def test_masking_replaces_spans_and_merges_overlaps(frame):
    docs = [
        (1, f"😀 a@b.co, {CARD_NUMBER}\n10.0.0.1"),
        (2, "x@1.2.3.4.5.6.7.8.org end"),
        *EDGE_CASE_DOCUMENTS,
    ]
    masked = mask_personal_data(frame(DOCUMENT_SCHEMA, docs))
    assert_rows(
        masked,
        [(1, "😀 [EMAIL], [CARD]\n[IP]"), (2, "[EMAIL] end"), *EDGE_CASE_DOCUMENTS],
    )


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, sample_dir):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.personal_data(spark, sample_dir)
    assert_rows(
        result.drop("spans"),
        [(doc_id, *summarize_spans(brute_force(text))) for doc_id, text in docs],
    )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result))
