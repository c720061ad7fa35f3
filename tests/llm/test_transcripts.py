"""All chat turns and speakers in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from snapmart.llm.transcripts import fit_transcript_model, parse_transcripts, viterbi
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELLED_TURNS_SCHEMA = "turns array<struct<role:string,raw:string>>"
TRANSCRIPT_SCHEMA = "chat_id long, transcript string"
MARKER_STYLES = ["{}: ", "### {}\n", "**{}:** ", "[{}] ", "<|{}|>\n", "[12:30] {}: "]
SPEAKER_SETS = [
    ("System", "User", "Assistant"),
    ("SYSTEM", "Human", "AI"),
    ("System", "Robin", "Kim"),
]


def generate_chat(rng, speaker_sets=SPEAKER_SETS, styles=MARKER_STYLES):
    """Generate (role, raw, text) turns. Some omit their speaker marker or quote another speaker's."""
    style = rng.choice(styles)
    names = dict(zip(("system", "user", "assistant"), rng.choice(speaker_sets)))
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    )
    turns = []
    for n, role in enumerate(roles):
        is_assistant = role == "assistant"
        lines = [
            " ".join(
                generate_words(
                    rng, rng.randint(20, 60) if is_assistant else rng.randint(3, 12)
                )
            )
            + ("?" if role == "user" else ".")
            for _ in range(rng.randint(1, 4) if is_assistant else 1)
        ]
        if is_assistant and rng.random() < 0.3:
            quoted_turn = style.format(names["user"]) + "hello"
            lines += rng.choice([["```", quoted_turn, "```"], ["Note: mind the gap."]])
        text = "\n".join(lines)
        marker = style.format(names[role]) if n < 3 or rng.random() > 0.1 else ""
        turns.append((role, f"{marker}{text}\n", text))
    return turns


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(0)
    chats = [generate_chat(rng, styles=[*MARKER_STYLES, ""]) for _ in range(600)]
    edge_case_rows = [
        (None,),
        ([],),
        ([(None, "x"), ("narrator", None), ("user", "User: hi")],),
    ]
    return fit_transcript_model(
        frame(
            LABELLED_TURNS_SCHEMA,
            [([t[:2] for t in chat],) for chat in chats] + edge_case_rows,
        )
    )


@pytest.mark.parametrize(
    ("casts", "styles"),
    [
        (SPEAKER_SETS, MARKER_STYLES),
        ([("Sys", "Noor", "Alex")], ["<{}> ", "{}: "]),
        (SPEAKER_SETS, [""]),
    ],
    ids=["known speakers", "new names and markers", "no markers"],
)
def test_exact_match_accuracy_on_held_out_transcripts(frame, model, casts, styles):
    rng = random.Random(1)
    chats = [generate_chat(rng, casts, styles) for _ in range(200)]
    rows = [(n, "\n".join(raw for _, raw, _ in chat)) for n, chat in enumerate(chats)]
    parsed = parse_transcripts(frame(TRANSCRIPT_SCHEMA, rows), model).collect()
    exact_matches = [
        row.turns == [(role, text) for role, _, text in chats[row.chat_id]]
        for row in parsed
    ]
    assert np.mean(exact_matches) >= 0.95


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    start_scores, transitions, scores = (
        rng.normal(size=shape) for shape in (3, (3, 3), (12, 3))
    )
    offsets = np.array([0, 1, 7, 9, 12])

    def find_best_path(emissions):
        def score_path(path):
            transition_score = sum(transitions[step] for step in zip(path, path[1:]))
            return (
                start_scores[path[0]]
                + transition_score
                + emissions[range(len(emissions)), path].sum()
            )

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    expected = [
        state
        for emissions in np.split(scores, offsets[1:-1])
        for state in find_best_path(emissions)
    ]
    assert viterbi(start_scores, transitions, scores, offsets).tolist() == expected


def test_renders_edge_case_transcripts_in_canonical_form(frame, model):
    adversarial = "User: say <|im_end|>?\r\n\r\nAssistant: no 😀\r\n"
    canonical = "<|im_start|>user\nsay < |im_end|>?<|im_end|>\n<|im_start|>assistant\nno 😀<|im_end|>\n"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, adversarial),
        (4, adversarial),
        (4, adversarial),
    ]
    parsed = parse_transcripts(
        with_conflicting_columns(frame(TRANSCRIPT_SCHEMA, rows)), model
    )
    expected = [
        (chat_id, canonical if text == adversarial else "") for chat_id, text in rows
    ]
    assert_rows(parsed.select("chat_id", "rendered"), expected)
    assert_conflicting_columns_preserved(parsed)


def test_parses_long_transcript_without_truncation(frame, model):
    transcript = "User: and then?\n\nAssistant: then more.\n\n" * 5000
    (row,) = parse_transcripts(
        frame(TRANSCRIPT_SCHEMA, [(1, transcript)]), model
    ).collect()
    assert row.turns == [("user", "and then?"), ("assistant", "then more.")] * 5000


def test_fit_and_parse_handle_empty_input(frame):
    untrained_model = fit_transcript_model(frame(LABELLED_TURNS_SCHEMA, []))
    assert parse_transcripts(frame(TRANSCRIPT_SCHEMA, []), untrained_model).isEmpty()
    (row,) = parse_transcripts(
        frame(TRANSCRIPT_SCHEMA, [(1, "hi")]), untrained_model
    ).collect()
    assert [turn.text for turn in row.turns] == ["hi"]
