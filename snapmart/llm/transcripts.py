"""Parse plain-text chat transcripts into turns and roles, and render them in a canonical format.

A marker such as ``User:`` is not reliable: it may be quoted inside an answer, be a person's name,
or be missing. A hidden Markov model (HMM) therefore decodes each line's state: its role, and
whether it begins or continues a turn. Feature extraction, training counts and turn assembly use
Spark expressions; only Viterbi decoding runs in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import to_list_array, lengths_to_offsets
from snapmart.llm.documents import temp_column_name, with_struct_fields
from snapmart.llm.expressions import indices, let, running_sum

ROLES = ("system", "user", "assistant", "tool")
"""State ``2 * n`` begins a turn of role ``n``, and state ``2 * n + 1`` continues it."""

# Common speaker aliases for each role.
_SPEAKER_NAMES = {
    "system": ("system", "sys", "instructions", "developer"),
    "user": ("user", "human", "customer", "client", "me", "q", "question"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_]{0,19}"
_TIMESTAMP_PATTERN = r"\[[0-9:]{4,8}\] ?"
_TURN_MARKER_PATTERN = (
    rf"^(?:{_TIMESTAMP_PATTERN})?(?:#{{1,4}} {_NAME_PATTERN}(?::|(?=[ \t\r]*+$))|\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)"
    rf"|\[{_NAME_PATTERN}\]:?|<\|?{_NAME_PATTERN}\|?>|{_NAME_PATTERN}:(?!\S)) ?"
)
_NUM_STATES = 2 * len(ROLES)
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """The HMM's initial, transition and emission log-probabilities.

    The last row of ``emissions`` covers values unseen in training and is uniform across states.
    """

    starts: np.ndarray
    transitions: np.ndarray
    features: tuple[str, ...]
    emissions: np.ndarray


def fit_transcript_model(
    labelled_df: DataFrame, turns_col: str = "turns"
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over all labelled transcripts.

    ``turns_col`` names an array of structs with ``role`` and ``raw``, the turn's original text
    including its marker. Turns whose role is null or not in :data:`ROLES` provide context but are
    not counted. Only the counts per state and feature value, a few hundred numbers, are collected
    to the driver.
    """

    def get_line_states(turn: Column) -> Column:
        role_idx = (
            F.nullif(F.array_position(F.lit(list(ROLES)), turn["role"]), F.lit(0)) - 1
        )
        return F.transform(
            _split_lines(turn["raw"]), lambda _, i: 2 * role_idx + F.least(i, F.lit(1))
        )

    def build_observations(states: Column, features: Column) -> Column:
        def build_observation(state: Column, i: Column) -> Column:
            prev_state = (
                F.when(i > 0, F.get(states, i - 1))
                .otherwise(_NUM_STATES)
                .cast("string")
            )
            observed = F.array_append(
                features[i], F.concat(F.lit("previous="), prev_state)
            )
            return F.struct(state.alias("state"), observed.alias("seen"))

        return F.transform(states, build_observation)

    lines = F.flatten(F.transform(turns_col, lambda turn: _split_lines(turn["raw"])))
    observations = let(
        F.flatten(F.transform(turns_col, get_line_states)),
        lambda states: let(
            let(lines, line_features),
            lambda features: build_observations(states, features),
        ),
    )
    observations_df = labelled_df.select(F.inline(observations)).select(
        "state", F.explode("seen").alias("value")
    )
    counts: dict[str, np.ndarray] = {}
    for state, value, count in (
        observations_df.dropna().groupBy("state", "value").count().collect()
    ):
        counts.setdefault(value, np.zeros(_NUM_STATES))[state] = count
    return _estimate_model(counts)


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, text_col: str = "transcript"
) -> DataFrame:
    """Add ``turns``, an array of ``role`` and ``text``, and their canonical form as ``rendered``.

    Markers and surrounding whitespace are stripped from each turn. A null or blank transcript has
    no turns and renders as an empty string; long transcripts are not truncated. Ties resolve to the
    lowest state index. Rows are parsed independently, so duplicates are preserved and empty input
    gives an empty result. Other columns pass through unless they share a name with an output column.
    """

    @F.arrow_udf("array<int>")
    def decode(features: pa.Array) -> pa.Array:
        lines = features.flatten()
        vocab_indices = pc.index_in(
            lines.flatten(), pa.array(model.features, pa.string())
        )
        feature_ids = (
            vocab_indices.fill_null(len(model.features))
            .to_numpy()
            .reshape(len(lines), -1)
        )
        offsets = lengths_to_offsets(features.value_lengths().to_numpy())
        scores = sum(model.emissions[ids] for ids in feature_ids.T)
        return to_list_array(
            offsets, viterbi(model.starts, model.transitions, scores, offsets)
        )

    states_col = temp_column_name()
    text = _strip_whitespace(F.coalesce(F.col(text_col), F.lit("")))
    features_df = with_struct_fields(
        transcripts, F.struct(let(_split_lines(text), line_features).alias(states_col))
    )
    decoded_df = features_df.withColumn(states_col, decode(states_col))
    turns = F.when(
        text != "",
        let(_split_lines(text), lambda lines: _build_turns(lines, F.col(states_col))),
    )
    fields = let(
        turns.otherwise(F.array()),
        lambda parsed: F.struct(
            parsed.alias("turns"), render_turns(parsed).alias("rendered")
        ),
    )
    return with_struct_fields(decoded_df, fields).drop(states_col)


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text so they cannot end a turn."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ")
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(
    starts: np.ndarray, transitions: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the most likely states for non-empty sequences whose ``scores`` are concatenated."""
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    positions = offsets[:-1]
    last_positions = offsets[1:] - 1
    best_scores[positions] += starts
    steps, ends = [], last_positions
    while (active := positions < ends).any():
        positions = positions[active] + 1
        ends = ends[active]
        candidate_scores = best_scores[positions - 1][:, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(1)
        best_scores[positions] += candidate_scores.max(1)
        steps.append(positions)
    path = np.zeros(len(scores), np.int32)
    path[last_positions] = best_scores[last_positions].argmax(1)
    for positions in reversed(steps):
        path[positions - 1] = backpointers[positions, path[positions]]
    return path


def line_features(lines: Column) -> Column:
    """Extract each line's ``marker``, ``length`` and ``ending`` as ``name=value`` strings."""
    map_items = (
        F.lit(item)
        for role, names in _SPEAKER_NAMES.items()
        for name in names
        for item in (name, role)
    )
    role_by_name = F.create_map(*map_items)

    def extract_marker(line: Column, fence_count: Column) -> Column:
        def parse_marker(marker: Column) -> Column:
            name = F.lower(F.regexp_extract(marker, _NAME_PATTERN, 0))
            style = F.regexp_replace(marker, r"[\p{L}\p{N}_ ]", "")
            return F.when(
                marker != "",
                F.struct(
                    name.alias("name"),
                    style.alias("style"),
                    (fence_count % 2).alias("in_code"),
                ),
            )

        return let(F.regexp_extract(line, _TURN_MARKER_PATTERN, 0), parse_marker)

    def build_features(markers: Column, names: Column) -> Column:
        def featurize_line(line: Column, i: Column) -> Column:
            marker, name = markers[i], markers[i]["name"]
            follows_blank = F.coalesce(~F.get(lines, i - 1).rlike(r"\S"), F.lit(True))
            marker_type = (
                F.when(
                    marker.isNull(),
                    F.when(markers[0].isNull(), "unmarked").otherwise("none"),
                )
                .when(~matches_style(marker, markers), "foreign")
                .otherwise(
                    F.coalesce(
                        role_by_name[name], F.array_position(names, name).cast("string")
                    )
                )
            )
            length_bucket = F.least(F.floor(F.log2(F.length(line) + 1)), F.lit(11))
            ending = F.regexp_extract(
                F.right(F.rtrim(line), F.lit(2)), r"([.?!:])\s*$", 1
            )
            return F.array(
                F.format_string("marker=%s,%s", marker_type, follows_blank),
                F.format_string("length=%s", length_bucket),
                F.format_string("ending=%s", ending),
            )

        return F.transform(lines, featurize_line)

    def matches_style(marker: Column, markers: Column) -> Column:
        """Reject probable quotes: markers in a code block or styled unlike the first line's."""
        style = F.coalesce(F.get(markers, 0)["style"], marker["style"])
        return (marker["in_code"] == 0) & (marker["style"] == style)

    def get_first_two_speakers(markers: Column) -> Column:
        """Return the first two non-system, non-tool speakers; order hints at unknown names' roles."""
        names = F.filter(markers, lambda marker: matches_style(marker, markers))["name"]
        excluded_names = F.lit([*_SPEAKER_NAMES["system"], *_SPEAKER_NAMES["tool"]])
        return F.slice(F.array_except(names, excluded_names), 1, 2)

    is_fence = F.transform(lines, lambda line: line.startswith("```").cast("int"))
    return let(
        F.zip_with(lines, running_sum(is_fence, F.lit(0)), extract_marker),
        lambda markers: let(
            get_first_two_speakers(markers),
            lambda names: build_features(markers, names),
        ),
    )


def _estimate_model(counts: dict[str, np.ndarray]) -> TranscriptModel:
    state = np.arange(_NUM_STATES)
    prev_state = np.arange(_NUM_STATES + 1)[:, None]
    is_allowed = (state % 2 == 0) | (state // 2 == prev_state // 2)
    transitions = [
        counts.pop(f"previous={i}", np.zeros(_NUM_STATES))
        for i in range(_NUM_STATES + 1)
    ]
    transitions = (np.array(transitions) + _SMOOTHING) * is_allowed
    with np.errstate(divide="ignore"):
        transitions = np.log(transitions / transitions.sum(1, keepdims=True))

    features = tuple(sorted(counts))
    emissions = np.zeros((len(features) + 1, _NUM_STATES))
    for name in {feature.partition("=")[0] for feature in features}:
        rows = [
            i for i, feature in enumerate(features) if feature.startswith(f"{name}=")
        ]
        smoothed_counts = np.array([counts[features[i]] for i in rows]) + _SMOOTHING
        emissions[rows] = np.log(smoothed_counts / smoothed_counts.sum(0))
    return TranscriptModel(transitions[-1], transitions[:-1], features, emissions)


def _build_turns(lines: Column, states: Column) -> Column:
    def build_turn(start: Column, end: Column) -> Column:
        raw = F.array_join(F.slice(lines, start + 1, end - start), "\n")
        role = F.lit(list(ROLES))[F.shiftright(states[start], 1)]
        text = _strip_whitespace(
            F.regexp_replace(raw, f"(?m)\\A{_TURN_MARKER_PATTERN}", "")
        )
        return F.struct(role.alias("role"), text.alias("text"))

    def split_into_turns(starts: Column) -> Column:
        ends = F.slice(F.array_append(starts, F.size(lines)), 2, F.size(starts))
        return F.zip_with(starts, ends, build_turn)

    return let(
        F.filter(indices(F.size(lines)), lambda i: states[i] % 2 == 0), split_into_turns
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))
