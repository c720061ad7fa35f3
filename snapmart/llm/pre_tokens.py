"""Pre-tokenization and subword counting for byte-level BPE tokenizers.

The tokenizer never merges across the boundaries produced by its split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

This module computes those boundaries for a whole batch of texts at once. Character classes (letter,
number, whitespace) come from the tokenizer itself, since other libraries use different Unicode
versions.
"""

from __future__ import annotations

import json
import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from snapmart.llm.arrays import PackedTexts, run_start_mask

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def parse_special_tokens(tokenizer_json: str) -> tuple[str, ...]:
    """Parse a tokenizer's JSON and return its special tokens, which always encode as one token.

    Raises:
        ValueError: If the tokenizer does not split text solely by the standard byte-level pattern.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard split pattern are supported"
        )
    return tuple(token["content"] for token in added_tokens)


class SubwordCounter:
    """Counts the subword tokens a tokenizer produces for each pre-token."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        counts = [
            len(encode(text, add_special_tokens=False))
            for text in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())


class PreTokenizer:
    """Splits texts at the same boundaries as a byte-level tokenizer with these special tokens."""

    def __init__(self, specials: tuple[str, ...]) -> None:
        longest_first = sorted(
            (text.encode() for text in specials), key=len, reverse=True
        )
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def cut(self, texts: PackedTexts) -> tuple[PackedTexts, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offset into that sequence."""
        raw = texts.data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(np.flatnonzero(texts.data & 0xC0 != 0x80), len(raw))
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(raw, texts.offsets)
        )

        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[np.searchsorted(byte_offsets, texts.offsets)] = True
        hard_boundaries[special_spans.ravel()] = True
        split_mask = self._pattern_cuts(code_points, hard_boundaries)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        offsets = byte_offsets[np.flatnonzero(split_mask)]
        return PackedTexts(texts.data, offsets), np.searchsorted(offsets, texts.offsets)

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        text_bounds = zip(offsets, offsets[1:]) if self._specials.search(raw) else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._specials.finditer(raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pattern_cuts(
        self, code_points: np.ndarray, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts. The pattern never looks across a hard boundary."""
        classes = self._classify(code_points)
        split_mask = hard_boundaries.copy()
        split_mask[:-1] |= run_start_mask(classes)

        # Split off the last character of a whitespace run. A plain space joins the next pre-token.
        is_whitespace = classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        split_mask[last_whitespace] = True
        split_mask[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~hard_boundaries[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            split_mask[positions + 1] = False
            split_mask[positions + 1 + len(suffix)] = True
        return split_mask

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes == _UNKNOWN])
        for code_point in uncached:
            self._classes[code_point] = self._probe(chr(code_point))
        return self._classes.take(code_points) if len(uncached) else classes

    def _probe(self, character: str) -> int:
        """Infer a character's class from the example character it forms a single pre-token with."""
        for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
            if len(self._split(example + character)) == 1:
                return char_class
        return _SPACE
