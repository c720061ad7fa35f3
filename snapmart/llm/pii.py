"""Row-level PII detection and masking using only built-in Spark functions.

A regular expression finds candidate spans, a validator accepts or rejects each one, and context
words raise or lower its score. The patterns use possessive quantifiers and lookbehinds to keep scan
time linear and to prevent long digit sequences from overflowing the JVM stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.documents import text_or_empty, with_struct_fields
from snapmart.llm.expressions import let, prefix_scan, running_sum

DEFAULT_SCORE_THRESHOLD = 50
"""Minimum score, out of 100, for a span to be reported."""

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 35
CONTEXT_PENALTY = 20

# Context words that suggest a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "sample",
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "checksum",
)
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:int>>"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    Attributes:
        pattern: Java regular expression whose leftmost non-overlapping matches are the candidates.
        score: Base score of a valid match, before context adjustments.
        validator: Checks whether a match is valid. Invalid matches are dropped and not rescanned.
        supporting_words: Lowercase words that boost the score when they appear near the match.
    """

    kind: str
    pattern: str
    score: int
    validator: Callable[[Column], Column]
    supporting_words: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        lambda match: F.lit(True),
        ("email", "mail", "contact"),
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        70,
        _is_ipv4_address,
        ("ip", "address", "host", "client"),
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        80,
        _is_card_number,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        70,
        _is_phone_number,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)
"""Detectors whose valid matches reach :data:`DEFAULT_SCORE_THRESHOLD` regardless of context."""

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z]?[0-9]{1,3})?)(?!\w)",
        80,
        _is_iban,
        ("iban", "account", "bank", "transfer"),
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        35,
        _is_social_security_number,
        ("ssn", "social security", "taxpayer"),
    ),
    Detector(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9]\x20.)[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?!\w)",
        30,
        _is_phone_number,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Detector(
        "secret",
        r"(?<![\w/+-])[\w/+-]{24,}+",
        25,
        _has_letters_and_digits,
        ("token", "secret", "key", "password", "bearer"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: int = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by detector order; spans of different kinds may overlap. Null or empty text has no spans.
    Each row is processed independently and in full, so duplicate rows are preserved and empty input
    gives an empty result. Other columns pass through; an existing ``spans`` column is replaced.
    """
    spans = detect_pii_spans(text_or_empty(), detectors, threshold)
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def mask_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: int = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Mask each :func:`find_personal_data` span in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one mask, labeled with the first span's kind. Null text stays
    null, and all rows and other columns are preserved.
    """
    text = F.col("text")
    masked = let(
        detect_pii_spans(text_or_empty(), detectors, threshold),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return with_struct_fields(docs, F.struct(masked.alias("text")))


def detect_pii_spans(
    text: Column, detectors: Sequence[Detector], threshold: int
) -> Column:
    """Return the PII spans in a non-null text, as described in :func:`find_personal_data`."""
    candidates = F.concat(
        *(
            _score_matches(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= threshold)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )


def _score_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return one detector's scored matches, with a null score for those that fail validation.

    Spark has no function that returns all match offsets, so they are computed as a running sum of
    the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = let(
                _extract_context(matches, gaps, i),
                lambda context: _score_in_context(detector, context),
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                F.when(detector.validator(matches[i]), score).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(running_sum(offset_deltas, F.lit(0)), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches)


def _extract_context(matches: Column, gaps: Column, match_idx: Column) -> Column:
    """Return the text around a match, extending across other matches to capture list headings."""
    width = F.lit(CONTEXT_CHARACTERS)
    last_idx = F.size(matches) - 1

    def extend_left(acc: Column, i: Column) -> Column:
        extended = F.concat_ws(
            "", F.right(gaps[i], width), F.when(i < match_idx, matches[i]), acc
        )
        return F.when(F.length(acc) < width, F.right(extended, width)).otherwise(acc)

    def extend_right(acc: Column, i: Column) -> Column:
        extended = F.concat_ws(
            "", acc, F.when(i > match_idx, matches[i]), F.left(gaps[i + 1], width)
        )
        return F.when(F.length(acc) < width, F.left(extended, width)).otherwise(acc)

    before = F.aggregate(
        F.sequence(match_idx, F.greatest(match_idx - width, F.lit(0))),
        F.lit(""),
        extend_left,
    )
    after = F.aggregate(
        F.sequence(match_idx, F.least(match_idx + width, last_idx)),
        F.lit(""),
        extend_right,
    )
    return F.concat_ws(" ", before, after)


def _score_in_context(detector: Detector, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        quoted = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{quoted})(?!\p{{L}})").cast("int")

    boost = CONTEXT_BOOST * contains_any(detector.supporting_words)
    penalty = CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.least(detector.score + boost - penalty, F.lit(100))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask spans by slicing a character array, since ``substring`` always scans from the start."""

    def build_masked_text(characters: Column, prev_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = slice_text(prev_ends[i], span["start"])
            return F.when(span["start"] >= prev_ends[i], F.concat(prefix, mask))

        suffix = slice_text(F.element_at(prev_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    max_ends = prefix_scan(
        spans["end"], F.lit(0), lambda left, right: F.greatest(left, right)
    )
    prev_ends = F.array_prepend(max_ends, 0)
    return let(
        F.split(text, ""),
        lambda chars: let(prev_ends, lambda ends: build_masked_text(chars, ends)),
    )
