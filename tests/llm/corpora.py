"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id variant start end size count node component anchor ranges domain host others rate rows "
    "digest signature frequency pre_token row key value _salt a.b"
).split()

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, "a text without an id"),
    (9004, "one id"),
    (9004, "for two texts"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (-7, "ÄÖÜ ß 漢字 😀 no break \x00 nul"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def assign_doc_ids(texts, rng: random.Random | None = None) -> list[tuple[int, str]]:
    """Build ``(doc_id, text)`` rows from strings or word lists, shuffled if ``rng`` is given."""
    texts = [text if isinstance(text, str) else " ".join(text) for text in texts]
    return list(enumerate(rng.sample(texts, len(texts)) if rng else texts))


def generate_repetitive_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate a corpus with several kinds of repetition.

    Covers exact and near duplicates, shared passages of varying length, runs, periodic text and
    tiny vocabularies.
    """
    rng = random.Random(seed)
    passage = generate_words(rng, 70)
    source = generate_words(rng, 200)
    texts = [
        source,
        source,
        *(apply_random_edits(rng, source, num_edits) for num_edits in (1, 2, 5)),
    ]
    texts += [
        generate_words(rng, rng.randrange(40)) + passage[:n] + generate_words(rng, 9)
        for n in range(5, 70, 3)
    ]
    texts += [
        passage[:36] + generate_words(rng, 5) + passage[30:],
        source[:20],
        source[20:40],
    ]
    texts += [
        generate_words(rng, period) * (80 // period)
        for period in (1, 2, 3, 7, 17, 35, 40)
    ]
    texts += [generate_words(rng, 150, vocabulary) for vocabulary in (2, 2, 3)]
    texts += [
        ["x"] * 35,
        ["y"] * 36,
        "é" * 50,
        "é" * 120,
        "z" * 99,
        "q" * 100,
        "r" * 101,
    ]
    return assign_doc_ids(texts, rng)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
