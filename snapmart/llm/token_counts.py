"""Compute exact token counts without materializing token ids.

A text's token count is the sum of its pre-tokens' subword counts. The tokenizer therefore runs once
per distinct pre-token in the corpus, and the counts are joined to each document's pre-token
frequencies. The most frequent pre-tokens, which would be the join's hot keys and most of its rows,
are looked up in a size-limited broadcast table; only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    PackedTexts,
    build_keyed_batch,
    lengths_to_segment_ids,
    iter_row_chunks,
    iter_text_chunks,
)
from snapmart.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    text_or_empty,
)
from snapmart.llm.pre_tokens import SubwordCounter, PreTokenizer, parse_special_tokens
from snapmart.llm.steps import materialize_step
from snapmart.sources.scratch import temporary_folder

_BLOCK_BYTES = 3 << 20
_MAX_BROADCAST_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, excluding special tokens that the tokenizer would insert.

    Args:
        tokenizer_file: Local JSON file of a byte-level BPE tokenizer. Only the driver needs it.
        broadcast_rows: Maximum number of pre-tokens to broadcast, each of up to 32 bytes.
            Does not affect the result.

    A special token in the text counts as one token. Null or empty texts have zero bytes and tokens,
    and long texts are never truncated. Duplicate rows each get the count for their text. Other
    columns pass through unless they share a name with an output column. Empty input gives an empty
    result.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = parse_special_tokens(tokenizer_json)
    with temporary_folder(docs.sparkSession) as steps:
        vocabulary = materialize_step(pre_token_vocabulary(docs, tokenizer_file), steps)
        common, rare = _split_by_frequency(vocabulary, broadcast_rows)
        frequencies = select_keyed_texts(docs).mapInArrow(
            partial(
                _count_pre_token_frequencies,
                specials=specials,
                common=sc.broadcast(common.toArrow()),
            ),
            f"{KEY_SCHEMA}, pre_token string, frequency long",
        )
        totals = materialize_step(_sum_subword_counts(frequencies, rare))
    return join_on_document_key(
        docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long")), totals
    )


def pre_token_vocabulary(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and subword count, ``pieces``."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = parse_special_tokens(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(specials)
        for block in iter_row_chunks(batches, _BLOCK_BYTES):
            dictionary, codes, _ = _dictionary_encode_pre_tokens(
                block["text"], pre_tokenizer
            )
            occurrences = np.bincount(codes, minlength=len(dictionary))
            yield pa.RecordBatch.from_pydict(
                {"pre_token": dictionary, "occurrences": occurrences}
            )

    def add_subword_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or SubwordCounter(tokenizer_broadcast.value)
            yield batch.append_column("pieces", counter.count(batch["pre_token"]))

    return (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_occurrences, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            add_subword_counts, "pre_token string, occurrences long, pieces long"
        )
    )


def _split_by_frequency(
    vocabulary: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into at most ``max_rows`` short, frequent pre-tokens and the rest."""
    is_short = F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    frequency_bucket = F.floor(F.log2("occurrences"))
    histogram = vocabulary.filter(is_short).groupBy(frequency_bucket).count().collect()
    min_bucket, cumulative_rows = 64, 0
    for bucket, row_count in sorted(histogram, reverse=True):
        cumulative_rows += row_count
        if cumulative_rows <= max_rows:
            min_bucket = bucket
    is_common = is_short & (frequency_bucket >= min_bucket)
    common, rare = (
        vocabulary.filter(condition) for condition in (is_common, ~is_common)
    )
    return common.drop("occurrences"), rare.drop("occurrences")


def _dictionary_encode_pre_tokens(
    texts: pa.Array, pre_tokenizer: PreTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the pre-token dictionary, each occurrence's code and each text's pre-token count."""
    tokenized = [
        pre_tokenizer.cut(PackedTexts.of(chunk)) for chunk in iter_text_chunks(texts)
    ]
    encoded = pa.concat_arrays(
        [pre_tokens.column() for pre_tokens, _ in tokenized]
    ).dictionary_encode()
    counts = np.concatenate([np.diff(offsets) for _, offsets in tokenized])
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), counts


def _count_pre_token_frequencies(
    batches: Iterator[pa.RecordBatch], specials: tuple[str, ...], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's rare pre-token frequencies, plus one subtotal row.

    The subtotal row has a null ``pre_token`` and holds the subword count of all common pre-tokens.
    """
    pre_tokenizer = PreTokenizer(specials)
    lookup_table = common.value
    for block in iter_row_chunks(batches, _BLOCK_BYTES):
        dictionary, codes, counts = _dictionary_encode_pre_tokens(
            block["text"], pre_tokenizer
        )
        packed_keys, frequency = np.unique(
            lengths_to_segment_ids(counts) << 32 | codes, return_counts=True
        )
        row = packed_keys >> 32
        code = packed_keys.astype(np.int32)
        subword_counts = _lookup_subword_counts(dictionary, lookup_table)[code]

        subtotals = np.bincount(row, frequency * subword_counts, len(block)).astype(
            np.int64
        )
        null_pre_tokens = pa.nulls(len(block), pa.string())
        yield build_keyed_batch(
            block, np.arange(len(block)), pre_token=null_pre_tokens, frequency=subtotals
        )
        rare_indices = np.flatnonzero(subword_counts == 0)
        yield build_keyed_batch(
            block,
            row[rare_indices],
            pre_token=dictionary.take(code[rare_indices]),
            frequency=frequency[rare_indices],
        )


def _lookup_subword_counts(pre_tokens: pa.Array, lookup_table: pa.Table) -> np.ndarray:
    """Return the subword count of each distinct pre-token, or 0 if it is not in ``lookup_table``.

    The hash table is built on ``pre_tokens`` because it is the smaller side.
    """
    indices = pc.index_in(lookup_table["pre_token"], pre_tokens)
    subword_counts = np.zeros(len(pre_tokens), np.int64)
    subword_counts[indices.drop_null().to_numpy()] = (
        lookup_table["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return subword_counts


def _sum_subword_counts(frequencies: DataFrame, rare: DataFrame) -> DataFrame:
    is_subtotal = F.isnull("pre_token")
    # Salt the subtotal rows' null join keys to avoid skew, using values no pre-token can match.
    join_key = F.coalesce("pre_token", F.concat_ws(" ", *KEY))
    joined = frequencies.select(
        *KEY, "frequency", is_subtotal.alias("is_subtotal"), join_key.alias("pre_token")
    ).join(rare, "pre_token", "left")
    total_tokens = F.sum(
        F.col("frequency") * F.when(F.col("is_subtotal"), 1).otherwise(F.col("pieces"))
    )
    tokens_per_row = F.call_function("div", total_tokens, F.count_if("is_subtotal"))
    return joined.groupBy(*KEY).agg(tokens_per_row.alias("n_tokens"))
