"""Column expressions for per-row array operations, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to ``count - 1``. Unlike ``sequence``, it is empty if ``count < 1``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(
    values: Column, zero: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Appending to an array copies it, so the scan runs in blocks to stay efficient on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, combine)
        )
        return let(
            scan(block_totals, zero),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        block_ids = indices(F.ceil(F.size(items) / _SCAN_BLOCK_SIZE).cast("int"))
        return F.transform(
            block_ids,
            lambda i: F.slice(items, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    return let(let(values, split_into_blocks), scan_blocks)


def running_sum(values: Column, zero: Column) -> Column:
    """Compute the cumulative sum of an array whose elements have the same type as ``zero``."""
    return prefix_scan(values, zero, lambda acc, x: acc + x)
