"""Source mixing to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, using a seeded hash. The same rule therefore
downsamples large sources and upsamples small ones, and retried tasks produce the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.documents import (
    key_columns,
    text_or_empty,
    temp_column_name,
    with_lookup_column,
)
from snapmart.llm.expressions import indices, let, running_sum
from snapmart.llm.steps import materialize_step
from snapmart.sources.scratch import temporary_folder

# A uniform sample has 53 random bits, so it cannot produce counts further than this from the mean.
_DEVIATIONS, _MARGIN = 9, 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    source: str = "source",
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match each source's target share, and shuffle the result globally.

    Args:
        weights: Each source's target share of text bytes, on any scale; unlisted sources get zero
            weight. By default, shares are proportional to ``size ** (1 / temperature)``.
        epochs: The expected output size, as a multiple of the input size.

    Adds ``copy``, the zero-based index of each copy of a document, and ``shuffle_key``, by which
    the result is sorted. Neither depends on how the input is partitioned.

    A null source is treated as a separate source. Null or empty text counts as one byte, and long
    texts count in full. Duplicate rows all count towards the size and get the same number of
    copies. Other columns pass through unless they share a name with an output column. Empty input
    produces an empty result.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        sizes = materialize_step(source_sizes(docs, source), temp_dir)
        rates = repetition_rates(sizes, weights, temperature, epochs)
        # Wrap the join key in an array to make it null-safe: null array elements compare equal.
        cdf_tables = rates.select(
            F.array("source"), poisson_cdf_table(F.col("rate"))
        ).toDF("key", "value")
        cdf_tables = materialize_step(cdf_tables)

    cdf_col, hash_col, copy_col = (temp_column_name() for _ in range(3))
    n_copies = poisson_inverse_cdf(
        F.col(cdf_col), F.shiftrightunsigned(hash_col, 11) / 2.0**53
    )
    return (
        with_lookup_column(
            docs, cdf_col, F.array(F.col(source).cast("string")), cdf_tables
        )
        .withColumn(hash_col, F.xxhash64(F.lit(seed), *key_columns()))
        .withColumn(copy_col, F.explode(indices(n_copies)))
        .withColumns(
            {"copy": F.col(copy_col), "shuffle_key": F.xxhash64(hash_col, copy_col)}
        )
        .drop(cdf_col, hash_col, copy_col)
        .orderBy("shuffle_key")
    )


def source_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return the total text ``size`` in bytes per ``source``, counting at least one per row."""
    size = F.greatest(F.octet_length(text_or_empty()), F.lit(1))
    source_name = F.col(source).cast("string").alias("source")
    return docs.groupBy(source_name).agg(F.sum(size).alias("size"))


def repetition_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Add ``rate``, the mean number of copies per document that gives each source its target share.

    Weights are normalised over the sources present. If their total weight is zero, all rates are 0.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError(
            "The temperature must be positive, and the epochs not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    elif all(0 <= value < math.inf for value in weights.values()):
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = F.create_map(
            *(F.lit(x) for entry in named_weights.items() for x in entry)
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.coalesce(
                weight_map.cast("map<string,double>")[F.col("source")], F.lit(0.0)
            )
        )
    else:
        raise ValueError("Weights must be finite and not negative")
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sizes.withColumn("rate", weight * size_per_weight / F.col("size"))


def poisson_cdf_table(rate: Column) -> Column:
    """Build a truncated Poisson CDF table: the minimum count (``least``) and the ``cdf`` from it.

    Probabilities are computed in log space, relative to that of the minimum count, because
    ``exp(-rate)`` underflows to zero for rates above 745.
    """
    half_width = F.when(rate > 0, _DEVIATIONS * F.sqrt(rate) + _MARGIN).otherwise(0)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count, F.ceil(rate + half_width)),
        lambda count, i: F.when(i > 0, F.log(rate / count)).otherwise(0.0),
    )
    masses = F.transform(
        running_sum(log_ratios, F.lit(0.0)), lambda log_mass: F.exp(log_mass)
    )
    cdf = let(
        running_sum(masses, F.lit(0.0)),
        lambda totals: F.transform(
            totals, lambda total: total / F.element_at(totals, -1)
        ),
    )
    return F.struct(min_count.alias("least"), cdf.alias("cdf"))


def poisson_inverse_cdf(cdf_table: Column, uniform: Column) -> Column:
    """Map a uniform value in [0, 1) to a count by inverting a :func:`poisson_cdf_table`."""
    return cdf_table["least"] + F.size(
        F.filter(cdf_table["cdf"], lambda p: p <= uniform)
    )
