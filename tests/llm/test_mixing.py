import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapmart.llm import queries
from snapmart.llm.mixing import (
    mix_sources,
    poisson_inverse_cdf,
    poisson_cdf_table,
    repetition_rates,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_sample_rows
from tests.support import assert_rows

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(frame):
    sources = ["web"] * 8000 + ["books"] * 1500 + [None] * 400 + ["unwanted"] * 100
    return frame(
        DOCUMENT_WITH_SOURCE_SCHEMA,
        [(n, f"text {n:05d}", source) for n, source in enumerate(sources)],
    )


def test_poisson_inverse_cdf_matches_reference_quantiles(frame):
    cases = [
        (rate, probability)
        for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 118.0, 800.0, 20_000.0)
        for probability in (1e-9, 0.05, 0.37, 0.5, 0.9, 0.999999)
    ]
    result = frame("rate double, share double", cases).withColumn(
        "count", poisson_inverse_cdf(poisson_cdf_table(F.col("rate")), F.col("share"))
    )
    assert_rows(result, [(*case, quantile(*case)) for case in cases])


def test_poisson_sampling_matches_source_weights(docs, as_if_large):
    mixed = mix_sources(
        docs, {"web": 2, "books": 2, None: 1, "absent": 5}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 8000, "books": 8000, None: 4000}, rel=0.05
    )
    web_doc_ids = {row.doc_id for row in mixed if row.source == "web"}
    assert len(web_doc_ids) == pytest.approx(8000 * (1 - math.exp(-1)), rel=0.03)
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert sum(row.source == "web" for row in mixed[:1000]) == pytest.approx(
        400, abs=60
    )


def test_order_depends_on_seed_but_not_partitioning(docs):
    mixed = mix_sources(docs).collect()
    assert mixed == mix_sources(docs.repartition(7)).collect()
    assert mixed != mix_sources(docs, seed=1).collect()


def test_default_weights_scale_with_a_power_of_source_size(frame):
    sizes = frame("source string, size long", [("a", 900), ("b", 100)])
    assert_rows(repetition_rates(sizes), [("a", 900, 750 / 900), ("b", 100, 2.5)])
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(sizes, {"a": -1})


def test_mix_sources_handles_edge_case_rows(frame):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "long " * 100_000)]
    counts = Counter(
        row[:2]
        for row in mix_sources(
            frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows), epochs=20
        ).collect()
    )
    assert set(counts) == set(rows)
    assert counts[9005, "a repeated row"] % 2 == 0
    assert mix_sources(frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows), {}).isEmpty()
    untyped_source_df = frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows).withColumn(
        "source", F.lit(None)
    )
    assert not mix_sources(untyped_source_df, {None: 1}, epochs=5).isEmpty()


def test_query_returns_about_one_epoch_of_complete_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    mixed = queries.source_mixture(spark, sample_dir).collect()
    assert {row[:2] for row in mixed} <= set(docs)
    assert len(mixed) == pytest.approx(len(docs), rel=0.1)
