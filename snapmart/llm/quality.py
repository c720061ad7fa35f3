"""Rule-based quality filtering for documents and the hosts that publish them.

If too many of a host's documents fail the rules, all of its documents are rejected. A few failures
are weak evidence for a small host, so each host's failure rate is smoothed towards the corpus rate
using a beta prior fitted to all hosts.

Text is never shuffled or copied, and is processed only by built-in Spark functions. A report scans
it once. Results that include the text scan it twice: once for host statistics and once for the
documents themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.documents import (
    text_or_empty,
    temp_column_name,
    with_struct_fields,
    with_lookup_column,
)
from snapmart.llm.expressions import WORD_PATTERN, indices, let, split_words
from snapmart.llm.steps import materialize_step

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_DOMAIN_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document and its host must meet.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in repeated word trigrams.
        word_length: Minimum and maximum mean word length.
        max_symbols_per_word: Maximum number of markup and currency characters per word.
        max_duplicate_line_share: Maximum fraction of lines that duplicate an earlier line.
        max_capital_share: Maximum fraction of word characters that are uppercase letters.
        max_host_failure_rate: Maximum smoothed fraction of a host's documents that fail a rule.
        prior_weight: Minimum and maximum weight of the prior, as a pseudo-count of documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    word_length: tuple[float, float] = (3.0, 12.0)
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    max_capital_share: float = 0.5
    max_host_failure_rate: float = 0.7
    prior_weight: tuple[float, float] = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its mean and weight (document pseudo-count)."""

    mean: float
    weight: float


def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality signals, failed rules, the host failure rate and a keep flag to each document.

    ``host`` names a column of domains or URLs. The new columns are the fields of
    :func:`text_signals`, ``base_failed``, ``failed_rules``, ``host_failure_rate`` and ``kept``. A
    document is kept if it passes every rule and its host is not rejected.

    Null or empty text has no words and fails. A document without a host is evaluated on its text
    alone, and its ``host_failure_rate`` is null. Duplicate rows are preserved and each counts
    towards its host's rate. Text is never truncated. Other columns pass through unless their names
    collide with an output column, and empty input gives an empty result.
    """
    domain = extract_domain(F.col(host))
    rate_col = temp_column_name()
    host_rates = host_failure_rates(
        _with_quality_signals(docs.select(domain.alias("domain"), "text"), rules), rules
    )
    return _with_keep_flag(
        _with_quality_signals(
            _with_host_failure_rate(docs, rate_col, domain, host_rates), rules
        ),
        rate_col,
        rules,
    )


def quality_report(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the same result as :func:`judge_documents`, including edge cases, without ``text``.

    This halves the work: signals are materialized once and reused for both hosts and documents.
    """
    domain = extract_domain(F.col(host))
    rate_col = temp_column_name()
    doc_signals = materialize_step(_with_quality_signals(docs, rules).drop("text"))
    host_rates = host_failure_rates(
        doc_signals.select(domain.alias("domain"), "failed_rules"), rules
    )
    return _with_keep_flag(
        _with_host_failure_rate(doc_signals, rate_col, domain, host_rates),
        rate_col,
        rules,
    )


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`judge_documents` keeps, preserving the input schema."""
    other_cols = F.struct("*").dropFields("text")
    packed_docs = docs.select(
        "text", F.col(host).alias("host"), other_cols.alias("others")
    )
    passing_docs = judge_documents(packed_docs, "host", rules).filter("kept")
    return passing_docs.select("text", "others.*").to(docs.schema)


def host_failure_rates(
    doc_signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``documents``, ``failures`` and the smoothed ``rate`` per non-null ``domain``."""
    host_counts = materialize_step(
        doc_signals.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_beta_prior(host_counts, rules.prior_weight)
    smoothed_failures = F.col("failures") + prior.mean * prior.weight
    return host_counts.withColumn(
        "rate", smoothed_failures / (F.col("documents") + prior.weight)
    )


def fit_beta_prior(
    host_counts: DataFrame, weight_limits: tuple[float, float]
) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``failures`` and ``documents`` by the method of moments.

    Higher overdispersion between hosts gives a lower prior weight. If there is no overdispersion, or
    the hosts are too few or too small to estimate it, the maximum weight is used.
    """
    host_size = F.col("documents").cast("double")
    host_failures = F.col("failures").cast("double")
    num_hosts, total_docs, total_failures, squared_sizes, squared_failures = (
        host_counts.agg(
            F.count("*"),
            F.sum(host_size),
            F.sum(host_failures),
            F.sum(host_size * host_size),
            F.sum(host_failures * host_failures / host_size),
        ).first()
    )
    min_weight, max_weight = weight_limits
    if not num_hosts:
        return BetaPrior(0.0, max_weight)
    mean = total_failures / total_docs
    denominator = total_docs - squared_sizes / total_docs - (num_hosts - 1)
    if not 0 < mean < 1 or denominator <= 0:
        return BetaPrior(mean, max_weight)
    chi_squared = (squared_failures - mean * total_failures) / (mean * (1 - mean))
    correlation = (chi_squared - (num_hosts - 1)) / denominator
    weight = 1 / correlation - 1 if correlation > 0 else max_weight
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))


def extract_domain(address: Column) -> Column:
    """Extract the lowercase domain of a URL or hostname, without ``www.``; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(address)), _DOMAIN_PATTERN, 1), F.lit("")
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a non-null text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once).
    """

    def compute_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    all_words = split_words(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_signals(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, prefiltering by a cheap hash before comparing exact text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["at"], ngram["at"] + (_REPEAT_WINDOW - 1))

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        )

    starts = indices(F.size(words) - (_REPEAT_WINDOW - 1))
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = F.transform(
        _filter_duplicate_keys(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    duplicates = _filter_duplicate_keys(candidates, lambda ngram: ngram["words"])
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)


def _with_host_failure_rate(
    df: DataFrame, rate_col: str, domain: Column, host_rates: DataFrame
) -> DataFrame:
    return with_lookup_column(
        df, rate_col, domain, host_rates.select("domain", "rate").toDF("key", "value")
    )


def _with_keep_flag(
    doc_signals: DataFrame, rate_col: str, rules: QualityRules
) -> DataFrame:
    host_rejected = F.coalesce(
        F.col(rate_col) > rules.max_host_failure_rate, F.lit(False)
    )
    should_keep = (F.size("failed_rules") == 0) & ~host_rejected
    return doc_signals.withColumns(
        {"host_failure_rate": F.col(rate_col), "kept": should_keep}
    ).drop(rate_col)


def _with_quality_signals(docs: DataFrame, rules: QualityRules) -> DataFrame:
    num_words = F.col("n_words")
    num_chars = F.col("word_chars")
    min_length, max_length = rules.word_length
    violations = {
        "too_short": num_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * num_words,
        "word_length": ~num_chars.between(
            min_length * num_words, max_length * num_words
        ),
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * num_words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "capitals": F.col("n_capitals") > rules.max_capital_share * num_chars,
    }
    failed_rules = F.array(
        *(F.when(failed, name) for name, failed in violations.items())
    )
    return with_struct_fields(docs, text_signals(text_or_empty())).withColumns(
        {
            "base_failed": violations["too_short"] | violations["repeated_words"],
            "failed_rules": F.array_compact(failed_rules),
        }
    )
