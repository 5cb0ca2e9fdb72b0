"""Rule-based document quality filtering and host-level blocking.

A host that mostly publishes low-quality documents is blocked entirely, since its documents that
pass the rules are suspect too. Its failure rate is first shrunk towards a beta prior fitted to all
hosts, so that a small host is not blocked for a few bad pages.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    size,
    when,
)

from foldfit.llm.batches import text_tables, to_utf8_bytes
from foldfit.llm.expressions import as_column
from foldfit.llm.joins import join_group_lookup
from foldfit.sources.folders import Store, materialize
from foldfit.sources.tables import repartition_small_scan

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self, metrics: Column) -> Column:
        """Return the names of the rules that a struct of ``MEASURES`` violates."""
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines = (
            metrics[name] for name in MEASURES
        )
        min_length, max_length = self.mean_word_length
        violations = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * n_repeat_words > self.max_repeat_percent * n_words,
            "symbols": n_symbols > self.max_symbols_per_word * n_words,
            "duplicate_lines": n_dup_lines > self.max_dup_line_share * n_lines,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row and apply the text and host rules.

    The result has ``doc_id``, ``host``, the ``MEASURES``, ``failed_rules``, the smoothed
    ``host_failure_rate``, ``host_blocked``, and ``kept``, which is true if no rule failed and the
    host is not blocked.

    Metrics cover the full text. A null or empty text has no words and fails as too short. A row
    with a null host is evaluated on its text alone. Duplicate rows and rows with a null id are
    treated like any other. A value equal to a threshold passes.
    """
    with text_tables(docs.sparkSession) as store:
        evaluated = materialize(_evaluate_texts(docs, host, rules))
        hosts = evaluate_hosts(evaluated, rules.max_host_failure_rate, store)
        host_lookup = hosts.select("host", "host_failure_rate", "host_blocked")
        joined, host_status = join_group_lookup(evaluated, col("host"), host_lookup)
    is_blocked = coalesce(host_status["host_blocked"], lit(False))
    return joined.select(
        *evaluated.columns,
        host_status["host_failure_rate"].alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def filter_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, including duplicates.

    Metrics are computed twice, to evaluate hosts and to filter, so ``docs`` should be materialized.
    This is cheaper than shuffling every text to join it to stored results: only the blocked hosts
    are joined back.
    """
    with text_tables(docs.sparkSession) as store:
        hosts = evaluate_hosts(
            _evaluate_texts(docs, host, rules), rules.max_host_failure_rate, store
        )
        blocked_hosts = hosts.where("host_blocked").select("host", "host_blocked")
        joined, host_status = join_group_lookup(
            docs, as_column(host).cast("string"), blocked_hosts
        )
    allowed_docs = joined.where(host_status.isNull()).drop(host_status)
    return allowed_docs.where(size(rules.failures(_text_measures("text"))) == 0)


def evaluate_hosts(
    evaluated_docs: DataFrame, max_failure_rate: float, store: Store = materialize
) -> DataFrame:
    """Aggregate rows with ``host`` and ``failed_rules`` into per-host counts and blocked status.

    A host is blocked if both its raw and its smoothed failure rate exceed the threshold, so the
    prior can prevent a block but never cause one.
    """
    hosts = store(
        evaluated_docs.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    n_docs = col("n_docs")
    n_failed = col("n_failed")
    smoothed_rate = (n_failed + alpha) / (n_docs + alpha + beta)
    is_blocked = least(smoothed_rate, n_failed / n_docs) > max_failure_rate
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta of true host failure rates by the beta-binomial method of moments.

    The variance beyond binomial noise (overdispersion) gives the correlation 1 / (alpha + beta + 1)
    between two documents from the same host.
    """
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    sums = map(F.sum, (n_docs, n_docs * n_docs, n_failed, n_failed * n_failed / n_docs))
    n_hosts, total_docs, squared_sizes, total_failed, squared_rates = hosts.agg(
        count("*"), *sums
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    excess = squared_rates - total_failed * mean - variance * (n_hosts - 1)
    max_excess = variance * (total_docs - squared_sizes / total_docs - (n_hosts - 1))
    weight = float(
        np.clip(max_excess / excess - 1 if excess > 0 else np.inf, *_PRIOR_WEIGHTS)
    )
    return mean * weight, (1 - mean) * weight


def _evaluate_texts(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    host = as_column(host).cast("string").alias("host")
    texts = repartition_small_scan(
        docs.select(col("doc_id").cast("long"), host, "text")
    )
    with_metrics = texts.withColumn("measures", _text_measures("text"))
    failed_rules = rules.failures(col("measures")).alias("failed_rules")
    return with_metrics.select("doc_id", "host", "measures.*", failed_rules)


def _text_measures(text_col: str) -> Column:
    """Compute the ``MEASURES`` of a text column as a struct."""
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return arrow_udf(_measure_texts, schema)(to_utf8_bytes(text_col))


def _measure_texts(texts: pa.Array) -> pa.Array:
    metrics = np.array([_measure_text(text.as_py()) for text in texts], np.int64)
    return pa.StructArray.from_arrays(metrics.reshape(-1, len(MEASURES)).T, MEASURES)


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(lines),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
