"""Allow or block URLs using a few explicit rules, falling back to logistic regression.

The model's features are hashed character n-grams of the host and path. Its weights are embedded in
the query plan as a literal, so classification is a single projection with no shuffle, join or
Python UDF.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from foldfit.llm.expressions import ascii_lower, evaluate_once, null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_STEPS, _MOMENTUM = 200, 0.95


class UrlRule(NamedTuple):
    """A rule applying ``verdict`` to a host and its subdomains, for paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """Logistic model: the log-odds of blocking are the intercept plus the n-gram bucket weights."""

    intercept: float
    weights: Sequence[float]

    def probability(self, host: Column, path: Column) -> Column:
        weights_csv = ",".join(f"{weight:.4g}" for weight in self.weights)
        weights = split(lit(weights_csv), ",").cast("array<double>")
        buckets = _ngram_buckets(host, path, len(self.weights))
        log_odds = aggregate(
            buckets, lit(self.intercept), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score`` per row.

    The longest matching rule takes precedence. Ties go to the longer host, then to the block rule.
    If no rule matches, ``rule`` is null and the URL is blocked if its score exceeds the threshold.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path runs from there to ``?`` or ``#``. Both are empty for null URLs and URLs without
    ``://``, which the model scores as usual. URLs are not truncated. Duplicate rows and rows with a
    null id each produce their own output row.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in reversed(sorted_rules)
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.select("page_id", *extract_host_and_path("url"))
    scored = parsed.withColumns(
        {"fit": best_match, "score": model.probability(host, path)}
    )
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("fit")[0].alias("rule"),
        coalesce(col("fit")[1], model_verdict).alias("verdict"),
        "score",
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_buckets: int = 1 << 14,
    penalty: float = 3e-4,
) -> UrlModel:
    """Fit L2-regularized logistic regression to a small table of ``url`` and boolean ``blocked``.

    Inputs with more than ``max_examples`` distinct rows are downsampled to that size by hash. Rows
    containing nulls are ignored. If no rows remain, the model predicts 0.5 for every URL.
    """
    valid_df = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = valid_df.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    examples = sample.select(
        _ngram_buckets(*extract_host_and_path("url"), n_buckets), "blocked"
    ).collect()
    if not examples:
        return UrlModel(0.0, [0.0] * n_buckets)
    buckets, labels = zip(*examples)
    *weights, intercept = _fit_logistic_regression(
        [[*indices, n_buckets] for indices in buckets], np.array(labels), penalty
    )
    return UrlModel(intercept, weights)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets of host and path, each wrapped in boundary markers."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        def hash_ngrams_of_length(characters: Column, length: int) -> Column:
            starts = sequence(lit(1), greatest(size(characters) - length + 1, lit(1)))
            return transform(
                starts,
                lambda start: xxhash64(
                    lit(namespace), F.slice(characters, start, length)
                ),
            )

        characters = split(concat(lit("^"), ascii_lower(text), lit("$")), "")
        return evaluate_once(
            characters,
            lambda chars: concat(
                *(hash_ngrams_of_length(chars, n) for n in _NGRAM_LENGTHS)
            ),
        )

    hashes = concat(hash_ngrams("host", host), hash_ngrams("path", path))
    return array_distinct(
        transform(hashes, lambda h: pmod(h, lit(n_buckets)).cast("int"))
    )


def _fit_logistic_regression(
    features: list[list[int]], labels: np.ndarray, penalty: float
) -> list[float]:
    """Run Nesterov accelerated gradient descent on binary features. Each step is scaled by a bound
    on the feature's curvature, so rare and frequent n-grams converge at a similar rate.
    """
    sizes = np.array([len(indices) for indices in features])
    rows = np.repeat(np.arange(len(labels)), sizes)
    columns = np.concatenate(features)
    curvature = np.bincount(columns, sizes[rows]) / (4 * len(labels)) + penalty
    weights = lookahead = np.zeros(len(curvature))
    for _ in range(_STEPS):
        probabilities = (1 + np.tanh(np.bincount(rows, lookahead[columns]) / 2)) / 2
        errors = (probabilities - labels) / len(labels)
        new_weights = (
            lookahead
            - (np.bincount(columns, errors[rows]) + penalty * lookahead) / curvature
        )
        weights, lookahead = new_weights, new_weights + _MOMENTUM * (
            new_weights - weights
        )
    return weights.tolist()
