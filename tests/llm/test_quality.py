"""Tests for quality metrics (against a Python reference) and host blocking. Junk text is synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from foldfit.llm import joins, queries
from foldfit.llm.quality import (
    MEASURES,
    filter_quality,
    fit_beta_prior,
    evaluate_quality,
)
from foldfit.sources.tables import create_small_dataframe
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_hash_partitioning,
    assert_columns_preserved,
    generate_text,
    split_on_whitespace,
    create_test_df,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def _compute_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c d a b c A b c",
        f"{generate_text(100_000, 1)}\n{generate_text(9, 1)}",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    quality_df = evaluate_quality(
        create_test_df(spark, [(*row, None) for row in rows], DOCS_SCHEMA)
    )
    expected = [(doc_id, *_compute_quality_metrics(text)) for doc_id, text in rows]
    assert_rows_equal(
        collect_rows(quality_df.select("doc_id", *MEASURES[:5])), expected
    )


def test_rule_thresholds(spark):
    cases = {
        generate_text(50, 1): [],
        generate_text(49, 1): ["too_short"],
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}": [],
        f"{generate_text(25, 1)} {generate_text(49, 2)} {generate_text(25, 1)}": [
            "repetitive"
        ],
        generate_text(60, 1) + "#" * 6: [],
        generate_text(60, 1) + "#" * 7: ["symbols"],
        generate_text(60, 1) + "\nagain" * 3: [],
        generate_text(60, 1) + "\nagain" * 4: ["duplicate_lines"],
        generate_text(60, 1) + "x" * 1000: ["word_length"],
    }
    quality_df = evaluate_quality(
        create_test_df(spark, [(*row, None) for row in enumerate(cases)], DOCS_SCHEMA)
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(cases.values())
    ]
    assert_rows_equal(
        collect_rows(quality_df.select("doc_id", "failed_rules", "kept")), expected
    )


def test_blocks_low_quality_host_but_not_host_with_few_documents(spark):
    hosts = {f"fine{i}": (4, 36) for i in range(20)}
    hosts |= {"farm": (40, 4), "small": (2, 1), None: (9, 1)}
    texts = [
        (host, ["junk"] * n_bad + [generate_text(60, 1)] * n_good)
        for host, (n_bad, n_good) in hosts.items()
    ]
    rows = [(text, host) for host, host_texts in texts for text in host_texts]
    docs_df = create_test_df(
        spark, [(i, *row) for i, row in enumerate(rows)], DOCS_SCHEMA
    )
    filtered_df = filter_quality(docs_df)
    assert_columns_preserved(filtered_df, docs_df)
    expected = [(host, n_good) for host, (_, n_good) in hosts.items() if host != "farm"]
    assert_rows_equal(
        collect_rows(filtered_df.select("source").groupBy("source").count()), expected
    )


def test_filter_does_not_shuffle_text_when_many_documents_fail(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 1000)
    rows = [
        (i, generate_text(60, i) if i % 3 else "junk", f"host{i % 2}")
        for i in range(300)
    ]
    filtered_df = filter_quality(create_test_df(spark, rows, DOCS_SCHEMA))
    assert_no_hash_partitioning(filtered_df)
    assert len(set(re.findall(r"pythonUDF\d+#\d+", explain_plan(filtered_df)))) == 1
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(300) if i % 3
    ]


def test_handles_host_blocklist_too_large_to_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 400)
    valid_text = generate_text(60, 1)
    allowed_rows = (
        [(1, valid_text, "fine")] * 60
        + [(None, valid_text, None)] * 60
        + [(2, valid_text, "null")]
    )
    blocked_rows = [
        (1, text, f"farm{i}")
        for i in range(6)
        for text in (valid_text, *EDGE_CASE_TEXTS)
    ]
    docs_df = create_test_df(spark, allowed_rows + blocked_rows, DOCS_SCHEMA)
    filtered_df = filter_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        collect_rows(filtered_df.select("doc_id", "text", "source")), allowed_rows
    )


def test_recovers_beta_prior_from_binomial_counts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    hosts_df = create_small_dataframe(spark, counts, "n_docs long, n_failed long")
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_rejects_only_low_quality_documents_in_sample_corpus(typical):
    rows = typical.run(queries.quality_verdicts)
    metrics = [
        (doc["doc_id"], *_compute_quality_metrics(doc["text"]))
        for doc in typical.dicts("documents")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
    assert_rows_equal([row[:7] for row in rows], expected)
    is_high_quality = {
        label["doc_id"]: label["quality"] == 1 for label in typical.dicts("labels")
    }
    assert all(
        row[7] == (is_high_quality[row[0]] and not row[6])
        for row in rows
        if row[0] in is_high_quality
    )


def test_empty_table(spark):
    assert not evaluate_quality(create_test_df(spark, [], DOCS_SCHEMA)).collect()
    assert not filter_quality(create_test_df(spark, [], DOCS_SCHEMA)).collect()
