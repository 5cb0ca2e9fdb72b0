"""Tests for source mixing against hand-computed budgets and a per-leaf sorted selection."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from foldfit.llm import joins, queries
from foldfit.llm.mixing import (
    MixLevel,
    MixConfig,
    allocate_leaf_budgets,
    mix_sources,
    mix_documents,
)
from foldfit.sources.tables import create_small_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_no_python_operators,
    assert_no_hash_partitioning,
    assert_columns_preserved,
    generate_text,
    split_on_whitespace,
    create_test_df,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    "total, budgets",
    [
        (40, (15, 5, 10, 10)),
        # English web text is exhausted, so its unused budget goes to its sibling before books.
        (200, (20, 80, 50, 50)),
        (1000, (20, 200, 390, 390)),
        (10**6, (20, 200, 2000, 2000)),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, total, budgets):
    paths = [
        ["web", "en"],
        ["web", "de"],
        ["books", "fr"],
        ["books", None],
        ["web", "spam"],
    ]
    sizes = zip(paths, [10, 100, 1000, 1000, 1000])
    leaves_df = create_small_dataframe(
        spark, sizes, "path array<string>, leaf_tokens long"
    )
    config = MixConfig(
        [MixLevel("domain"), MixLevel("lang", {"en": 3, "spam": 0})], max_epochs=2
    )
    assert_rows_equal(
        collect_rows(allocate_leaf_budgets(leaves_df, config, total)),
        zip(paths, budgets),
    )


def test_each_leaf_selects_prefix_of_seeded_epoch_order(spark, many_partitions):
    rows = [
        (i, generate_text(1 + i % 9, i), "a" if i % 10 else "b") for i in range(600)
    ]
    docs_df = create_test_df(spark, rows, DOCS_SCHEMA)
    levels = [MixLevel("source", {"a": 3, "b": 1})]
    all_samples = (
        mix_sources(docs_df, MixConfig(levels, 10**9, seed=7))
        .orderBy("epoch", "draw")
        .collect()
    )
    assert len(all_samples) == 4 * 600
    remaining_tokens = {"a": 2100, "b": 700}
    expected = []
    for sample in all_samples:
        if remaining_tokens[sample.path[0]] > 0:
            remaining_tokens[sample.path[0]] -= sample.n_tokens
            expected.append(sample)
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), MixConfig(levels, 2800, seed=7)).collect(),
        expected,
    )
    reseeded_samples = mix_sources(docs_df, MixConfig(levels, 2800, seed=8)).collect()
    assert {sample.doc_id for sample in reseeded_samples} != {
        sample.doc_id for sample in expected
    }


def test_applies_same_leaf_cutoffs_with_or_without_broadcast(
    spark, many_partitions, monkeypatch
):
    sources = ["large"] * 5 + ["a", "b", "c", "null", None]
    rows = [(i, generate_text(1 + i % 7, i), sources[i % 10]) for i in range(300)]
    docs_df = create_test_df(spark, rows, DOCS_SCHEMA)
    config = MixConfig([MixLevel("source")])
    monkeypatch.setattr(joins, "SMALL_BYTES", 1000)
    mixed_df = mix_documents(docs_df, config)
    assert_no_hash_partitioning(mixed_df)
    expected = collect_rows(mixed_df.select("doc_id", "epoch"))
    assert {epoch for _, epoch in expected} == {0, 1}
    monkeypatch.setattr(joins, "SMALL_BYTES", 300)
    assert_rows_equal(
        collect_rows(mix_sources(docs_df, config).select("doc_id", "epoch")), expected
    )


@pytest.mark.parametrize("total, n_uses", [(0, 0), (20, 4), (21, 5)])
def test_budget_at_epoch_boundary(spark, total, n_uses):
    docs_df = create_test_df(spark, [(i, None, "x") for i in range(4)], DOCS_SCHEMA)
    assert (
        mix_documents(
            docs_df, MixConfig([MixLevel("source")], total, tokens=lit(5))
        ).count()
        == n_uses
    )


def test_sample_corpus_mix_matches_domain_weights(spark, typical):
    mixed_df = queries.source_mix(spark, typical.folder)
    assert_no_python_operators(mixed_df)
    rows = mixed_df.collect()
    tokens_by_domain = defaultdict(int)
    for row in rows:
        tokens_by_domain[row.domain] += row.n_tokens
    budget = sum(
        len(split_on_whitespace(doc["text"])) for doc in typical.dicts("documents")
    )
    total = sum(tokens_by_domain.values())
    assert budget <= total <= 1.15 * budget and max(row.epoch for row in rows) == 2
    proportions = {
        domain: tokens / total for domain, tokens in tokens_by_domain.items()
    }
    assert proportions == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)


def test_handles_edge_case_rows(spark):
    selected_rows = [
        (1, "a b", "x"),
        (1, "a b", "y"),
        (None, "c", None),
        (2, generate_text(100_000, 1), "x"),
    ]
    docs_df = create_test_df(
        spark,
        [
            *selected_rows,
            selected_rows[0],
            (3, None, "x"),
            (4, " ", "z"),
            (5, "d", "off"),
        ],
        DOCS_SCHEMA,
    )
    config = MixConfig(
        [MixLevel("source", {"off": 0})], total_tokens=10**9, max_epochs=2
    )
    mixed_df = mix_documents(docs_df.withColumn("epoch", lit("old")), config)
    assert_columns_preserved(mixed_df.drop("epoch"), docs_df)
    expected = [(*row, epoch) for row in selected_rows for epoch in (0, 1)]
    assert_rows_equal(
        collect_rows(mixed_df.select("doc_id", "text", "source", "epoch")), expected
    )


def test_empty_table(spark):
    assert not mix_sources(
        create_test_df(spark, [], DOCS_SCHEMA), MixConfig([MixLevel("source")])
    ).collect()


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="needs a level"):
        MixConfig([])
