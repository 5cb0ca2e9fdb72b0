"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random

import duckdb
import pytest

from foldfit.llm import queries
from foldfit.llm.decontamination import decontaminate, find_contamination
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    assert_no_text_is_shuffled,
    assert_columns_preserved,
    reference_tokenize,
    generate_text,
    replace_words,
    create_test_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(30, 1)


def _brute_force_contamination(docs, items, ngram_size=13):
    ngram_index = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + ngram_size]), set()).add(item_id)
    for doc_id, text in set(docs):
        words, matched_positions, item_ids = reference_tokenize(text), set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in ngram_index:
                    matched_positions.update(range(i, i + length))
                    item_ids |= ngram_index[ngram] - {None}
        starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
        ends = sorted(
            i + 1 for i in matched_positions if i + 1 not in matched_positions
        )
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), list(zip(starts, ends)), sorted(item_ids), len(
            matched_positions
        ), contaminated


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (None, generate_text(13, 2)),
        (11, "x " * 20),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "École"),
        (4, "two, words"),
        (5, generate_text(12, 3)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "École",
        QUESTION.upper().replace(" ", ",\n"),
        replace_words(QUESTION, 12, 25),
        replace_words(QUESTION, 13),
        f"{generate_text(247, 4)} {generate_text(13, 2)}",
        f"{generate_text(248, 4)} {generate_text(13, 2)}",
        f"{generate_text(12, 3)} {generate_text(12, 3)} {generate_text(11, 3)}",
        f"{generate_text(150_000, 5)} {QUESTION}",
        "x " * 20_000,
    ]
    docs = [
        *enumerate(texts),
        (None, QUESTION),
        (50, QUESTION),
        (50, QUESTION),
        (50, "other"),
    ]
    report_df = find_contamination(
        create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(report_df.collect(), _brute_force_contamination(docs, items))


@pytest.mark.parametrize("shingle_words, block_bytes", [(1, 10**6), (4, 2500)])
def test_result_is_independent_of_shingle_and_block_size(
    spark, shingle_words, block_bytes
):
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices("abc", k=rng.randrange(60)))) for i in range(100)]
    items = [
        (i, " ".join(rng.choices("abc", k=rng.randrange(3, 14)))) for i in range(12)
    ]
    input_dfs = create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    report_df = find_contamination(
        *input_dfs, 6, shingle_words=shingle_words, block_bytes=block_bytes
    )
    assert_rows_equal(report_df.collect(), _brute_force_contamination(docs, items, 6))


def test_sample_corpus_matches_sql_without_shuffling_text(spark, typical):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{typical.folder}/{name}.parquet'"
            )
        expected = connection.sql(queries.CONTAMINATION_SQL).fetchall()
    report_df = queries.benchmark_contamination(spark, typical.folder)
    assert_no_python_operators(report_df)
    assert_no_text_is_shuffled(report_df)
    assert_rows_equal(collect_rows(report_df), expected)
    assert any(row[-1] for row in expected)


def test_removes_only_contaminated_rows(spark):
    clean_rows = [
        (1, generate_text(40, 7)),
        (1, generate_text(40, 7)),
        (2, None),
        (None, "fine"),
        (3, "fine"),
    ]
    docs_df = create_test_df(spark, [*clean_rows, (3, QUESTION), (None, QUESTION)])
    clean_df = decontaminate(
        docs_df, create_test_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert_columns_preserved(clean_df, docs_df)
    assert_rows_equal(collect_rows(clean_df.select("doc_id", "text")), clean_rows)


def test_empty_tables(spark):
    assert not find_contamination(
        create_test_df(spark, []), create_test_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()
    report_df = find_contamination(
        create_test_df(spark, [(1, "a b")]), create_test_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(report_df.collect(), [(1, 2, [], [], 0, False)])
