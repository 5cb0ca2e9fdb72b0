"""Test compact windows against sliding minima, and removed spans against brute-force search."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldfit.llm import near_repeats, passages, queries, substring_dedup
from foldfit.llm.passages import (
    compact_windows,
    rolling_hashes,
    hash_words,
    permute,
    find_similar_runs,
)
from foldfit.llm.substring_dedup import (
    PassageRules,
    cut_repeated_passages,
    remove_repeated_passages,
)
from foldfit.sources.folders import materialize
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    replace_words,
    split_on_whitespace,
    create_test_df,
)

PASSAGE = generate_text(50, 1)


def _find_duplicate_word_positions(docs, ngram_size):
    """Return each document's word positions in n-grams that also occur under a smaller doc ID."""
    first_doc_ids, positions = {}, {}
    for doc_id, text in sorted(docs):
        words, positions[doc_id] = (
            split_on_whitespace(text.encode().lower().decode()),
            set(),
        )
        for i in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(" ".join(words[i : i + ngram_size]), doc_id)
                != doc_id
            ):
                positions[doc_id].update(range(i, i + ngram_size))
    return positions


def _hash_shingles(text):
    return rolling_hashes(hash_words(text.encode()), 5)


def _assert_removed_spans_complete_and_valid(docs, rows, rules):
    exact_positions = _find_duplicate_word_positions(docs, rules.min_words)
    shared_positions = _find_duplicate_word_positions(docs, rules.shingle_words)
    texts = dict(docs)
    assert len(rows) == len(docs) and any(exact_positions.values())
    for row in rows:
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert exact_positions[row.doc_id] <= removed and row.n_removed_words == len(
            removed
        )
        assert len(
            removed & shared_positions[row.doc_id]
        ) >= rules.min_similarity * len(removed)
        assert all(end - start >= rules.min_words for start, end in row.spans)
        assert all(source_id < row.doc_id for source_id in row.source_ids)
        words = split_on_whitespace(texts[row.doc_id])
        assert split_on_whitespace(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1), st.integers(1, 8)
)
def test_compact_windows_cover_each_run_once_with_its_min_hash(texts, width):
    hashes = permute(np.array(sum(texts, []), np.uint64), 0)
    bounds = np.cumsum([0, *map(len, texts)])
    windows = zip(*compact_windows(hashes, bounds[:-1], bounds[1:], width))
    run_starts = [
        pos
        for low, high in zip(bounds, bounds[1:])
        for pos in range(low, high - width + 1)
    ]
    expected = [(pos, hashes[pos : pos + width].min()) for pos in run_starts]
    assert [
        (pos, min_hash) for min_hash, start, end in windows for pos in range(start, end)
    ] == expected


def test_deduplicates_sample_corpus(spark, typical):
    docs = [(doc["doc_id"], doc["text"]) for doc in typical.dicts("documents")]
    rows = queries.deduplicated_texts(spark, typical.folder).collect()
    _assert_removed_spans_complete_and_valid(docs, rows, PassageRules())


def test_finds_duplicates_despite_earlier_partial_matches_and_skew(spark, monkeypatch):
    """Texts are built from a few short phrases, so most min-hashes first occur elsewhere."""
    monkeypatch.setattr(substring_dedup, "SMALL_BYTES", 100)
    monkeypatch.setattr(substring_dedup, "_STRETCHES_PER_SALT", 3)
    rng = random.Random(0)
    phrases = [generate_text(4 + seed % 5, seed) for seed in range(12)]
    docs = [
        (doc_id, " ".join(rng.choices(phrases, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    rules = PassageRules(min_words=16, shingle_words=3)
    rows = cut_repeated_passages(create_test_df(spark, docs), rules).collect()
    _assert_removed_spans_complete_and_valid(docs, rows, rules)


def test_handles_near_duplicates_and_edge_case_rows(spark):
    essay = generate_text(200, 2)
    long_text = generate_text(100_000, 3)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, f"{generate_text(30, 4)} {PASSAGE} {generate_text(30, 5)} {essay}"),
        (2, f"{generate_text(30, 6)} {generate_text(49, 1)} {generate_text(30, 7)}"),
        (3, replace_words(essay, *range(0, 200, 12))),
        *[(4, f"{generate_text(60, 8)} {generate_text(60, 8)}")] * 2,
        (5, long_text),
        (6, "x " * 5000),
        (None, PASSAGE),
    ]
    removal_cases = {
        (10, f"  é\tb\n{PASSAGE.upper()}\n\nc  "): ("  é\tb\nc  ", 50, [(2, 52)], [1]),
        (11, f"a {replace_words(essay, 45, 90, 135, 170)} b"): (
            "a b",
            200,
            [(1, 201)],
            [1],
        ),
        (12, f"{long_text} a {PASSAGE}"): (
            "a ",
            100_050,
            [(0, 100_000), (100_001, 100_051)],
            [1, 5],
        ),
        (13, "x\n" * 70): ("", 70, [(0, 70)], [6]),
    }
    result_df = cut_repeated_passages(
        create_test_df(spark, [*unchanged, *removal_cases, *removal_cases])
    )
    expected = [(*row, 0, [], []) for row in unchanged]
    expected += [
        (doc_id, *outcome) for (doc_id, _), outcome in removal_cases.items()
    ] * 2
    assert_rows_equal(result_df.collect(), expected)


def test_recall_just_above_similarity_threshold(spark):
    """Replacing 2 of 100 words gives 0.81 similarity and no exact match of the minimum length."""
    docs = []
    for seed in range(0, 1000, 5):
        passage = generate_text(100, seed)
        padding = [generate_text(40, seed + i) for i in range(1, 5)]
        docs += [(seed, f"{padding[0]} {passage} {padding[1]}")]
        docs += [
            (seed + 1, f"{padding[2]} {replace_words(passage, 33, 66)} {padding[3]}")
        ]
    modified_rows = (
        cut_repeated_passages(create_test_df(spark, docs))
        .where("n_removed_words > 0")
        .collect()
    )
    assert all(
        (row.spans, row.source_ids) == ([(40, 140)], [row.doc_id - 1])
        for row in modified_rows
    )
    assert len(modified_rows) >= 0.95 * 200


def test_finds_near_duplicate_in_long_source_with_earlier_partial_match(spark):
    docs, expected = [], []
    for seed in range(0, 100, 5):
        passage = generate_text(100, seed)
        line = " ".join(passage.split()[40:60])
        docs += [
            (
                seed,
                f"{generate_text(100, seed + 1)} {line} {generate_text(9880, seed + 2)} {passage}",
            )
        ]
        docs += [
            (
                seed + 1,
                f"{generate_text(40, seed + 3)} {replace_words(passage, 33, 66)}",
            )
        ]
        expected += [(seed, [], []), (seed + 1, [(40, 140)], [seed])]
    result_df = cut_repeated_passages(create_test_df(spark, docs)).select(
        "doc_id", "spans", "source_ids"
    )
    assert_rows_equal(result_df.collect(), expected)


def test_finds_near_duplicate_next_to_line_from_elsewhere_in_source():
    passage = generate_text(100, 1)
    line = generate_text(12, 2)
    source = _hash_shingles(f"{line} {generate_text(1000, 3)} {passage}")
    target = _hash_shingles(f"{replace_words(passage, 33, 66)} {line}")
    assert [*find_similar_runs(target, source, 46, 0.8)] == [(0, 96)]


def test_finds_near_duplicate_despite_earlier_variant(spark):
    docs = []
    for seed in range(0, 150, 3):
        passage = generate_text(100, seed)
        docs += enumerate(
            [replace_words(passage, 20, 50), passage, replace_words(passage, 33, 66)],
            seed,
        )
    last_variants = (
        cut_repeated_passages(create_test_df(spark, docs))
        .where("doc_id % 3 = 2")
        .collect()
    )
    assert [row.spans for row in last_variants] == [[(0, 100)]] * 50
    assert all(row.doc_id - 1 in row.source_ids for row in last_variants)


def _make_variant_families(sizes):
    """Generate shuffled families of padded passage variants, each edited from an earlier one."""
    rng, families = random.Random(0), []
    for family_id, size in enumerate(sizes):
        variants = [generate_text(rng.randrange(80, 200), family_id)]
        while len(variants) < size:
            parent = rng.choice(variants)
            edit_positions = rng.sample(range(len(parent.split())), rng.randrange(1, 5))
            variants.append(replace_words(parent, *edit_positions))
        rng.shuffle(variants)
        texts = [
            f"{generate_text(30, rng.random())} {v} {generate_text(30, rng.random())}"
            for v in variants
        ]
        families.append([*enumerate(texts, 1000 * family_id)])
    return families


def _brute_force_removals(families):
    """Compare every run of every pair. Edits preserve word positions, so no alignment is needed."""
    removed = set()
    for family in families:
        for (_, source), (doc_id, target) in combinations(family, 2):
            shared_positions = np.flatnonzero(
                _hash_shingles(source) == _hash_shingles(target)
            )
            for i, start in enumerate(shared_positions):
                lengths = shared_positions[i:] + 1 - start
                n_shared = np.arange(len(shared_positions) - i) + 1
                match_lengths = lengths[
                    (lengths >= 46) & (n_shared / (2 * lengths - n_shared) >= 0.8)
                ]
                if len(match_lengths):
                    removed.update(
                        (doc_id, pos)
                        for pos in range(start, start + match_lengths[-1] + 4)
                    )
    return removed


def test_variant_family_removals_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "_GROWTH", 4)
    monkeypatch.setattr(near_repeats, "SMALL_BYTES", 100)
    families = _make_variant_families([3, 4, 5, 8] * 10 + [60])
    rows = cut_repeated_passages(create_test_df(spark, sum(families, []))).collect()
    removed = {
        (row.doc_id, pos) for row in rows for span in row.spans for pos in range(*span)
    }
    assert removed == _brute_force_removals(families)


def test_candidates_are_generated_per_block_not_per_document_pair(spark, monkeypatch):
    candidate_counts = []
    original_candidates = near_repeats._candidates

    def candidates_spy(*tables):
        candidates_df = original_candidates(*tables)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(near_repeats, "_candidates", candidates_spy)
    monkeypatch.setattr(near_repeats, "_BLOCK_WORDS", 16 * 1024, raising=False)
    rng = random.Random(0)
    passage = generate_text(200, 1)
    family = [
        (doc_id, replace_words(passage, *rng.sample(range(200), 7)))
        for doc_id in range(120)
    ]
    rows = cut_repeated_passages(create_test_df(spark, family)).collect()
    removed = {
        (row.doc_id, pos) for row in rows for span in row.spans for pos in range(*span)
    }
    assert removed == _brute_force_removals([family])
    assert 0 < sum(candidate_counts) <= 8 * len(family)


def test_only_removed_spans_and_excerpts_remain_on_disk_for_near_duplicate_search(
    spark, tmp_path, monkeypatch
):
    stored_dirs = set()
    original_further_cuts = substring_dedup.further_cuts

    def further_cuts_spy(*args):
        stored_dirs.update(file.parent for file in tmp_path.rglob("*.parquet"))
        return original_further_cuts(*args)

    monkeypatch.setattr(substring_dedup, "further_cuts", further_cuts_spy)
    monkeypatch.setattr(
        "foldfit.sources.folders._shared_folder", lambda _: str(tmp_path)
    )
    deduplicated_df = remove_repeated_passages(
        create_test_df(spark, [(1, PASSAGE), (2, PASSAGE)])
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [1] and len(
        stored_dirs
    ) == 2


def test_excerpts_are_extracted_without_shuffle_after_intermediate_cleanup(
    spark, tmp_path, monkeypatch, many_partitions
):
    stored_columns = set()
    plans = []
    original_excerpts_with_cuts = substring_dedup.excerpts_with_cuts

    def excerpts_with_cuts_spy(excerpts, cuts):
        stored_columns.update(
            *(pq.read_schema(file).names for file in tmp_path.rglob("*.parquet"))
        )
        plans.append(explain_plan(excerpts))
        return original_excerpts_with_cuts(excerpts, cuts)

    monkeypatch.setattr(substring_dedup, "excerpts_with_cuts", excerpts_with_cuts_spy)
    monkeypatch.setattr(
        "foldfit.sources.folders._shared_folder", lambda _: str(tmp_path)
    )
    deduplicated_df = remove_repeated_passages(
        create_test_df(spark, [(1, PASSAGE), (2, PASSAGE)])
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]
    assert "words" in stored_columns and not stored_columns & {"min_hash", "unsettled"}
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_source_lookup_excludes_non_probe_shingles(spark, monkeypatch):
    emitted_count = spark.sparkContext.accumulator(0)
    original_shingle_batches = near_repeats._shingle_batches

    def shingle_batches_spy(*args, **kwargs):
        for batch in original_shingle_batches(*args, **kwargs):
            emitted_count.add(len(batch))
            yield batch

    monkeypatch.setattr(near_repeats, "_shingle_batches", shingle_batches_spy)
    passage = generate_text(100, 0)
    long_text = generate_text(10_000, 1)
    texts = [
        replace_words(passage, 20, 50),
        passage,
        replace_words(passage, 33, 66),
        long_text,
        long_text,
    ]
    rows = cut_repeated_passages(create_test_df(spark, [*enumerate(texts)])).collect()
    spans = {row.doc_id: row.spans for row in rows}
    assert [spans[2], spans[3], spans[4]] == [[(0, 100)], [], [(0, 10_000)]]
    # Every shingle is emitted once for counting; only a few are emitted again.
    assert 20_000 < emitted_count.value < 22_000


def test_windows_and_shingles_are_not_emitted_as_individual_rows(spark, monkeypatch):
    docs_df = create_test_df(
        spark, [(doc_id, generate_text(30_000, 1)) for doc_id in (1, 2)]
    )
    emitted_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                emitted_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    result_df = cut_repeated_passages(docs_df).select("doc_id", "spans")
    assert_rows_equal(result_df.collect(), [(1, []), (2, [(0, 30_000)])])
    # The texts have about 10,000 windows and 60,000 shingles.
    assert 0 < emitted_count.value < 500


def test_variant_family_removals_match_brute_force_with_many_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr("foldfit.llm.bundles._BUCKET_RECORDS", 100)
    families = _make_variant_families([3, 4, 5, 8] * 3)
    rows = cut_repeated_passages(create_test_df(spark, sum(families, []))).collect()
    removed = {
        (row.doc_id, pos) for row in rows for span in row.spans for pos in range(*span)
    }
    assert removed == _brute_force_removals(families)


def test_each_duplicate_window_matches_first_occurrence_once(spark, monkeypatch):
    """Cover a large duplicate group, duplicate pairs and repeated input rows."""
    monkeypatch.setattr("foldfit.llm.bundles._BUCKET_RECORDS", 100)
    rules = PassageRules()
    first_window_by_hash = {}
    expected = []
    docs = [(doc_id, PASSAGE) for doc_id in range(-20, 20)]
    docs += [(doc_id, generate_text(200, doc_id // 2)) for doc_id in range(20, 25)]
    for doc_id, text in docs:
        for hash_index in range(rules.n_hashes):
            hashes = permute(_hash_shingles(text), hash_index)
            min_hashes, *bounds = compact_windows(
                hashes, np.array([0]), np.array([len(hashes)]), 46
            )
            for min_hash, start, end in np.column_stack(
                [min_hashes.view(np.int64), *bounds]
            ).tolist():
                if (
                    source := first_window_by_hash.setdefault(
                        min_hash, (doc_id, start, end)
                    )
                )[0] != doc_id:
                    expected.append((doc_id, start, end, min_hash, source))
    texts_df = create_test_df(spark, docs + docs[::3]).selectExpr(
        "doc_id", "cast(text as binary) as text"
    )
    assert_rows_equal(
        substring_dedup._match_windows(texts_df, rules, materialize).collect(), expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=20)).map(b" ".join)))
def test_batch_hashing_matches_per_text_hashing(texts):
    variable_length_words = b" ".join(
        b"Abcdefghijklmnopqrstuvwxyz"[:length] for length in range(27)
    )
    texts = [
        *(text.encode() for text in EDGE_CASE_TEXTS[1:]),
        bytes(range(256)),
        variable_length_words,
        *texts,
    ]
    hashes, bounds = passages.hash_texts(texts)
    batch_hashes = [hashes[low:high].tobytes() for low, high in zip(bounds, bounds[1:])]
    assert batch_hashes == [hash_words(text).tobytes() for text in texts]


def test_drops_fully_duplicated_documents(spark):
    docs_df = create_test_df(
        spark, [(1, PASSAGE), (2, PASSAGE), (3, f"{PASSAGE} more"), (4, None), (5, "")]
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert_columns_preserved(deduplicated_df, docs_df)
    expected = [(1, PASSAGE), (3, "more"), (4, None), (5, "")]
    assert_rows_equal(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert not cut_repeated_passages(create_test_df(spark, [])).collect()


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="must agree"):
        PassageRules(n_hashes=2, min_agreeing=3)
