"""Test pruning bounds against exhaustive comparison. All texts are synthetic."""

import random

import numpy as np
import pytest

from foldfit.llm import run_bounds
from foldfit.llm.passages import (
    PassageRules,
    rolling_hashes,
    hash_words,
    find_similar_runs,
)
from foldfit.llm.run_bounds import SourcePassages, TargetPassage
from tests.llm.corpus import generate_text, replace_words


def _hash_shingles(text, rules):
    return rolling_hashes(hash_words(text.encode()), rules.shingle_words)


def _find_matching_sources(target_hashes, remaining_mask, sources, rules):
    shingle_mask = (
        np.convolve(remaining_mask, np.ones(rules.shingle_words), "valid") > 0
    )
    match_args = rules.min_shingles, rules.min_similarity, shingle_mask
    return {
        i
        for i, source in enumerate(sources)
        if any(find_similar_runs(target_hashes, source, *match_args))
    }


def _apply_random_edits(words, vocabulary, rng):
    """Randomly replace, delete, insert or repeat words, or copy them from elsewhere in the text."""
    words = [*words]
    for _ in range(rng.randrange(1, 6)):
        pos = rng.randrange(len(words))
        copy_start = rng.randrange(len(words))
        n = rng.randrange(20)
        new_words = rng.choices(vocabulary, k=n)
        edits = [
            [],
            new_words[:1],
            new_words[:2],
            new_words,
            new_words[:1] * 3 * n,
            words[copy_start : copy_start + n],
        ]
        words[pos : pos + rng.randrange(3)] = rng.choice(edits)
    return " ".join(words)


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(16, 3, 0.6), PassageRules(10, 1, 0.95)]
)
def test_pruning_keeps_all_matching_sources(rules, monkeypatch):
    monkeypatch.setattr(run_bounds, "_CELLS", 600)
    rng, n_matches = random.Random(0), 0
    for _ in range(150):
        vocabulary = generate_text(rng.choice([3, 10, 1000]), 1).split()
        words = rng.choices(vocabulary, k=rng.randrange(60, 160))
        target_hashes, *sources = (
            _hash_shingles(_apply_random_edits(words, vocabulary, rng), rules)
            for _ in range(9)
        )
        sources = [source for source in sources if np.isin(target_hashes, source).any()]
        remaining_mask = np.zeros(len(target_hashes) + rules.shingle_words - 1, bool)
        start = rng.randrange(len(target_hashes))
        remaining_mask[start : start + rng.choice([1, 10, 200])] = True
        target, matches = TargetPassage(
            target_hashes, remaining_mask, rules
        ), _find_matching_sources(target_hashes, remaining_mask, sources, rules)
        assert matches <= {
            *SourcePassages(sources).worth_comparing(target, np.arange(len(sources)))
        }
        probes = target_hashes[
            target.necessary_shingles(
                sum(np.isin(target_hashes, source) for source in sources), None
            )
        ]
        assert all(np.isin(probes, sources[i]).any() for i in matches)
        n_matches += len(matches)
    assert n_matches > 100


def test_fast_bound_has_no_false_negatives():
    rng = np.random.default_rng(0)
    rules = PassageRules(8, 3, 0.6)
    outcomes = set()
    for _ in range(2000):
        shingles = rng.integers(rng.choice([4, 1000]), size=30, dtype=np.uint64)
        shared_mask = rng.random(30) < rng.random()
        remaining_mask = rng.random(32) < 0.1
        may_remove_words = TargetPassage(
            shingles, remaining_mask, rules
        ).could_lose_words(shared_mask)
        outcomes.add(
            (
                run_bounds.covers_remaining_word(shared_mask, remaining_mask, rules),
                may_remove_words,
            )
        )
    assert outcomes == {(False, False), (True, False), (True, True)}


def test_pruning_is_exact_for_word_substitutions():
    rng = random.Random(0)
    rules = PassageRules()
    passage = generate_text(200, 1)
    variants = (replace_words(passage, *rng.sample(range(200), 7)) for _ in range(200))
    target_hashes, *sources = (_hash_shingles(variant, rules) for variant in variants)
    remaining_mask = np.ones(200, bool)
    candidates = {
        *SourcePassages(sources).worth_comparing(
            TargetPassage(target_hashes, remaining_mask, rules), np.arange(len(sources))
        )
    }
    assert candidates == _find_matching_sources(
        target_hashes, remaining_mask, sources, rules
    ) and 0 < len(candidates) < len(sources)


def test_frequent_line_next_to_repeated_word_yields_no_probes():
    rules = PassageRules()
    shingles = _hash_shingles(f"{generate_text(13, 1)} {'la ' * 70}", rules)
    counts = np.repeat([5000, 0, 2], [9, 4, 66])
    remaining_mask = np.arange(83) < 13
    assert not len(
        TargetPassage(shingles, remaining_mask, rules).necessary_shingles(counts, None)
    )
