"""Test Bloom filter membership against the set of inserted hashes."""

import numpy as np
import pytest

from foldfit.llm import sieves
from foldfit.sources.tables import create_small_dataframe

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
DRAWN, OTHERS = np.random.default_rng(0).integers(LOWEST, HIGHEST, (2, 10_000))
INSERTED_HASHES = np.append(DRAWN, [LOWEST, -1, 0, HIGHEST])


def _build_sieve(spark, hashes):
    return sieves.build_bloom_filter(
        create_small_dataframe(spark, zip(hashes), "hash long"), "hash"
    )


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom_filter = _build_sieve(spark, INSERTED_HASHES)
    assert (
        sieves.might_contain(INSERTED_HASHES, bloom_filter).all()
        and sieves.might_contain(OTHERS, bloom_filter).mean() < 0.02
    )


@pytest.mark.parametrize("n_slots", [1, 1024])
def test_filter_size_is_capped_without_false_negatives(spark, monkeypatch, n_slots):
    monkeypatch.setattr(sieves, "_MAX_SLOTS", n_slots)
    bloom_filter = _build_sieve(spark, INSERTED_HASHES)
    assert (
        len(bloom_filter) == n_slots
        and sieves.might_contain(INSERTED_HASHES, bloom_filter).all()
    )


def test_empty_filter_rejects_all_hashes(spark):
    assert not sieves.might_contain(INSERTED_HASHES, _build_sieve(spark, [])).any()
