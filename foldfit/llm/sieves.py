"""A size-bounded Bloom filter for dropping unmatched rows before a join's shuffle.

There are no false negatives. The false positive rate is about 1% and rises once the filter reaches
its maximum size, so an exact join is still required afterwards.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

_HASHES_PER_SLOT = 4
_MAX_SLOTS = 4 * 1024 * 1024
# Each hash sets three of its slot's 64 bits, indexed by the hash's 6-bit fields at these offsets.
_SHIFTS = (26, 32, 38)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from the 64-bit hashes in a materialized DataFrame.

    The filter uses two bytes per hash, up to 32 MB.
    """
    slots = np.zeros(min(df.count() // _HASHES_PER_SLOT + 1, _MAX_SLOTS), np.int64)
    bit_indices = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), index) for index in bit_indices
    )
    slot_masks = (
        df.groupBy(pmod(hash_col, lit(len(slots))).alias("slot"))
        .agg(bit_or(reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)).alias("bits"))
        .toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def might_contain(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed hashes that may be in the Bloom filter ``sieve``."""
    slots = sieve[hashes % len(sieve)]
    return (
        reduce(
            np.bitwise_and, (slots >> (hashes >> shift & 63) for shift in _SHIFTS), 1
        )
        == 1
    )
