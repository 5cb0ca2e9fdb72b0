"""Word hashing, compact min-hash windows, and pairwise passage comparison."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from xxhash import xxh32_intdigest

WORD_HASH = np.dtype("<u4")
ROUNDING_TOLERANCE = 1e-6

# SplitMix64 multipliers.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Odd multipliers and their modular inverses: the rolling hash base and a 32-bit position shuffle.
_BASE, _SHUFFLE = 0x9E3779B97F4A7C15, 0x9E3779B1
_UNBASE = pow(_BASE, -1, 1 << 64)
_RESTORE = pow(_SHUFFLE, -1, 1 << 32)
_POWER_CACHE_SIZE = 64 * 1024
# XXH32 primes, and the input length at which it switches to processing stripes.
_P1 = 0x9E3779B1
_P2 = 0x85EBCA77
_P3 = 0xC2B2AE3D
_P4 = 0x27D4EB2F
_P5 = 0x165667B1
_STRIPE_BYTES = 16


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for duplicate passages, and how many min-hashes must match to verify a candidate.

    Two of four match with probability 0.97 for a single run at similarity 0.8, and a longer passage
    contains many runs.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self):
        valid_shingle_size = 0 < self.shingle_words <= self.min_words
        if not (valid_shingle_size and 0 < self.min_agreeing <= self.n_hashes):
            raise ValueError(
                "a passage must hold a shingle, and some of the hashes must agree"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase A-Z, split on ASCII whitespace, and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxh32_intdigest, words), WORD_HASH, len(words))


def hash_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``hash_words`` of all texts and the offsets delimiting each text."""
    joined = b" ".join([b"", *texts, b"   "]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    hashes = _hash_short_words(joined, starts, ends)
    long_indices = np.flatnonzero(ends - starts >= _STRIPE_BYTES)
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxh32_intdigest(joined[start:end]) for start, end in long_spans
    ]
    return hashes, starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _hash_short_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute vectorized XXH32 hashes of words shorter than ``_STRIPE_BYTES``.

    ``text`` must have four bytes of padding after the last word.
    """
    lanes = np.ndarray(len(text) - 3, WORD_HASH, text, strides=1)
    sizes = (ends - starts).astype(WORD_HASH)
    hashes = sizes + _P5
    for offset in range(0, _STRIPE_BYTES - 4, 4):
        active = np.flatnonzero(sizes >= offset + 4)
        hashes[active] = (
            _rotate_left(hashes[active] + lanes[starts[active] + offset] * _P3, 17)
            * _P4
        )
    tail_sizes = sizes & 3
    tails = lanes[ends - tail_sizes]
    for offset in range(3):
        mixed = _rotate_left(hashes + (tails >> 8 * offset & 0xFF) * _P5, 11) * _P1
        hashes += (mixed - hashes) * (offset < tail_sizes)
    for shift, prime in ((15, _P2), (13, _P3)):
        hashes = (hashes ^ hashes >> shift) * prime
    return hashes ^ hashes >> 16


def _rotate_left(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes << bits | hashes >> 32 - bits


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each run of ``length`` word hashes via one prefix sum."""
    powers, inverse_powers = (
        _get_cached_powers()
        if len(words) <= _POWER_CACHE_SIZE
        else _compute_powers(len(words))
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.add.accumulate(words * powers[: len(words)], out=prefix_sums[1:])
    run_sums = prefix_sums[length:] - prefix_sums[:-length]
    return run_sums * inverse_powers[: len(run_sums)]


def _compute_powers(n: int) -> list[np.ndarray]:
    return [np.full(n, base, np.uint64).cumprod() for base in (_BASE, _UNBASE)]


@cache
def _get_cached_powers() -> list[np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


def permute(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Hash the tokens with one of a family of independent hash functions, selected by ``seed``."""
    hashes = tokens + np.uint64((seed + 1) * _MIX_MULTIPLIERS[0] % (1 << 64))
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes


def compact_windows(
    hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all runs of ``width`` tokens by their min-hash; each text is ``hashes[low:high]``.

    Returns each window's min-hash and the half-open range of its runs' start positions. In a text's
    Cartesian tree, every run that lies in a node's subtree and contains the node has that node's
    hash as its minimum. Adjacent windows with the same hash, caused by repeated tokens, are merged.
    """
    lows, roots, highs = _find_wide_subtrees(hashes, lows, highs, width)
    starts = np.maximum(lows, roots - width + 1)
    ends = np.minimum(roots, highs - width) + 1
    min_hashes = hashes[roots]
    is_start = np.ones(len(roots), bool)
    is_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (starts[1:] != ends[:-1])
    return min_hashes[is_start], starts[is_start], ends[np.roll(is_start, -1)]


def _find_wide_subtrees(
    hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, root and end of Cartesian subtrees of at least ``width`` tokens, in order.

    The trees of all texts are split at their roots together, one level at a time. Ties are broken
    by shuffled position, so a text of one repeated word still has a shallow tree.
    """
    priorities = np.zeros(len(hashes) + 1, np.uint64)
    priorities[:-1] = (
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint32) * _SHUFFLE
    )
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := highs - lows >= width).any():
        lows, highs = lows[is_wide], highs[is_wide]
        min_priorities = np.minimum.reduceat(priorities, _interleave(lows, highs))[::2]
        roots = (min_priorities.astype(np.uint32) * _RESTORE).astype(np.int64)
        levels.append(np.stack([lows, roots, highs]))
        lows = _interleave(lows, roots + 1)
        highs = _interleave(roots, highs)
    subtrees = np.concatenate(levels, axis=1)
    return subtrees[:, np.argsort(subtrees[1])]


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, without re-sorting the already sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def find_similar_runs(
    target: np.ndarray,
    source: np.ndarray,
    width: int,
    min_similarity: float,
    required_mask: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield the runs of at least ``width`` target shingles that match part of the source.

    A run starts and ends with a shared shingle. It matches if all its shingles are shared, or if it
    has no ``width`` consecutive unshared shingles and its Jaccard similarity to the aligned part of
    the source is at least ``min_similarity``. If a run does not match, its segments that occur only
    elsewhere in the source are checked separately. If there are none, it is searched for matching
    sub-runs and split at its largest gap. Results may overlap. If ``required_mask`` is given, runs
    that contain none of the shingles it marks are skipped.
    """
    order = np.argsort(source, kind="stable")
    sorted_source = source[order]
    pending = [np.flatnonzero(isin_sorted(target, sorted_source))]
    covered = np.zeros(len(target), bool) if required_mask is None else ~required_mask
    while pending:
        shared = pending.pop()
        if not len(shared) or shared[-1] + 1 - shared[0] < width:
            continue
        start, end = int(shared[0]), int(shared[-1]) + 1
        if covered[start:end].all():
            continue
        gaps = shared[1:] - shared[:-1] - 1
        max_gap = gaps.max(initial=0)
        if max_gap == 0:
            yield start, end
            continue
        if max_gap < width:
            max_shift = max_alignment_shift(end - start, min_similarity)
            source_pos, aligned = _align(
                target[shared], shared, sorted_source, order, max_shift
            )
            alignments = (
                [source_pos] if aligned.all() else [source_pos, source_pos[aligned]]
            )
            run, source_runs = target[start:end], [
                _covering_slice(source, pos) for pos in alignments
            ]
            if any(
                _jaccard(run, source_run) >= min_similarity
                for source_run in source_runs
            ):
                yield start, end
                continue
            segment_ids = np.append(0, np.cumsum(gaps > 0))
            if (unaligned := ~isin_sorted(segment_ids, segment_ids[aligned])).any():
                pending += [shared[unaligned], shared[~unaligned]]
                continue
            for part in _find_dense_slices(shared, source_pos, width, min_similarity):
                low = int(shared[part][0])
                high = int(shared[part][-1]) + 1
                is_new, source_run = not covered[low:high].all(), _covering_slice(
                    source, source_pos[part]
                )
                if is_new and _jaccard(target[low:high], source_run) >= min_similarity:
                    covered[low:high] = True
                    yield low, high
            # Without repeated or reordered shingles, only the dense slices can match.
            in_order = (source_pos[1:] > source_pos[:-1]).all()
            if in_order and all(
                _count_distinct(seq) == len(seq) for seq in (run, source_runs[0])
            ):
                continue
        max_gap_indices = np.flatnonzero(gaps == max_gap)
        split_index = max_gap_indices[len(max_gap_indices) // 2] + 1
        pending += [shared[:split_index], shared[split_index:]]


def max_alignment_shift(length: int, min_similarity: float) -> int:
    """Return how far insertions and deletions may shift the shingles of an aligned run."""
    return int((1 - min_similarity) * length) + 1


def _covering_slice(source: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return source[positions.min() : positions.max() + 1]


def _find_dense_slices(
    target_pos: np.ndarray, source_pos: np.ndarray, width: int, min_similarity: float
) -> Iterator[slice]:
    """Yield the fewest slices of shared shingles that cover all runs where they are dense enough.

    ``target_pos`` and ``source_pos`` are the shingles' positions in each passage. Similarity is
    computed by position here, which reduces it to a difference of two scores for all runs at once.
    """
    distances = target_pos + np.append(0, np.cumsum(abs(np.diff(source_pos))))
    scores = (1 + min_similarity) * np.arange(
        len(target_pos)
    ) - min_similarity * distances
    suffix_max = np.maximum.accumulate(scores[::-1])
    last_indices = (
        len(target_pos)
        - 1
        - suffix_max.searchsorted(scores - (1 - min_similarity) - ROUNDING_TOLERANCE)
    )
    starts = np.flatnonzero(target_pos[last_indices] + 1 - target_pos >= width)
    ends, longest = np.unique(
        np.maximum.accumulate(last_indices[starts] + 1), return_index=True
    )
    starts, index = starts[longest], 0
    while index < len(ends):
        yield slice(starts[index], ends[index])
        index = max(index + 1, starts.searchsorted(ends[index]) - 1)


def _align(
    shingles: np.ndarray,
    target_pos: np.ndarray,
    sorted_source: np.ndarray,
    order: np.ndarray,
    max_shift: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's source position nearest the dominant offset, and an alignment mask.

    The mask marks positions within ``max_shift`` of the run's expected range in the source.
    ``target_pos`` gives the shingles' target positions, and ``sorted_source`` is ``source[order]``.
    Each distinct shingle has one vote, split among its occurrences. Votes for offsets up to
    ``max_shift`` apart are pooled, because insertions and deletions shift the offset.
    """
    lows = sorted_source.searchsorted(shingles)
    if (sorted_source.take(lows + 1, mode="wrap") != shingles).all() and np.ptp(
        order[lows] - target_pos
    ) <= max_shift:
        return order[lows], np.ones(len(target_pos), bool)

    unique, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    lows = sorted_source.searchsorted(unique)
    counts = sorted_source.searchsorted(unique, side="right") - lows
    group_starts = np.cumsum(counts) - counts
    group_ids = np.repeat(np.arange(len(unique)), counts)
    occurrences = order[(lows - group_starts)[group_ids] + np.arange(len(group_ids))]

    offsets, offset_ids = np.unique(
        occurrences - target_pos[first_indices][group_ids], return_inverse=True
    )
    votes = np.bincount(offset_ids, 1 / counts[group_ids])
    cumulative_votes = np.append(0, np.cumsum(votes))
    left = offsets.searchsorted(offsets - max_shift)
    right = offsets.searchsorted(offsets + max_shift + 1)
    best_band = np.argmax(cumulative_votes[right] - cumulative_votes[left])
    expected = (
        target_pos
        + offsets[
            left[best_band] + np.argmax(votes[left[best_band] : right[best_band]])
        ]
    )

    next_indices = (group_ids * len(order) + occurrences).searchsorted(
        inverse * len(order) + expected
    )
    group_bounds = group_starts[inverse], (group_starts + counts - 1)[inverse]
    below, above = (
        occurrences[np.clip(index, *group_bounds)]
        for index in (next_indices - 1, next_indices)
    )
    source_pos = np.where(abs(below - expected) <= abs(above - expected), below, above)
    return source_pos, (source_pos >= expected[0] - max_shift) & (
        source_pos <= expected[-1] + max_shift
    )


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[first_occurrence_mask(sorted_values)]


def first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    is_first = np.empty(len(sorted_values), bool)
    is_first[:1], is_first[1:] = True, sorted_values[1:] != sorted_values[:-1]
    return is_first


def _count_distinct(values: np.ndarray) -> int:
    return np.count_nonzero(first_occurrence_mask(np.sort(values)))


def _jaccard(first: np.ndarray, second: np.ndarray) -> float:
    n_union = _count_distinct(np.concatenate([first, second]))
    return (_count_distinct(first) + _count_distinct(second) - n_union) / n_union
