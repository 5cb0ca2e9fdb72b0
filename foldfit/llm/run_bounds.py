"""Upper bounds for pruning candidate sources before ``passages.find_similar_runs`` compares them.

The bounds operate on *segments*: contiguous spans of shared shingles. A similar run remains similar
when extended to its segment boundaries, so only runs from one segment to a later one are checked.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from foldfit.llm.passages import (
    ROUNDING_TOLERANCE,
    PassageRules,
    max_alignment_shift,
    distinct,
    isin_sorted,
    first_occurrence_mask,
)

_CELLS = 64 * 1024


def covers_remaining_word(
    shared_mask: np.ndarray, remaining_mask: np.ndarray, rules: PassageRules
) -> bool:
    """Check whether a long enough run of shared shingles, similar or not, covers a remaining word.

    If not, ``TargetPassage.could_lose_words`` is also false, so there is no need to build a
    ``TargetPassage``.
    """
    positions = np.flatnonzero(shared_mask)
    if not len(positions):
        return False
    breaks = np.flatnonzero(positions[1:] - positions[:-1] > rules.min_shingles)
    return any(
        last + 1 - first >= rules.min_shingles
        and remaining_mask[first : last + rules.shingle_words].any()
        for first, last in zip(
            [positions[0], *positions[breaks + 1]], [*positions[breaks], positions[-1]]
        )
    )


class TargetPassage:
    """A passage's shingles and their contributions to run similarity when shared or unmatched."""

    def __init__(
        self, shingles: np.ndarray, remaining_mask: np.ndarray, rules: PassageRules
    ):
        self.shingles = shingles
        self.rules = rules
        self.n_uncut = _prefix_sums(remaining_mask)
        order = shingles.argsort(kind="stable")
        is_first = first_occurrence_mask(shingles[order])
        self.distinct = shingles[order[is_first]]
        self.which = np.empty_like(order)
        self.which[order] = is_first.cumsum() - 1
        frequencies = np.bincount(self.which)[self.which]
        self.n_repeated = _prefix_sums(frequencies > 1)
        # Each shingle counts once per run, so an unmatched shingle's loss is split across its
        # occurrences. A nearby repeat of a shared shingle adds no gain unless the run starts
        # between the two occurrences.
        self.losses = _prefix_sums(rules.min_similarity / frequencies)
        is_nearby_repeat = ~is_first[1:] & (
            order[1:] - order[:-1] <= rules.min_shingles
        )
        has_repeat, is_repeat = np.zeros((2, len(shingles)), bool)
        has_repeat[order[:-1][is_nearby_repeat]] = is_repeat[
            order[1:][is_nearby_repeat]
        ] = True
        self.gains = (1 - rules.min_similarity) * _prefix_sums(~is_repeat)
        self.head_start = (1 - rules.min_similarity) * (
            _prefix_sums(has_repeat) - _prefix_sums(is_repeat)
        )

    def could_lose_words(self, shared_mask: np.ndarray) -> bool:
        """Check whether a source sharing the masked shingles could remove any remaining word."""
        padded = np.zeros(len(shared_mask) + 2, bool)
        padded[1:-1] = shared_mask
        boundaries = np.flatnonzero(padded[1:] != padded[:-1])
        if not len(boundaries):
            return False
        starts, ends = boundaries[::2], boundaries[1::2]
        last_segments = self._reach(
            starts, ends, starts[1:] - ends[:-1] >= self.rules.min_shingles
        )
        return bool(self._cuts_more(starts, ends[last_segments]).any())

    def necessary_shingles(
        self, counts: np.ndarray, previous_shingles: np.ndarray | None
    ) -> np.ndarray:
        """Return the positions of rare shingles, one of which a source needs to remove more words.

        ``counts`` is the number of passages containing each shingle, or 0 if it cannot be shared.
        The rarest shingles are selected until the rest cannot form a similar run over a remaining
        word. Such a run has a shared shingle within ``min_words`` of that word, so more distant
        shingles are not needed. If ``previous_shingles`` is given (a selection made when more words
        remained), the result is restricted to those shingles.
        """

        def is_sufficient(selected: np.ndarray) -> bool:
            unselected_mask = np.ones(len(self.distinct), bool)
            unselected_mask[self.which[selected]] = False
            return not self.could_lose_words((counts > 0) & unselected_mask[self.which])

        positions = np.flatnonzero(counts)
        radius = self.rules.min_words
        if is_sufficient(positions[:0]):
            return positions[:0]
        before, after = (
            self.n_uncut.take(positions + offset, mode="clip")
            for offset in (-radius, radius)
        )
        near_remaining = after > before
        shingles = self.shingles[positions]
        eligible = (
            near_remaining
            if previous_shingles is None
            else isin_sorted(shingles, np.sort(previous_shingles))
        )
        order = np.lexsort((shingles, counts[positions], ~near_remaining))
        rarest = positions[order[eligible[order]]]
        return rarest[
            : bisect_left(
                range(len(rarest)), True, key=lambda n: is_sufficient(rarest[:n])
            )
        ]

    def possible_sources(
        self, positions: np.ndarray, n_repeated: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of sources that could remove more words.

        Each row of ``positions`` holds every target shingle's position in one source, or -2 if
        absent. When a run's segments are ordered and aligned and no shingle repeats, the matching
        source span is known, so its unmatched shingles also count against the run. ``n_repeated``
        is the prefix count of shingles that occur more than once in their source.
        """
        shared_mask = positions >= 0
        is_consecutive = positions[:, 1:] == positions[:, :-1] + 1
        is_start, is_end = shared_mask, shared_mask.copy()
        is_start[:, 1:] &= ~is_consecutive
        is_end[:, :-1] &= ~is_consecutive
        flat_starts = np.flatnonzero(is_start)
        lengths = np.flatnonzero(is_end) + 1 - flat_starts
        source_starts = positions.ravel()[flat_starts]
        rows, starts = np.divmod(flat_starts, positions.shape[1])
        ends = starts + lengths
        source_ends = source_starts + lengths
        threshold = self.rules.min_similarity

        gaps = starts[1:] - ends[:-1]
        source_gaps = source_starts[1:] - source_ends[:-1]
        is_break = (rows[1:] != rows[:-1]) | (gaps >= self.rules.min_shingles)
        last_segments = self._reach(starts, ends, is_break)
        max_shift = max_alignment_shift(self.rules.min_shingles, threshold)
        shifts = _prefix_sums(
            np.where(
                (gaps > 0) & (source_gaps >= 0), abs(source_gaps - gaps), max_shift + 1
            )
        )
        is_span_known = (
            (shifts[last_segments] - shifts <= max_shift)
            & (self.n_repeated[ends[last_segments]] == self.n_repeated[starts])
            & (n_repeated[source_ends[last_segments]] == n_repeated[source_starts])
        )
        joint_bounds = _find_furthest_reachable(
            (1 - threshold) * lengths,
            threshold * (gaps + source_gaps.clip(0)),
            is_break,
        )
        last_segments = np.where(
            is_span_known, np.minimum(joint_bounds, last_segments), last_segments
        )
        return distinct(rows[self._cuts_more(starts, ends[last_segments])])

    def _reach(
        self, starts: np.ndarray, ends: np.ndarray, is_break: np.ndarray
    ) -> np.ndarray:
        gains = self.gains[ends] - self.gains[starts]
        losses = self.losses[starts[1:]] - self.losses[ends[:-1]]
        return _find_furthest_reachable(
            gains, losses, is_break, self.head_start[starts]
        )

    def _cuts_more(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        has_remaining = (
            self.n_uncut[ends + self.rules.shingle_words - 1] > self.n_uncut[starts]
        )
        return has_remaining & (ends - starts >= self.rules.min_shingles)


class SourcePassages:
    """Shingles from multiple source passages, indexed for batch comparison with a target."""

    def __init__(self, shingles: Sequence[np.ndarray]):
        self.sizes = np.array([*map(len, shingles)])
        self.begins = _prefix_sums(self.sizes)
        self.known, self.codes = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        source_shingle_keys = (
            np.repeat(np.arange(len(shingles)), self.sizes) * len(self.known)
            + self.codes
        )
        _, inverse, counts = np.unique(
            source_shingle_keys, return_inverse=True, return_counts=True
        )
        self.n_repeated = _prefix_sums(counts[inverse] > 1)

    def worth_comparing(
        self, target: TargetPassage, numbers: np.ndarray
    ) -> Iterator[int]:
        """Yield the source indices in ``numbers`` that could remove more words from the target.

        Each source in ``numbers`` must share at least one shingle with the target.
        """
        shared_indices = np.flatnonzero(isin_sorted(target.distinct, self.known))
        columns = np.full(len(self.known), len(target.distinct), np.int32)
        columns[self.known.searchsorted(target.distinct[shared_indices])] = (
            shared_indices
        )
        width = len(target.distinct) + 1
        batch_size = max(_CELLS // len(target.shingles), 1)
        for start in range(0, len(numbers), batch_size):
            batch = numbers[start : start + batch_size]
            positions = ranges(self.begins[batch], self.sizes[batch])
            lookup = np.full(len(batch) * width, -2, np.int32)
            row_offsets = np.repeat(np.arange(len(batch)) * width, self.sizes[batch])
            lookup[row_offsets + columns[self.codes[positions]]] = positions
            position_matrix = lookup.reshape(-1, width).take(target.which, axis=1)
            yield from batch[target.possible_sources(position_matrix, self.n_repeated)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - _prefix_sums(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.promote_types(values.dtype, np.int64))
    sums[1:] = values
    return np.add.accumulate(sums, out=sums)


def _find_furthest_reachable(
    gains: np.ndarray,
    losses: np.ndarray,
    is_break: np.ndarray,
    initial_gain: np.ndarray | int = 0,
) -> np.ndarray:
    """For each starting segment, find the last segment at which total gains cover the gap losses.

    Runs never cross a gap flagged in ``is_break``.
    """
    end_scores = np.cumsum(gains) - _prefix_sums(np.where(is_break, 0, losses))
    start_scores = end_scores - gains - initial_gain - ROUNDING_TOLERANCE
    # Complex numbers sort by their real part first, which confines each search to its section.
    section_keys = -_prefix_sums(is_break)
    suffix_max = np.maximum.accumulate((section_keys + 1j * end_scores)[::-1])
    return len(gains) - 1 - suffix_max.searchsorted(section_keys + 1j * start_scores)
