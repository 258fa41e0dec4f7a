"""The random-walk embedding of edit distance into Hamming distance, and exact edit distance.

Implements the CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016). At each step, a walk
emits its current character and advances if a random bit is set. The bit depends only on the step
and the character, so the walks over two texts resynchronise soon after an edit.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import (
    splitmix64,
    lengths_to_offsets,
    iter_text_slices,
    to_utf8_buffers,
)
from casemill.llm.kernels.grams import hash_ngram_occurrences, choose_lsh_params

_SLICE_BYTES = 2**24
_TEXTS_PER_BATCH = 512
_STEPS_PER_SWEEP = 256
_SCALAR_WALK_THRESHOLD = 32
_MAX_WALK_LENGTH = 2**34
_SYMBOLS_PER_BATCH = 2**20
_DIAGONAL_COUNT_THRESHOLD = 1024
_EDIT_COUNT_THRESHOLD = 64
_BAND_WIDTH = 64


def _advance_walks(
    positions: np.ndarray, symbols: np.ndarray, multipliers: np.ndarray
) -> None:
    """Advance all walk positions in place, one step per row of `multipliers`."""
    if positions.size > _SCALAR_WALK_THRESHOLD:
        for step_multipliers in multipliers:
            increments = symbols.take(positions, mode="wrap")
            increments *= step_multipliers
            increments >>= 31
            positions += increments
        return
    # Use a scalar loop for the last few long texts, where NumPy call overhead would dominate.
    for (walk_idx, text_idx), position in np.ndenumerate(positions):
        window = symbols[position : position + len(multipliers)].tolist()
        offset = 0
        for multiplier in multipliers[:, walk_idx, 0].tolist():
            offset += window[offset] * multiplier >> 31 & 1
        positions[walk_idx, text_idx] += offset


class RandomWalkEmbedder:
    """Samples `n_samples` positions from the output of each of `n_walks` shared random walks.

    The output is never materialised. Each sample is a reservoir of size one, replaced at the same
    steps for all texts. The sampled position is therefore uniform over an output of any length, and
    two texts match on a sample with probability 1 - Hamming distance / length of the longer output.
    """

    def __init__(self, n_walks: int, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._shape = (n_walks, n_samples)
        self._walk_seeds = rng.integers(2**63, size=(n_walks, 1), dtype=np.uint64)
        self._replaced_at: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for sample_idx in np.ndindex(self._shape):
            step = 0
            while step < _MAX_WALK_LENGTH:
                self._replaced_at[step].append(sample_idx)
                step = int((step + 1) / (1 - rng.random()))

    def coins(self, steps: np.ndarray) -> np.ndarray:
        """Return a multiplier per step and walk; the random bit is the MSB of symbol * multiplier."""
        return splitmix64(
            steps.astype(np.uint64)[:, None, None] + self._walk_seeds
        ).astype(np.uint32)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return a one-byte hash of the sampled step and character per text, walk and sample."""
        strings = texts.to_pylist()
        offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        symbols = (
            np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32) + 1
        )
        # Symbol 0 is a sentinel: its random bit is always 0, so a walk stops at the end of its text.
        symbols[offsets[1:] - 1] = 0

        samples = np.zeros((*self._shape, len(strings)), np.uint64)
        active = np.arange(len(strings))
        positions = np.tile(offsets[:-1], (self._shape[0], 1))
        step, sample_steps = 0, sorted(self._replaced_at)
        while len(active):
            for walk_idx, sample_idx in self._replaced_at.get(step, ()):
                current = symbols.take(positions[walk_idx])
                step_bits = np.uint64(step << 21)
                samples[walk_idx, sample_idx, active[current > 0]] = (
                    step_bits + current[current > 0]
                )
            end_step = min(
                step + _STEPS_PER_SWEEP, sample_steps[bisect_right(sample_steps, step)]
            )
            _advance_walks(positions, symbols, self.coins(np.arange(step, end_step)))
            step = end_step
            unfinished = symbols.take(positions).any(axis=0)
            if not unfinished.all():
                active = active[unfinished]
                positions = positions.compress(unfinished, axis=1)
        samples = samples.reshape(np.prod(self._shape), len(strings)).T
        return splitmix64(samples + splitmix64(np.arange(samples.shape[1]))).astype(
            np.uint8
        )


def fingerprints(
    batches: Iterator[pa.Array], n_walks: int, n_samples: int, seed: int
) -> Iterator[pa.Array]:
    """Yield a binary array per batch with the random-walk fingerprint of each text."""
    embedder = RandomWalkEmbedder(n_walks, n_samples, seed)
    for batch in batches:
        # Walks are vectorised across texts, so batch texts of similar length together.
        length_order = np.argsort(np.diff(to_utf8_buffers(batch)[1]))[::-1]
        rows = [
            row.tobytes()
            for start in range(0, len(batch), _TEXTS_PER_BATCH)
            for texts in iter_text_slices(
                batch.take(length_order[start:][:_TEXTS_PER_BATCH]), _SLICE_BYTES
            )
            for row in embedder(texts)
        ]
        yield pa.array(rows, pa.binary()).take(np.argsort(length_order))


def _extend_diagonal(left: str, right: str, row: int, diagonal: int) -> int:
    """Return the row where the match along a diagonal ends, using galloping search."""
    stride = 1
    end = min(len(left), len(right) - diagonal)
    while stride and row < end:
        next_row = min(row + stride, end)
        if left[row:next_row] == right[row + diagonal : next_row + diagonal]:
            row, stride = next_row, stride * 2
        else:
            stride //= 2
    return row


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check if the Levenshtein distance is at most `limit`, using Ukkonen's diagonal algorithm."""
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return False
    frontier = {0: -1}
    for n_edits in range(limit + 1):
        prev_frontier, frontier = frontier, {}
        for diagonal in range(max(-n_edits, -len(left)), min(n_edits, len(right)) + 1):
            sub_row, del_row, ins_row = (
                prev_frontier.get(diagonal + delta, -2) for delta in (0, 1, -1)
            )
            row = min(
                max(sub_row + 1, del_row + 1, ins_row), len(left), len(right) - diagonal
            )
            frontier[diagonal] = _extend_diagonal(left, right, row, diagonal)
        if frontier.get(target_diagonal) == len(left):
            return True
    return False


def _compute_match_lengths(
    symbols: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at `max_lengths`."""
    lengths = (
        symbols.take(left_pos, mode="clip") == symbols.take(right_pos, mode="clip")
    ).astype(int)
    active, n_compared = np.flatnonzero(lengths & (max_lengths > 1)), 1
    while len(active):
        window = n_compared + np.arange(
            min(4 * n_compared, 1 + _SYMBOLS_PER_BATCH // len(active))
        )
        left, right = (
            symbols.take(pos[active, None] + window, mode="clip")
            for pos in (left_pos, right_pos)
        )
        matches = left == right
        n_compared = n_compared + len(window)
        lengths[active] += np.where(
            matches.all(axis=1), len(window), matches.argmin(axis=1)
        )
        active = active[
            (lengths[active] == n_compared) & (n_compared < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)


def each_within_edits(
    symbols: np.ndarray,
    offsets: np.ndarray,
    text: int,
    others: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute `is_within_edit_distance` for `text` against `others`, vectorised over diagonals."""
    start = offsets[text]
    length = offsets[text + 1] - offsets[text]
    is_match = np.zeros(len(others), bool)
    active = np.arange(len(others))
    frontier = np.zeros((len(others), 1), int)
    n_edits = 0
    while len(active):
        starts = offsets[others[active], None]
        stops = offsets[others[active] + 1, None]
        diagonals = np.arange(-n_edits, n_edits + 1)
        max_rows = np.minimum(length, stops - starts - diagonals)
        frontier = np.minimum(frontier, max_rows)
        match_args = (
            start + frontier,
            starts + frontier + diagonals,
            max_rows - frontier,
        )
        frontier += _compute_match_lengths(symbols, *map(np.ravel, match_args)).reshape(
            frontier.shape
        )
        is_match[active] = (
            (frontier == length) & (diagonals == stops - starts - length)
        ).any(axis=1)
        is_pending = ~is_match[active] & (limits[active] > n_edits)
        active, n_edits = active[is_pending], n_edits + 1
        previous = np.full((len(active), 2 * n_edits + 3), -2)
        previous[:, 2:-2] = frontier[is_pending]
        frontier = np.maximum(
            np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1, previous[:, :-2]
        )
    return is_match


def each_within_band(
    symbols: np.ndarray,
    offsets: np.ndarray,
    text: int,
    others: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute `each_within_edits` for `limits` under 64, packing a pair's diagonals into a uint64.

    Uses the banded form of Myers' bit-vector algorithm (Hyyrö 2003). Both texts are padded with
    the same symbol at either end, and a pair is pruned once it exceeds its edit limit.
    """
    alphabet, text_codes = np.unique(
        symbols[offsets[text] : offsets[text + 1]], return_inverse=True
    )
    pad_code = len(alphabet)
    unknown_code = len(alphabet) + 1
    code_lookup = np.full(int(alphabet.max(initial=0)) + 2, unknown_code)
    code_lookup[alphabet] = np.arange(len(alphabet))
    padded = np.pad(text_codes, 1, constant_values=pad_code)
    steps = np.arange(_BAND_WIDTH)[:, None]
    one = np.uint64(1)
    bits = 1 << np.arange(_BAND_WIDTH, dtype=np.uint64)

    starts = offsets[others]
    lengths = offsets[others + 1] - offsets[others]
    length_diffs = len(text_codes) - lengths
    # The lower width is how far a pair's band extends below the main diagonal.
    lower_widths = (limits + length_diffs) // 2
    edit_budgets = limits - abs(length_diffs)
    active = np.flatnonzero(edit_budgets >= 0)
    block_start = 0
    vert_neg = bits[_BAND_WIDTH - 1 - lower_widths[active]] - one
    vert_pos = ~vert_neg
    while len(active):
        match_masks = np.zeros((_BAND_WIDTH, unknown_code + 1), np.uint64)
        window = padded.take(
            block_start + steps + steps.T - (_BAND_WIDTH - 2), mode="clip"
        )
        np.add.at(
            match_masks.ravel(),
            (steps * (unknown_code + 1) + window).ravel(),
            np.tile(bits, _BAND_WIDTH),
        )
        positions = block_start + steps - lower_widths[active]
        other_codes = code_lookup.take(
            symbols.take(starts[active] + positions, mode="clip"), mode="clip"
        )
        other_codes[(positions < 0) | (positions >= lengths[active])] = pad_code
        diag_masks = match_masks.take(steps * (unknown_code + 1) + other_codes)
        for diag_zero in diag_masks:
            diag_zero |= (((diag_zero & vert_pos) + vert_pos) ^ vert_pos) | vert_neg
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            shifted = diag_zero >> one
            vert_pos = (diag_zero & vert_pos) | ~(shifted | horiz_pos)
            vert_neg = shifted & horiz_pos
        target_bits = bits[
            _BAND_WIDTH - 1 - lower_widths[active] + length_diffs[active]
        ]
        edit_budgets[active] -= (diag_masks & target_bits == 0).sum(axis=0)
        block_start += _BAND_WIDTH
        is_pending = (edit_budgets[active] >= 0) & (
            block_start < lengths[active] + lower_widths[active]
        )
        active = active[is_pending]
        vert_pos = vert_pos[is_pending]
        vert_neg = vert_neg[is_pending]
    return edit_budgets >= 0


class EditVerifier:
    """Verifies that a pair's exact edit distance is at most `max_share` of the longer length."""

    def __init__(self, max_share: float):
        self._max_share = max_share

    def among(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters candidate indices to those within a text's edit limit."""
        strings = texts.to_pylist()
        lengths = np.fromiter(map(len, strings), np.int64)
        offsets, (width, _) = lengths_to_offsets(lengths), choose_lsh_params(
            self._max_share
        )
        symbols = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        code_points = np.split(symbols, offsets[1:-1])
        char_counts = np.array(
            [np.bincount(codes % 128, minlength=128) for codes in code_points], np.int32
        )
        char_counts = char_counts.compress(char_counts.any(axis=0), axis=1)

        def passes_ngram_filter(text: int, other: int, limit: int) -> bool:
            hashes = np.sort(
                hash_ngram_occurrences([strings[text], strings[other]], width)
            )
            return (hashes[1:] == hashes[:-1]).sum() >= lengths[
                [text, other]
            ].max() - width * limit

        def find_matches(text: int, others: np.ndarray) -> np.ndarray:
            limits = (
                self._max_share * np.maximum(lengths[text], lengths[others])
            ).astype(int)
            # An edit removes at most one character and adds at most one, which prunes most pairs.
            count_diffs = abs(char_counts[others] - char_counts[text]).sum(axis=1)
            is_candidate = (
                count_diffs + abs(lengths[others] - lengths[text]) <= 2 * limits
            )
            # Long texts have similar character counts, and n-grams are cheaper than edit distance.
            for idx in np.flatnonzero(is_candidate & (limits > _EDIT_COUNT_THRESHOLD)):
                is_candidate[idx] = passes_ngram_filter(text, others[idx], limits[idx])
            others = others[is_candidate]
            limits = limits[is_candidate]
            if (n_diagonals := limits @ limits) > _DIAGONAL_COUNT_THRESHOLD:
                use_banded = (
                    n_diagonals > _BAND_WIDTH * lengths[text]
                    and limits.max() < _BAND_WIDTH
                )
                verify_pairs = each_within_band if use_banded else each_within_edits
                return others[verify_pairs(symbols, offsets, text, others, limits)]
            pairs = zip(others, limits, strict=True)
            matches = [
                other
                for other, n in pairs
                if is_within_edit_distance(strings[text], strings[other], n)
            ]
            return np.array(matches, int)

        return find_matches
