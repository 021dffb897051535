"""Word-level content-defined chunking with a gear rolling hash."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patientfold.llm.arrays import run_start_mask
from patientfold.llm.words import Words, hash_sequences

# Each word shifts the 64-bit hash by 16 bits, so the hash depends on the last four words.
GEAR_SHIFT = 16
GEAR_WORDS = 64 // GEAR_SHIFT

_WINDOWS_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class Chunks:
    """The chunks of a batch of texts. Word indices are global to the batch.

    Attributes:
        rows: the row index of each chunk's text.
        starts, ends: the chunk's word range.
        digests: a hash of the chunk's words and the preceding words that determined its start boundary.
        led_from, n_led: the start and length of a range of word positions. For a passage starting in
            that range, this is the first chunk shared by every copy.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    led_from: np.ndarray
    n_led: np.ndarray


@dataclass(frozen=True)
class GearChunker:
    """Splits after each word whose gear hash is the minimum in a sliding window of `longest` words.

    Splitting at local minima, rather than where the hash matches a mask, makes boundaries depend only on
    nearby words and bounds the chunk length. Two copies of a passage therefore have the same chunks at
    any offset, except within `margin` words of either end. The average chunk length is half of `longest`.
    """

    longest: int

    @property
    def margin(self) -> int:
        """Maximum number of words at either end of a passage that can fall outside the chunks its copies share."""
        return GEAR_WORDS + self.longest - 1

    def surely_shared(self, passage_words: int) -> int:
        """Return the minimum number of consecutive words in a passage that are covered by shared chunks."""
        return passage_words - self.margin - (self.longest - 1)

    def chunks(self, words: Words, hashes: np.ndarray) -> Chunks:
        """Return the chunks between consecutive boundaries within each text."""
        min_positions = window_starts = np.flatnonzero(words.remaining() >= self.margin)
        if len(window_starts):
            windows = sliding_window_view(compute_gear_hashes(hashes), self.longest)
            blocks = np.array_split(
                window_starts + GEAR_WORDS - 1,
                len(window_starts) // _WINDOWS_PER_BLOCK + 1,
            )
            min_positions = np.concatenate(
                [block + windows[block].argmin(axis=1) for block in blocks]
            )
        is_new_min = run_start_mask(min_positions)
        boundaries = min_positions[is_new_min] + 1
        window_starts = window_starts[is_new_min]
        rows = np.searchsorted(words.offsets, window_starts, "right") - 1
        start_indices = np.flatnonzero(rows[:-1] == rows[1:])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        digests = hash_sequences(hashes, starts - GEAR_WORDS, ends).view(np.int64)
        return Chunks(
            rows[start_indices],
            starts,
            ends,
            digests,
            window_starts[start_indices],
            np.diff(window_starts)[start_indices],
        )


def compute_gear_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << GEAR_SHIFT) + word_hash` at each word."""
    rolling_hashes = word_hashes.copy()
    for lag in range(1, GEAR_WORDS):
        rolling_hashes[lag:] += word_hashes[:-lag] << GEAR_SHIFT * lag
    return rolling_hashes
