"""Word shingle sets, represented as sorted 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patientfold.llm.arrays import lengths_to_offsets, run_start_mask
from patientfold.llm.words import hash_sequences, hash_windows, mix64, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct shingle hashes, stored in a flat `shingles` array delimited by `offsets`."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets after lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        shingles = hash_windows(hashes, range(shingle_words))
        is_shingle = words.remaining() >= shingle_words
        short_idx = np.flatnonzero((0 < n_words) & (n_words < shingle_words))
        shingles[words.offsets[short_idx]] = hash_sequences(
            hashes, words.offsets[short_idx], words.offsets[short_idx + 1]
        )
        is_shingle[words.offsets[short_idx]] = True

        shingles = mix64(shingles[is_shingle]).view(np.int64)
        offsets = lengths_to_offsets(is_shingle)[words.offsets]
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[offsets[:-1][n_words > 0]] = True
        return cls(
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        return pa.array(
            [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(self.shingles, self.offsets[1:-1])
            ]
        )
