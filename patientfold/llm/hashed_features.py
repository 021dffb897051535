"""Convert texts to sparse vectors using feature hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patientfold.llm.arrays import row_sums, run_start_mask
from patientfold.llm.words import hash_bytes, mix64, split_normalized_words

# Word prefixes of these byte lengths are also features, so the model generalizes to unseen words with the same stem.
_STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: `offsets` gives the start of each row in `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return row_sums(weights[self.columns] * self.values, self.offsets)

    def add_rows_to(self, total: np.ndarray, factors: np.ndarray) -> None:
        """Add each row, multiplied by its factor, to `total` in place."""
        np.add.at(
            total, self.columns, np.repeat(factors, np.diff(self.offsets)) * self.values
        )


def extract_hashed_features(texts: pa.Array, bits: int) -> SparseRows:
    """Encode each full text as a sparse vector of 2 ** `bits` features.

    The features are words, stems, punctuation between words, consecutive word repeats, and a log-scale
    text length bucket. Each is weighted by the square root of its relative frequency.
    """
    words = split_normalized_words(texts)
    hashes = words.hashes()
    rows = words.rows()
    n_words = np.diff(words.offsets)
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    repeats = bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    feature_groups = [
        (rows, hashes),
        (
            rows[bigram_starts],
            hash_bytes(
                words.data, words.ends[bigram_starts], words.starts[bigram_starts + 1]
            ),
        ),
        (rows[repeats], np.zeros(len(repeats), np.uint64)),
        (np.arange(len(texts)), mix64(np.frexp(n_words)[1])),
    ]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        feature_groups.append(
            (
                rows[long_words],
                hash_bytes(
                    words.data,
                    words.starts[long_words],
                    words.starts[long_words] + size,
                ),
            )
        )

    salts = mix64(np.arange(len(feature_groups)))
    keys = [
        row_ids << bits | ((tokens ^ salt) >> 64 - bits).view(np.int64)
        for (row_ids, tokens), salt in zip(feature_groups, salts)
    ]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return SparseRows(
        np.searchsorted(keys, np.arange(len(texts) + 1) << bits),
        (keys & (1 << bits) - 1).astype(np.int32),
        np.sqrt(counts / np.maximum(n_words, 1)[keys >> bits]).astype(np.float32),
    )
