"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patientfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    get_text_buffers,
)

# Lookup tables marking which byte values belong to a word.
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NON_PUNCTUATION_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    Attributes:
        data: the concatenated bytes of all texts.
        text_offsets: the start offset of each text in `data`.
        starts, ends: the start and end offsets of each word in `data`.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    return _split_by_byte_table(texts, _NON_WHITESPACE_TABLE)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, marks and digits. Byte ranges refer to the normalised texts."""
    return _split_by_byte_table(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        _NON_PUNCTUATION_TABLE,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each range of `data`, read in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        uint64_view[starts[range_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - block_offsets, 8)]
    )
    np.add.at(hashes, range_indices, mix64(extra_blocks ^ mix64(block_offsets)))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given `offsets` from each word. Callers must drop windows that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset, factor in zip(offsets, mix64(np.array(offsets)) | 1, strict=True):
        window_hashes += padded[offset : offset + len(hashes)] * factor
    return window_hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive hash of each range of words."""
    lengths = ends - starts
    terms = mix64(
        hashes[concat_ranges(starts, lengths)]
        + concat_ranges(0, lengths).view(np.uint64)
    )
    return row_sums(terms, lengths_to_offsets(lengths))


def _split_by_byte_table(texts: pa.Array, byte_table: bytes) -> Words:
    data, text_offsets = get_text_buffers(texts)
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(byte_table) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    ends = np.flatnonzero(prev_in_word & is_boundary)
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
