"""Load tokenizer files and split texts into fragments that can be tokenized independently.

With a word-based tokenizer, no token spans a non-whitespace character and the space that follows it.
Texts are split at these boundaries, so a fragment is usually one word with its leading spaces. Most
fragments repeat, so an operator can tokenize each one once and cache the result.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patientfold.llm.arrays import to_string_array, get_text_buffers

# Tokenizers are broadcast, so larger files are rejected. Public tokenizers are a few megabytes.
MAX_TOKENIZER_BYTES = 64 << 20

_MEMO_BYTES = 24 << 20

# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of the word boundary marker U+2581.
_POSSIBLE_WHITESPACE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xC2)


@dataclass(frozen=True)
class Fragments:
    """A batch of texts as dictionary-encoded fragment sequences.

    Attributes:
        distinct: the unique fragments.
        sequence: the fragments of all texts in order, as indices into `distinct`.
        offsets: the start offset of each text in `sequence`.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class FragmentCache:
    """Per-fragment value cache, capped at `_MEMO_BYTES`. Never evicts, since frequent fragments appear early."""

    def __init__(self, value_type: pa.DataType):
        self._fragments = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(
        self, distinct: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value of each fragment in `distinct`, calling `compute` for cache misses."""
        positions = pc.index_in(self._fragments, value_set=distinct)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        uncached = distinct.take(miss_indices)
        computed = compute(uncached)
        values = pa.concat_arrays([self._values.filter(positions.is_valid()), computed])
        if (
            self._fragments.nbytes
            + self._values.nbytes
            + uncached.nbytes
            + computed.nbytes
            <= _MEMO_BYTES
        ):
            self._fragments = pa.concat_arrays([self._fragments, uncached])
            self._values = pa.concat_arrays([self._values, computed])
        order = np.empty(len(distinct), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(distinct))
        return values.take(order)


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the spaces in UTF-8 `data` that follow a character known not to be whitespace."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last_byte = data[spaces - 1]
    second_last_byte = data[spaces - 2]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = (last_byte > ord(" ")) & (
        (last_byte < 0x80) | ~np.isin(second_last_byte, _POSSIBLE_WHITESPACE_BYTES)
    )
    return is_split


def split_fragments(texts: pa.Array) -> Fragments:
    """Split the texts at every position marked by `find_safe_split_points`."""
    data, text_offsets = get_text_buffers(texts)
    is_split = find_safe_split_points(data)
    is_split[text_offsets] = True
    split_points = np.flatnonzero(is_split)
    encoded = to_string_array(data, split_points).dictionary_encode()
    return Fragments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(split_points, text_offsets),
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory) / name


def read_tokenizer(path: str | Path) -> bytes:
    """Read a tokenizer file. It only needs to exist on the machine that submits the job."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} has over {MAX_TOKENIZER_BYTES} bytes, too many to send to every executor"
        )
    return Path(path).read_bytes()
