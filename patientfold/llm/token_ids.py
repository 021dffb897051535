"""Batch encoding of texts to token ids with the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from patientfold.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    get_text_buffers,
)
from patientfold.llm.fragments import (
    FragmentCache,
    read_tokenizer,
    find_safe_split_points,
    split_fragments,
)

_FRAGMENTS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as the library does for whole texts, without adding special tokens, truncating or padding.

    A byte-level tokenizer encodes each word independently, so only fragments missing from this
    worker's cache are passed to the library. Other tokenizers encode every text in full.
    """

    def __init__(self, path: str | Path):
        self._definition = read_tokenizer(path)
        self._word_wise = _is_word_wise_tokenizer(json.loads(self._definition))
        self._memo = FragmentCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._word_wise:
            return self._encode_whole(texts)
        fragments = split_fragments(texts)
        ids = self._memo.values_of(fragments.distinct, self._encode_fragments).take(
            fragments.sequence
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[fragments.offsets]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments, batching those adjacent at a safe split point and recovering boundaries from token lengths."""
        data, offsets = get_text_buffers(fragments)
        is_batch_start = ~find_safe_split_points(data)[offsets]
        is_batch_start[::_FRAGMENTS_PER_CALL] = True
        ids, _ = self._encode_whole(to_string_array(data, offsets[is_batch_start]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary uses one character per byte, except in added tokens."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )


def _is_word_wise_tokenizer(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
