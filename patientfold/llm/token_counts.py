"""Byte-pair encoding (BPE) token counts, computed with a heap and a linked list without generating token ids."""

from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from patientfold.llm.arrays import row_sums
from patientfold.llm.batches import apply_text_udf, broadcast_model
from patientfold.llm.fragments import FragmentCache, read_tokenizer, split_fragments

_WORD_MARK = "▁"

_SLICE_BYTES = 6 << 20


def with_token_counts(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add `n_tokens`, the number of tokens that a SentencePiece BPE model produces for the whole `text`.

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as plain text. Null or empty text
    has zero tokens. Rows are processed independently without a shuffle, so ids, duplicate rows and other columns
    do not affect the result. An existing `n_tokens` is overwritten. A word of n characters takes O(n log n).
    """
    broadcast_counter = broadcast_model(
        docs.sparkSession, MergeCounter.from_sentencepiece(model_path)
    )
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            lambda texts: broadcast_counter.value.count_texts(texts),
            "long",
            _SLICE_BYTES,
        ),
    )


class MergeCounter:
    """Counts tokens using BPE merge ranks. Pieces with a lower rank are merged first."""

    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._characters = frozenset(piece for piece in ranks if len(piece) == 1)
        self._memo = FragmentCache(pa.int64())

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "MergeCounter":
        """Load a SentencePiece BPE model, which must be word-wise, use byte fallback and apply no normalisation."""
        model = SentencePieceProcessor(model_proto=read_tokenizer(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(_WORD_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in regular_ids
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        counter = cls({piece: rank_by_score[score] for piece, score in scores.items()})

        sample_text = (
            " Unnormalised  ﬁligree\tＡ\U00020000 antidisestablishmentarianism "
        )
        if (
            any(
                " " in piece.lstrip(" ") or not counter._characters.issuperset(piece)
                for piece in scores
            )
            or model.decode(model.encode(sample_text)) != sample_text
            or counter.count(f" {sample_text}") != len(model.encode(sample_text))
        ):
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and without normalisation"
            )
        return counter

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, prepending a space to non-empty texts as the model does."""
        texts = pc.replace_substring(texts, _WORD_MARK, " ")
        fragments = split_fragments(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        counts = self._memo.values_of(fragments.distinct, self._count_each).to_numpy()
        return pa.array(row_sums(counts[fragments.sequence], fragments.offsets))

    def count(self, fragment: str) -> int:
        """Count tokens as initial symbols minus merges. Unknown characters fall back to bytes, which never merge."""
        n_symbols = len(fragment)
        if not self._characters.issuperset(fragment):
            n_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in fragment
            )
        return n_symbols - self._merges(fragment)

    def _count_each(self, fragments: pa.Array) -> pa.Array:
        return pa.array(
            [
                self.count(fragment)
                for fragment in fragments.to_numpy(zero_copy_only=False)
            ],
            pa.int64(),
        )

    def _merges(self, fragment: str) -> int:
        """Merge adjacent pairs by lowest rank, leftmost first, until none forms a piece. Return the merge count.

        Each symbol is identified by the index of its first character. Pairs invalidated by a merge are deleted
        lazily: they stay in the heap and are skipped when popped, because their links no longer match.
        """
        get_rank, size = self._ranks.get, len(fragment)
        next_index = list(range(1, size + 2))
        prev_index = list(range(-1, size))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(fragment[left : left + 2])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_index[left] != right or next_index[right] != end:
                continue
            next_index[left], next_index[right], prev_index[end] = end, -1, left
            n_merges += 1
            if (
                left
                and (rank := get_rank(fragment[prev_index[left] : end])) is not None
            ):
                heappush(heap, (rank, prev_index[left], left, end))
            if (
                end < size
                and (rank := get_rank(fragment[left : next_index[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_index[end]))
        return n_merges
