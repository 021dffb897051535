"""Online bin packing of tokenized documents into training sequences, with a fixed number of open windows per task."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patientfold.llm.batches import (
    rows_to_batches,
    broadcast_model,
    slice_batches,
    sanitize_text,
)
from patientfold.llm.tables import store
from patientfold.llm.token_ids import TextEncoder

# Number of partitions whose remaining open windows are merged by a single task.
MERGED_PARTITIONS = 16

_ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 5 << 19

# Sequence id layout, from high to low bits: partition or merge group id, a one-bit merge flag, serial number.
_SERIAL_BITS = 32

_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        ("token_ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("left_open", pa.bool_()),
    ]
)


class Piece(NamedTuple):
    """A span of `length` consecutive tokens from a document, beginning at offset `start`."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    sequence_length: int = 2048,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and pack all tokens into sequences of at most `sequence_length`.

    Returns one row per piece: doc_id, start, length, doc_tokens, `token_ids` as little-endian unsigned
    32-bit integers, sequence_id and the offset within that sequence. Sequence ids are not consecutive.
    Only documents longer than a sequence are split, into full sequences plus a remainder.

    A null or empty text produces just the EOS token. All rows are packed, including duplicates and rows
    with a null id; other columns are ignored. Only windows left open are shuffled. The rest are
    materialized as they are packed, so executor loss cannot produce two versions of a sequence.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(
            slice_batches(batches, _SLICE_BYTES),
            encoder.value,
            eos_token_id,
            sequence_length,
        )
        return _windows_to_batches(
            pack_online(pieces, sequence_length, open_windows),
            2 * TaskContext.get().partitionId(),
        )

    def merge_open_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for group, group_rows in groupby(rows, key=lambda row: row[0]):
            windows = pack_online(
                (Piece(*row[1:]) for row in group_rows),
                sequence_length,
                MERGED_PARTITIONS * open_windows,
            )
            yield from _windows_to_batches(windows, 2 * group + 1)

    schema = from_arrow_schema(_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = store(texts.mapInArrow(pack_partition, schema), "packed")
    merged = (
        packed.where("left_open")
        .selectExpr(
            f"shiftright(sequence_id, {_SERIAL_BITS + 1}) DIV {MERGED_PARTITIONS} AS group",
            *Piece._fields,
        )
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start", "token_ids")
        .mapInArrow(merge_open_windows, schema)
    )
    return packed.where("NOT left_open").union(merged).drop("left_open")


def pack_online(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Run bounded-space best-fit bin packing, yielding each window and whether it was still open at end of input.

    Each piece goes into the open window with the tightest fit, with ties going to the oldest. If none fits
    and the `open_windows` limit is reached, the fullest window is emitted to free a slot. Full windows are
    emitted immediately.
    """
    windows: list[tuple[int, int, list[Piece]]] = []
    window_ids = count()
    for piece in pieces:
        best = bisect_left(windows, (piece.length,))
        free_space, window_id, contents = (
            windows.pop(best)
            if best < len(windows)
            else (capacity, next(window_ids), [])
        )
        contents.append(piece)
        if free_space == piece.length:
            yield contents, False
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)[2], False
        insort(windows, (free_space - piece.length, window_id, contents))
    for _, _, contents in windows:
        yield contents, True


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_token_id: int,
    capacity: int,
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], _ID_TYPE)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            tokens = np.concatenate([doc_token_ids, eos], dtype=_ID_TYPE)
            for start in range(0, len(tokens), capacity):
                piece_tokens = tokens[start : start + capacity]
                yield Piece(
                    doc_id,
                    start,
                    len(piece_tokens),
                    len(tokens),
                    piece_tokens.tobytes(),
                )


def _windows_to_batches(
    windows: Iterator[tuple[list[Piece], bool]], id_prefix: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for sequence_id, (pieces, left_open) in enumerate(
            windows, id_prefix << _SERIAL_BITS
        ):
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset, left_open
                offset += piece.length

    return rows_to_batches(generate_rows(), _SCHEMA, 1024)
