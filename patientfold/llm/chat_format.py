"""Format conversations as training text with a loss mask, assembled column-wise in a single Arrow buffer."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patientfold.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    get_text_buffers,
)
from patientfold.llm.batches import iter_row_slices, sanitize_text

_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template that renders each turn as `start`, the role, a newline, the text, `end` and a newline.

    Both markers begin with `<|`. In roles and texts, any `<` followed by zero or more backslashes and `|`
    is escaped with an extra backslash. This is reversible and prevents content from being parsed as a marker.
    In roles, backslashes are also doubled and newlines are escaped as `\n`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not (self.start.startswith("<|") and self.end.startswith("<|")):
            raise ValueError(
                "Markers must begin with <|, the sequence that is escaped in texts"
            )

    def assemble(
        self, roles: pa.Array, texts: pa.Array, turn_offsets: np.ndarray
    ) -> pa.Array:
        """Return a (formatted, loss_spans) struct for each conversation delimited by `turn_offsets`."""
        n_turns = len(roles)
        single_line_roles = pc.replace_substring(
            pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"
        )
        header = [
            pa.repeat(self.start, n_turns),
            _escape(single_line_roles),
            pa.repeat("\n", n_turns),
        ]
        segments = [*header, _escape(texts), pa.repeat(f"{self.end}\n", n_turns)]
        segments_per_turn = len(segments)
        content_index = len(header)

        segment_buffers = [get_text_buffers(segment) for segment in segments]
        byte_lengths = np.column_stack(
            [np.diff(offsets) for _, offsets in segment_buffers]
        )
        byte_offsets = lengths_to_offsets(byte_lengths.ravel())
        buffer = pa.allocate_buffer(byte_offsets[-1])
        output = np.frombuffer(buffer, np.uint8)
        for index, (data, _) in enumerate(segment_buffers):
            output[
                concat_ranges(
                    byte_offsets[index:-1:segments_per_turn], byte_lengths[:, index]
                )
            ] = data

        char_offsets = lengths_to_offsets(
            np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
        )
        loss_turns = np.flatnonzero(
            pc.is_in(roles, pa.array(self.loss_roles, roles.type))
        )
        conv_starts = char_offsets[turn_offsets * segments_per_turn][
            offsets_to_row_indices(turn_offsets)[loss_turns]
        ]
        loss_segments = loss_turns * segments_per_turn + content_index
        spans = to_struct_array(
            start=char_offsets[loss_segments] - conv_starts,
            end=char_offsets[loss_segments + 1] - conv_starts,
        )
        return to_struct_array(
            formatted=to_string_array(
                buffer, byte_offsets[turn_offsets * segments_per_turn]
            ),
            loss_spans=to_list_array(spans, np.searchsorted(loss_turns, turn_offsets)),
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the original (role, text) pair for each turn."""
        turns = (
            turn.removeprefix(self.start).split("\n", 1)
            for turn in formatted.split(f"{self.end}\n")[:-1]
        )
        return [(_unescape_role(role), _unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_turns, formatted, loss_spans).

    `loss_spans` are the code point ranges of `formatted` that contain the text of the loss roles.
    A conversation with up to `part_turns` turns, numbered from 0, produces one row. Longer ones are split
    into multiple rows across tasks; concatenate them in `part` order to get the full text.

    Null roles and texts become empty strings. Turns are ordered by `turn` (nulls last), then role and text.
    Duplicate rows are kept, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """

    def assemble(conversations: pa.Array) -> pa.Array:
        turn_offsets = lengths_to_offsets(
            pc.list_value_length(conversations).to_numpy()
        )
        *_, roles, texts = conversations.flatten().flatten()
        chunks = []
        for row_slice in iter_row_slices(get_text_buffers(texts)[1][turn_offsets]):
            offsets = turn_offsets[row_slice.start : row_slice.stop + 1]
            turn_slice = slice(offsets[0], offsets[-1])
            chunks.append(
                template.assemble(
                    roles[turn_slice], texts[turn_slice], offsets - offsets[0]
                )
            )
        return pa.concat_arrays(chunks)

    turn_bucket = F.floor(F.col("turn") / part_turns)
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "text"
    )
    grouped_turns = (
        turns.select(
            "conv_id",
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        .withColumn("stretch", F.coalesce(turn_bucket, F.lit(np.iinfo(np.int64).max)))
        .withColumn("place", F.row_number().over(turn_window) - 1)
        .groupBy(
            "conv_id", "stretch", F.floor(F.col("place") / part_turns).alias("overflow")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    assembled = F.arrow_udf(
        assemble, "formatted string, loss_spans array<struct<start long, end long>>"
    )("turns")
    return grouped_turns.select(
        "conv_id",
        F.struct("stretch", "overflow").alias("part"),
        F.size("turns").alias("n_turns"),
        F.inline(F.array(assembled)),
    )


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarize `format_conversations` output as one row per conversation, for reconciliation with the source.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Digests are updated one part at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        conversations = groupby(parts, key=lambda part: part["conv_id"])
        audit_rows = (
            {"conv_id": conv_id, **_compute_digests(group, template)}
            for conv_id, group in conversations
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            for rows in batched(audit_rows, 4096)
        )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.select("conv_id", "formatted", "loss_spans").mapInArrow(
        audit_partition, schema
    )


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = template.parse(part["formatted"])
        loss_text = "".join(
            _unescape(part["formatted"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["formatted"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _unescape_role(role: str) -> str:
    return re.sub(
        r"\\([\\n])", lambda match: match[1].replace("n", "\n"), _unescape(role)
    )
