"""Cross-document substring deduplication using content-defined chunking.

Each text is split into chunks with a gear hash, and each digest is owned by the lowest document id that
contains it. In any other document, a run of those chunks is a duplicate. Chunk boundaries rarely align with
passage boundaries, so a second pass finds the exact ends of each run: the few word windows that overlap
them are deduplicated in the same way, among the documents that share the boundary chunks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patientfold.llm.arrays import concat_ranges, get_text_buffers
from patientfold.llm.batches import map_slices, iter_row_slices, sanitize_text
from patientfold.llm.gear_chunks import GEAR_WORDS, GearChunker
from patientfold.llm.tables import document_key, store, join_document_results
from patientfold.llm.words import Words, hash_windows, split_words
from patientfold.operators.skew import balanced_join

_KEY_COLUMNS = ["doc_id", "text_check"]
_SEGMENT_SCHEMA = "doc_id long, text_check int, start int, length int, digest long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "spans": _SPANS_TYPE}
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` words that occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Adds or replaces the columns `removed_spans`
    (the removed word index ranges) and `n_removed_words`. No rows are dropped; a full duplicate becomes an
    empty string. Null texts and texts with no duplicate passage are left byte-for-byte unchanged.
    Repeats within a document, or across rows with the same id, are kept. Rows with a null id are neither
    modified nor treated as the owner of a passage.

    Digests are aggregated with `min`, so even a passage shared by a third of all documents is not a hot key.
    The matches grow with the corpus, so they are never broadcast; they are the build side of shuffle hash joins.
    """
    if min_words < GEAR_WORDS + 3:
        raise ValueError(f"min_words must be {GEAR_WORDS + 3} at least")
    chunker = GearChunker(longest=(min_words - GEAR_WORDS) // 3)
    texts = docs.select(*document_key(), "text").where("doc_id IS NOT NULL")
    chunks = store(
        map_slices(texts, partial(_build_chunk_rows, chunker), _SEGMENT_SCHEMA),
        "chunks",
    )
    duplicate_chunks = _find_duplicate_segments(chunks).where(
        f"run_end - start >= {chunker.surely_shared(min_words)}"
    )
    is_near_boundary = f"start - run_start < {chunker.margin} OR run_end - start < {min_words - GEAR_WORDS}"
    boundary_chunks = store(duplicate_chunks.where(is_near_boundary), "run-edges")

    matching_chunks = balanced_join(
        chunks, boundary_chunks.select("digest").distinct(), ["digest"], "semi"
    )
    candidates = store(
        matching_chunks.groupBy(*_KEY_COLUMNS).agg(
            F.collect_set("start").alias("starts")
        ),
        "asked",
    )
    candidates = texts.join(candidates.hint("shuffle_hash"), _KEY_COLUMNS)
    windows = store(
        map_slices(
            candidates, partial(_build_window_rows, chunker, min_words), _SEGMENT_SCHEMA
        ),
        "windows",
    )
    runs_by_doc = (
        boundary_chunks.union(_find_duplicate_segments(windows))
        .where(f"start = run_start AND run_end - run_start >= {min_words}")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_set(struct(run_start, run_end))) AS runs"))
    )

    def dedup_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_runs(texts[rows], runs[rows])
                for rows in iter_row_slices(get_text_buffers(texts)[1])
            ]
        )

    def build_columns(matches: Column) -> dict[str, Column]:
        affected_text = sanitize_text(F.when(matches.isNotNull(), F.col("text")))
        result = F.arrow_udf(dedup_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
            affected_text, matches["runs"]
        )
        text = F.coalesce(result["text"], "text")
        return {
            "text": text,
            "n_removed_words": result["n_words"],
            "removed_spans": result["spans"],
        }

    return join_document_results(
        docs, store(runs_by_doc, "repeats").hint("shuffle_hash"), build_columns
    )


def _build_chunk_rows(chunker: GearChunker, batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    chunks = chunker.chunks(words, words.hashes())
    return _build_segment_columns(
        batch, words, chunks.rows, chunks.starts, chunks.ends, chunks.digests
    )


def _build_window_rows(
    chunker: GearChunker, n_words: int, batch: pa.RecordBatch
) -> dict:
    """Build segment rows for the windows of `n_words` words whose first chunk begins at one of the text's `starts`."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    chunks = chunker.chunks(words, hashes)
    target_starts = batch["starts"].flatten().to_numpy() + np.repeat(
        words.offsets[:-1], batch["starts"].value_lengths()
    )
    chunk_mask = np.isin(chunks.starts, target_starts)
    starts = concat_ranges(chunks.led_from[chunk_mask], chunks.n_led[chunk_mask])
    starts = starts[words.remaining()[starts] >= n_words]
    digests = hash_windows(hashes, range(n_words))[starts].view(np.int64)
    return _build_segment_columns(
        batch, words, words.rows()[starts], starts, starts + n_words, digests
    )


def _build_segment_columns(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
) -> dict:
    return {
        **{name: batch[name].take(rows) for name in _KEY_COLUMNS},
        "start": (starts - words.offsets[rows]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "digest": digests,
    }


def _find_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the segments owned by a lower document id, each with the bounds of its contiguous run of duplicates."""
    owners = segments.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    shared_digests = store(owners.where("owner < last").drop("last"), "owners")
    asc_window, desc_window = (
        Window.partitionBy(*_KEY_COLUMNS).orderBy(order("start"))
        for order in (F.asc, F.desc)
    )
    start = F.col("start")
    end = F.col("start") + F.col("length")
    return (
        balanced_join(segments, shared_digests, ["digest"])
        .where("doc_id > owner")
        .withColumn(
            "opens", F.coalesce(F.lag(end).over(asc_window) < start, F.lit(True))
        )
        .withColumn(
            "closes", F.coalesce(end < F.lead(start).over(asc_window), F.lit(True))
        )
        .withColumn("run_start", F.max(F.when(F.col("opens"), start)).over(asc_window))
        .withColumn("run_end", F.min(F.when(F.col("closes"), end)).over(desc_window))
        .select(*_KEY_COLUMNS, "digest", "start", "run_start", "run_end")
    )


def _remove_word_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Return each text with its word runs removed (null if it has none), plus the removed word count and spans."""
    words = split_words(texts)
    results = []
    for row, row_runs in enumerate(runs.to_pylist()):
        word_slice = slice(*words.offsets[row : row + 2])
        offset = words.text_offsets[row]
        spans = _merge_spans(
            [(run["run_start"], run["run_end"]) for run in row_runs or ()]
        )
        text = words.data[offset : words.text_offsets[row + 1]].tobytes()
        deduped = (
            _remove_spans(
                text,
                words.starts[word_slice] - offset,
                words.ends[word_slice] - offset,
                spans,
            )
            if spans
            else None
        )
        results.append(
            {
                "text": deduped,
                "n_words": sum(end - start for start, end in spans),
                "spans": spans,
            }
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merge_spans(sorted_spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> str:
    """Remove word spans from `text`, keeping the whitespace on whichever side of a span has more line breaks.

    No surrounding whitespace is kept for a span at the start or end of the text.
    """

    def iter_retained_parts() -> Iterator[bytes]:
        cursor = 0
        for start, end in spans:
            stop = ends[start - 1] if start else 0
            yield text[cursor:stop]
            cursor = starts[end] if end < len(starts) else len(text)
            if start and end < len(starts):
                yield max(
                    text[stop : starts[start]],
                    text[ends[end - 1] : cursor],
                    key=lambda gap: gap.count(b"\n"),
                )
        yield text[cursor:]

    return b"".join(iter_retained_parts()).decode()
