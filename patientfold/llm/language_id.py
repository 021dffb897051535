"""Language identification with hyperdimensional profiles.

Each letter is assigned a random bipolar vector. A trigram is encoded by rotating each letter vector by
its position and multiplying the results (binding). A text's profile is the sum of its trigram vectors
(bundling), and a language's prototype is the sum of its text profiles. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    get_text_buffers,
)
from patientfold.llm.batches import (
    apply_text_udf,
    broadcast_model,
    slice_batches,
    sanitize_text,
)
from patientfold.llm.words import mix64

UNDETERMINED = "und"

# Prototypes are collected and broadcast, so training fails if there are more languages than this.
MAX_LANGUAGES = 1024

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BLOCK = 512
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: `languages` in ascending order, with one row of `prototypes` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a (lang_pred, score) struct for each text."""
        profiles = sum_trigram_vectors(
            texts, np.arange(len(texts)), len(texts), self.prototypes.shape[1]
        )
        cosines = np.column_stack(
            [
                _l2_normalize(profiles) @ _l2_normalize(self.prototypes).T,
                np.full(len(texts), -2.0),
            ]
        )
        nearest = np.where(
            profiles.any(axis=1), cosines.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(nearest),
            score=cosines.max(axis=1).clip(0, 1).round(12),
        )


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per language from the full `text` of every row with a non-null `lang`.

    Profiles are pre-aggregated per partition, so a dominant language does not cause skew. The sums are
    integers and do not depend on row order. Duplicate rows are counted each time, and languages whose
    texts contain no letters are skipped.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in slice_batches(batches):
            labels = batch["lang"].dictionary_encode()
            profiles = sum_trigram_vectors(
                batch["text"],
                labels.indices.to_numpy(),
                len(labels.dictionary),
                dimensions,
            )
            for language, profile in zip(
                labels.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[language] += profile.astype(np.int64)
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "profile": [total]})

    prototypes = (
        docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter("lang IS NOT NULL")
        .mapInArrow(aggregate_partition, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it the right column?"
        )
    matrix = np.array([row.prototype for row in prototypes], float).reshape(
        -1, dimensions
    )
    return LanguageProfiles(tuple(row.lang for row in prototypes), matrix)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace `lang_pred` and `score`, the cosine similarity to that language's prototype, clipped to [0, 1].

    Predictions use the full text and no other columns. Texts that are null or contain no letters get `und`
    with score 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
    """
    model = broadcast_model(docs.sparkSession, profiles)
    prediction = apply_text_udf(
        lambda texts: model.value.predict(texts),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def sum_trigram_vectors(
    texts: pa.Array, groups: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts.

    Each distinct trigram is encoded once. Trigrams are counted and summed in blocks, because a text in a
    large alphabet has nearly as many distinct trigrams as letters.
    """
    trigrams, rows = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    group_ids = groups[rows]
    keys = np.sort(encoded.indices.to_numpy().astype(np.int64) * n_groups + group_ids)
    n_negative = np.zeros((n_groups, dimensions))
    for start in range(0, len(distinct), _TRIGRAMS_PER_BLOCK):
        block = distinct[start : start + _TRIGRAMS_PER_BLOCK]
        low = start * n_groups
        high = (start + len(block)) * n_groups
        counts = np.bincount(
            keys[slice(*keys.searchsorted([low, high]))] - low, minlength=high - low
        )
        n_negative += counts.reshape(-1, n_groups).T.astype(
            np.float32
        ) @ _encode_trigrams(block, dimensions).astype(np.float32)
    return np.bincount(group_ids, minlength=n_groups)[:, None] - 2 * n_negative


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bipolar vector per letter, packed into 64-bit words where a set bit means -1.

    Vectors are derived from the code point, so any script is supported.
    """
    return mix64(
        code_points[:, None] + (np.arange(dimensions // 64) << _CODE_POINT_BITS)
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, where XOR is equivalent to multiplying signs."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for pos in range(3):
        code_points = (trigrams >> pos * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
        letters, inverse = np.unique(code_points, return_inverse=True)
        packed_vectors ^= np.roll(
            generate_letter_vectors(letters, dimensions), pos, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams packed as integers, along with their row indices.

    Texts are lowercased and padded with spaces, and each run of non-letters is collapsed to one space.
    """
    space = ord(" ")
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        get_text_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    letters = np.where(is_letter, code_points, space)[keep_mask].astype(np.int64)
    rows = offsets_to_row_indices(offsets)[keep_mask]
    trigrams = (
        letters[:-2]
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:] << 2 * _CODE_POINT_BITS
    )
    within_text = rows[:-2] == rows[2:]
    return trigrams[within_text], rows[:-2][within_text]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
