"""Helpers for running NumPy code over text in Spark tasks, in slices of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.llm.arrays import run_start_mask, get_text_buffers

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 512

# Spark keeps several copies of each Arrow batch, off-heap and in the worker, and the default limit is 64 MiB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace malformed UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker reuses its copy across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    _set_default_arrow_batch_limit(spark)
    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_row_slices(
    byte_offsets: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices of about `slice_bytes`. A slice exceeds that size by at most one row."""
    n_rows = len(byte_offsets) - 1
    padded_offsets = byte_offsets[:-1] + _ROW_BYTES * np.arange(n_rows)
    slice_starts = np.flatnonzero(
        run_start_mask(padded_offsets // slice_bytes)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, n_rows]))


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch with `iter_row_slices`, based on the byte size of its `text` column."""
    for batch in batches:
        for row_slice in iter_row_slices(
            get_text_buffers(batch["text"])[1], slice_bytes
        ):
            yield batch[row_slice]
    _release_memory()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the sanitized `text` column as an Arrow UDF, slice by slice, producing one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(texts[row_slice])
                    for row_slice in iter_row_slices(
                        get_text_buffers(texts)[1], slice_bytes
                    )
                ]
            )
        _release_memory()

    return F.arrow_udf(apply, return_type)(sanitize_text())


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column. `func` returns output columns keyed by name."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in slice_batches(batches))

    _set_default_arrow_batch_limit(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(apply, schema)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Convert a stream of rows to Arrow record batches of up to `batch_size` rows."""
    for chunk in batched(rows, batch_size):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema
        )


def _set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so idle workers do not hold it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
