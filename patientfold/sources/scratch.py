"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts the lineage, outlives any executor, and tells the optimiser its true size, so
that Spark broadcasts it only while it is below the session's threshold.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patientfold.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_namespace = ContextVar("own_folder", default=f"patientfold-{uuid4().hex}")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return join_path(_scratch_root(spark), f"{label}-{uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, label: str, *conditions: str
) -> tuple[DataFrame, list[int]]:
    """Materialize `rows` and, in the same pass, count the rows matching each of the SQL `conditions`."""
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS n{index}")
        for index, condition in enumerate(conditions)
    )
    materialized_df = materialize(rows.observe(observation, *count_exprs), label)
    return materialized_df, list(observation.get.values())


def run_concurrently[Result](
    actions: Mapping[str, Callable[[], Result]],
) -> dict[str, Result]:
    """Run a few independent Spark actions concurrently in the caller's scratch directory and wait for all results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, action)
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the `with` block and delete it on exit.

    Scratch tables contain patient data and should not outlive their job. DataFrames backed by them
    cannot be read after the block exits, so write any results inside it.
    """
    token = _scratch_namespace.set(f"patientfold-{uuid4().hex}")
    try:
        fs, scratch_dir = resolve_hadoop_path(spark, _scratch_root(spark))
        fs.mkdirs(scratch_dir)
        try:
            yield
        finally:
            fs.delete(scratch_dir, True)
    finally:
        _scratch_namespace.reset(token)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return join_path(checkpoint_dir or _local_temp_dir(), _scratch_namespace.get())


@cache
def _local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='patientfold-')}"
