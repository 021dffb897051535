"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix.

Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. Sampling that matrix first leaves only local work: permute each partition, split
it by its row of the matrix, exchange, and permute each shard. Rows pass through DataFrame operations only.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientfold.llm.tables import store
from patientfold.operators.skew import get_shuffle_partitions

# Maximum cell count for the communication matrix and for the sort bucket offsets, both of which are broadcast.
MAX_CELLS = 1 << 20

# Maximum number of matrix columns, chosen to leave room for 65,536 partitions.
_MAX_DESTINATIONS = 16

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id above them.
_RANK_BITS = 33

_ROWS_PER_SORT_BUCKET = 50_000


def shard_rows(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a contiguous zero-based row index within the shard.

    Shard sizes differ by at most one row, with the larger shards first, and every permutation is equally
    likely. Assignment ignores column values, so nulls, long texts, duplicate rows and hot keys need no
    special handling. With fewer rows than shards, the last shards are empty. The result is deterministic
    for a given seed and input partitioning. The permuted partitions are materialized so that a retried
    task reads the same rows that were counted.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    df = df.drop("shard", "slot")
    payload_cols = [f"column_{i}" for i in range(len(df.columns))]
    n_destinations = min(n_shards, _MAX_DESTINATIONS)
    # Interleaving destinations by slot gives one uniform permutation, which splits round-robin into any shard count.
    position = f"(slot * {n_destinations} + shard)"
    shuffled = _shuffle(df.toDF(*payload_cols), n_destinations, seed)
    sharded = shuffled.selectExpr(
        *payload_cols, f"int({position} % {n_shards})", f"{position} DIV {n_shards}"
    )
    return sharded.toDF(*df.columns, "shard", "slot")


def _shuffle(df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    locally_permuted = df.coalesce(MAX_CELLS // n_shards).sortWithinPartitions(
        F.rand(seed)
    )
    permuted = store(
        locally_permuted.withColumn("place", F.monotonically_increasing_id()),
        "permuted",
    ).withColumns(
        {
            "block": F.shiftright("place", _RANK_BITS),
            "rank": F.col("place") % (1 << _RANK_BITS),
        }
    )

    sizes = dict(sorted(permuted.groupBy("block").count().collect()))
    matrix = sample_communication_matrix(
        list(sizes.values()), n_shards, np.random.default_rng(seed)
    )
    bounds = json.dumps(
        [
            {"block": block, "ends": ends}
            for block, ends in zip(sizes, matrix.cumsum(axis=1).tolist())
        ]
    )
    bounds = F.from_json(F.lit(bounds), "array<struct<block long, ends array<long>>>")
    sharded = permuted.join(
        F.broadcast(df.sparkSession.range(1).select(F.inline(bounds))), "block"
    )
    sharded = sharded.selectExpr(
        *df.columns, "place", "size(filter(ends, end -> end <= rank)) AS shard"
    )

    total_buckets = min(
        max(
            8 * get_shuffle_partitions(df), sum(sizes.values()) // _ROWS_PER_SORT_BUCKET
        ),
        MAX_CELLS,
    )
    return _permute_shards(sharded, max(total_buckets // n_shards, 1), seed)


def sample_communication_matrix(
    block_sizes: Sequence[int], n_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each block sends to each shard, drawing from the free slots without replacement."""
    base_size, remainder = divmod(sum(block_sizes), n_shards)
    free_slots = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = np.zeros((len(block_sizes), n_shards), np.int64)
    for block, n_unassigned in enumerate(block_sizes):
        remaining_capacity = sum(free_slots)
        for shard in range(n_shards):
            n_assigned = _sample_hypergeometric(
                free_slots[shard], remaining_capacity, n_unassigned, rng
            )
            remaining_capacity -= free_slots[shard]
            free_slots[shard] -= n_assigned
            n_unassigned -= n_assigned
            matrix[block, shard] = n_assigned
    return matrix


def _sample_hypergeometric(
    n_successes: int, population: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample from a hypergeometric distribution. Unlike NumPy's sampler, this supports populations over a billion."""
    low = max(0, n_draws + n_successes - population)
    high = min(n_successes, n_draws)
    if low == high:
        return low
    mean = n_draws * n_successes / population
    half_width = 12 * math.sqrt(mean) + 40
    low = max(low, int(mean - half_width))
    high = min(high, int(mean + half_width))
    k = np.arange(low, high, dtype=float)
    pmf_ratios = (
        (n_successes - k)
        * (n_draws - k)
        / ((k + 1) * (population - n_successes - n_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.log(pmf_ratios).cumsum()])
    return low + int(np.argmax(log_weights + rng.gumbel(size=len(log_weights))))


def _permute_shards(df: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Order each shard by a random key. Buckets (`lane`) are sorted separately so no task holds a whole shard."""
    keyed = df.withColumn("key", F.xxhash64(F.lit(seed), "place")).withColumn(
        "lane", F.pmod("key", F.lit(n_buckets))
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets = (
        keyed.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", first_slot.alias("first_slot"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("key", "place"))
        - 1
    )
    return keyed.join(F.broadcast(offsets), ["shard", "lane"]).withColumn(
        "slot", F.col("first_slot") + local_index
    )
