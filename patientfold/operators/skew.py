"""Skew-aware joins and window aggregates for tables in which one key may hold a large share of the rows.

A regular window or shuffle join sends all rows of a key to one task. Adaptive query execution (AQE) splits
some skewed joins, but not when the other side is an aggregate or when the hot rows compress well. These
operators return the same results while distributing each key over as many tasks as it needs.
"""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientfold.sources.scratch import materialize

# Sketches are first merged in this many groups, so that no task receives one from every input partition.
SKETCH_GROUPS = 256

# Keys with a smaller share of the rows than this are left to AQE.
_MIN_HOT_KEY_SHARE = 0.001

# The keys of a large table are broadcast as a Bloom filter to avoid shuffling a larger one. With this many keys the
# false positive rate is 6%; more keys raise that rate, but not the size of the filter.
BROADCAST_KEYS_SETTING = "spark.patientfold.maxBroadcastKeys"
_DEFAULT_MAX_BROADCAST_KEYS = 4_000_000
_KEYS_PER_WORD = 4


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of `rows`."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_values(
    rows: DataFrame, value: str, share: float, per: Sequence[str] = ()
) -> DataFrame:
    """Return (`per`, value, n_rows, n_total) for values of an SQL expression found in at least `share` of the rows.

    Uses frequent-item sketches in a single scan. The error of a count is below a fifth of that share of the
    rows. Values with less than half the share are never returned, which bounds the result size.
    """
    top_k_expr = (
        f"approx_top_k({value}, {math.ceil(8 / share)}, {math.ceil(32 / share)}) AS top"
    )
    return (
        rows.withColumn("_group", F.expr(f"spark_partition_id() % {SKETCH_GROUPS}"))
        .groupBy(*per, "_group")
        .agg(F.expr(top_k_expr), F.expr("count(*) AS n_in_group"))
        .selectExpr(*per, "n_in_group", "posexplode_outer(top) AS (place, entry)")
        .groupBy(*per, F.expr("entry.item AS value"))
        .agg(
            F.expr("sum(entry.count) AS n_rows"),
            F.expr("sum(if(place > 0, 0, n_in_group)) AS n_total"),
        )
        .withColumn("n_total", F.sum("n_total").over(Window.partitionBy(*per)))
        .filter(f"n_rows >= n_total * {0.7 * share}D")
    )


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, which may be skewed in `rows`.

    If `other` is within the session's broadcast threshold, Spark broadcasts it and nothing is shuffled.
    Otherwise one scan of the join keys detects the hot keys. Their rows are salted by input partition id,
    which also separates exact duplicates, and only their matches in `other` are replicated.
    If `rows` is expensive to compute, pass a cheaper table with the same keys as `keys_like` to scan instead.
    """
    hot_key_shares = (
        {}
        if _is_broadcast(other, keys)
        else _estimate_hot_key_shares(rows if keys_like is None else keys_like, keys)
    )
    if not hot_key_shares:
        return rows.join(other, list(keys), how)
    rows, other = _salt_and_replicate(rows, other, keys, hot_key_shares, "_salt")
    return rows.join(other, [*keys, "_salt"], how).drop("_salt")


def two_way_salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner `balanced_join` where either side may be skewed. A key that is hot in both is salted in both."""
    if _is_broadcast(rows, keys) or _is_broadcast(other, keys):
        return rows.join(other, list(keys))
    hot_keys_by_salt = {
        "_one_salt": _estimate_hot_key_shares(rows, keys),
        "_other_salt": _estimate_hot_key_shares(other, keys),
    }
    if hot_keys_by_salt["_one_salt"]:
        rows, other = _salt_and_replicate(
            rows, other, keys, hot_keys_by_salt["_one_salt"], "_one_salt"
        )
    if hot_keys_by_salt["_other_salt"]:
        other, rows = _salt_and_replicate(
            other, rows, keys, hot_keys_by_salt["_other_salt"], "_other_salt"
        )
    return rows.join(
        other, [*keys, *filter(hot_keys_by_salt.get, hot_keys_by_salt)]
    ).drop(*hot_keys_by_salt)


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows`, without shuffling them, to those whose `keys` are in `other`. False positives may remain.

    The keys must have the same types on both sides. If `rows` is small enough to broadcast, it is not filtered.
    """
    return (
        rows
        if _is_broadcast(rows, keys)
        else rows.join(*_build_bloom_filter(other, keys), "semi")
    )


def split_hot_keys(
    rows: DataFrame, key: str, max_rows_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key exceeds `max_rows_per_key`, plus any false positives, and the rest.

    Only keys and their counts are shuffled. All rows of a key end up in the same output.
    """
    hot_keys = materialize(
        rows.groupBy(key).count().filter(F.col("count") > max_rows_per_key), "crowded"
    )
    bloom_filter = _build_bloom_filter(hot_keys, [key])
    return rows.join(*bloom_filter, "semi"), rows.join(*bloom_filter, "anti")


def sparse_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    balanced: bool = True,
) -> DataFrame:
    """Perform a left or anti join in which few `rows` match, shuffling only those that pass a Bloom filter.

    Both sides are read more than once, and the keys must have the same types on both. `balanced` can be
    turned off if `rows` has no hot keys.
    """
    if _is_broadcast(other, keys):
        return rows.join(other, list(keys), how)
    join = partial(balanced_join, keys_like=rows) if balanced else type(rows).join
    bloom_filter = _build_bloom_filter(other, keys)
    candidates, unmatched = (
        rows.join(*bloom_filter, join_type) for join_type in ("semi", "anti")
    )
    return join(candidates, other, list(keys), how).unionByName(
        unmatched, allowMissingColumns=True
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add aliased SQL aggregates, grouped by `keys`, to each row. Rows with a null key are dropped.

    `rows` is read more than once, so it should be materialized or cheap to compute.
    """
    return balanced_join(rows, rows.groupBy(*keys).agg(*map(F.expr, agg_exprs)), keys)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a key that precede the current row, or that follow it.

    `aggregate` must give the same result when it is reapplied to its partial results, and `combine`
    must merge two partial results, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column, keys: Sequence[str], order_by: str) -> Column:
        """Aggregate `value` over a window. A look-ahead reverses the sort order to keep the running time linear."""
        window = Window.partitionBy(*keys).orderBy(
            F.desc(order_by) if self.looks_ahead else order_by
        )
        running_value = self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.combine(running_value, F.lit(None))


def count_preceding() -> RunningAggregate:
    """Return a running count of the preceding rows with the same key."""
    return RunningAggregate(
        F.lit(1), F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_following(value: Column) -> RunningAggregate:
    """Return a running maximum of `value` over the following rows with the same key; null for the last row."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame, key: str, order_by: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running `aggregates` per non-null `key`, sorted by ascending `order_by`; ties are broken arbitrarily.

    The rows of hot keys are range-partitioned by (key, order_by) into evenly sized slices, each with its
    own window; every other key is a single slice. The partial aggregates of the other slices are then merged
    in from a table that can be broadcast, since it has no more rows than there are hot keys and slices.
    """
    rows = materialize(rows, "to-number")
    hot_key_shares = _estimate_hot_key_shares(rows, [key])
    if not hot_key_shares:
        return _with_window_aggregates(rows, [key], order_by, aggregates)

    is_hot = _key_hash_in([key], hot_key_shares)
    hot_slices = materialize(
        rows.filter(is_hot)
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(key, order_by, "_origin")
        .selectExpr("* EXCEPT (_origin)", "spark_partition_id() AS _slice"),
        "slices",
    )
    carryover_cols = (
        agg.over(F.col(name), [key], "_slice").alias(name)
        for name, agg in aggregates.items()
    )
    carryover = (
        hot_slices.groupBy(key, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(key, "_slice", F.struct(*carryover_cols).alias("_carried"))
    )
    all_slices = (
        rows.filter(f"NOT {is_hot}").selectExpr("*", "0 AS _slice").union(hot_slices)
    )
    combined_cols = {
        name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
        for name, agg in aggregates.items()
    }
    return (
        _with_window_aggregates(all_slices, [key, "_slice"], order_by, aggregates)
        .join(F.broadcast(carryover), [key, "_slice"], "left")
        .withColumns(combined_cols)
        .select(*rows.columns, *aggregates)
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: list[str],
    order_by: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add window `aggregates`. Rows are numbered first, so that forward and backward windows agree on ties."""
    numbered = rows.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    agg_cols = {
        name: agg.over(agg.value, keys, "_place") for name, agg in aggregates.items()
    }
    return numbered.withColumns(agg_cols).drop("_place")


def _build_bloom_filter(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys, and the join condition that tests for membership."""
    capacity = int(
        rows.sparkSession.conf.get(BROADCAST_KEYS_SETTING, None)
        or _DEFAULT_MAX_BROADCAST_KEYS
    )
    word_index = (
        f"pmod(shiftright({_key_hash(keys)}, 6), {max(capacity // _KEYS_PER_WORD, 1)})"
    )
    bit_mask = f"shiftleft(1L, int({_key_hash(keys)} & 63))"
    bitmap = (
        rows.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bit")
        .groupBy("_word")
        .agg(F.expr("bit_or(_bit) AS _bits"))
    )
    return F.broadcast(bitmap), F.expr(
        f"_word = {word_index} AND (_bits & {bit_mask}) != 0"
    )


def _is_broadcast(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether Spark would broadcast `rows`. Probes a left join, where only the right side can be broadcast."""
    probe = rows.sparkSession.range(1).toDF("_probe")
    outermost_join = re.search(
        r"\w+Join",
        _get_normalized_plan(
            probe.join(rows, F.expr(f"_probe = {_key_hash(keys)}"), "left")
        ),
    )
    return not outermost_join or outermost_join[0].startswith("Broadcast")


def _get_normalized_plan(rows: DataFrame) -> str:
    """Return the physical plan without expression and plan ids, which differ between equal plans. No job is run."""
    (plan,) = rows.sparkSession.sql("EXPLAIN TABLE {rows}", rows=rows).first()
    return re.sub(r"(#|plan_id=)\d+", "", plan)


def _estimate_hot_key_shares(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each key that would fill about half a shuffle partition or more to its share of the rows."""
    min_share = max(0.5 / get_shuffle_partitions(rows), _MIN_HOT_KEY_SHARE)
    hashes = rows.selectExpr(f"{_key_hash(keys)} AS key_hash")
    return _find_frequent_key_hashes(
        _KeyScan(
            hash(_get_normalized_plan(hashes)),
            hash(frozenset(hashes.inputFiles())),
            hashes,
        ),
        min_share,
    )


@dataclass(frozen=True)
class _KeyScan:
    """Cache key for a hot key scan. Scans with the same plan and input files compare equal."""

    plan: int
    files: int
    hashes: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _find_frequent_key_hashes(scan: _KeyScan, share: float) -> dict[int, float]:
    """Return the share of each frequent key hash. Cached across joins; hot keys affect salting, never results."""
    frequent = frequent_values(scan.hashes, "key_hash", share).collect()
    return {row.value: row.n_rows / row.n_total for row in frequent if row.n_rows > 1}


def _salt_and_replicate(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_key_shares: dict[int, float],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    n_salts = math.ceil(4 * max(hot_key_shares.values()) * get_shuffle_partitions(rows))
    n_salts_expr = f"if({_key_hash_in(keys, hot_key_shares)}, {n_salts}, 1)"
    return (
        rows.selectExpr("*", f"spark_partition_id() % {n_salts_expr} AS {name}"),
        other.selectExpr("*", f"explode(sequence(0, {n_salts_expr} - 1)) AS {name}"),
    )


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
