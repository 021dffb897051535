"""Append-only Parquet tables written in numbered batches, for incremental jobs that must avoid full rewrites.

    <store>/<table>/_layer=<layer>/_bucket=<n>/   rows from one batch, or from several compacted batches
    <store>/_committed/<layer>                    an empty commit marker, written last

Readers see only committed layers, so a batch is atomic across all its tables. Rows are
hash-partitioned and sorted by id, so a lookup of a few ids opens few files and skips most
of their pages. Layers are never moved, overwritten or deleted, which also makes the layout safe on object
stores. A store supports only one writer at a time.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patientfold.operators.skew import prefilter_by_keys, sparse_join
from patientfold.sources.files import (
    join_path,
    list_directory,
    exists,
    get_file_count_and_size,
    touch,
)

# Bucket count for a new store. Defaults to the cluster's core count and is fixed once the store is created.
BUCKETS_SETTING = "spark.patientfold.storeBuckets"

# Maximum number of layers a read opens. The newest layers are compacted before this limit is exceeded.
MAX_LAYERS = 12

# Up to this bucket count, each bulk load task can write a reasonably sized file to every bucket.
_FEW_BUCKETS = 64

_COMMIT_MARKER = "_committed"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the id column (`by`) used for bucketing and lookups.

    Writes upsert on `keys`, which must determine that id. Without `keys`, writes append.
    """

    schema: str
    keys: tuple[str, ...] = ()
    by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return StructType.fromDDL(self.schema).names


class Layer(NamedTuple):
    """A single write attempt covering batches `first` through `last`."""

    last: int
    first: int
    n_buckets: int
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Layer":
        """Parse a layer from its commit marker name."""
        *numbers, attempt = name.split("-")
        return cls(*map(int, numbers), attempt)

    def __str__(self) -> str:
        return f"{self.last:010d}-{self.first}-{self.n_buckets}-{self.attempt}"

    def bucket(self, column: str | None) -> Column:
        """Return the hash bucket expression for the id in `column`."""
        return F.expr(
            f"int(pmod(xxhash64({column}), {self.n_buckets}))" if column else "0"
        ).alias("_bucket")


@dataclass(frozen=True)
class Batch:
    """An open, uncommitted batch."""

    store: "BatchStore"
    layer: Layer

    def write(
        self, table: str, rows: DataFrame, deleted_if: str = "false", bulk: bool = False
    ) -> DataFrame:
        """Write `rows` to `table` and read them back. Rows matching the SQL predicate `deleted_if` become tombstones.

        A `bulk` load, such as an initial snapshot, skips the shuffle if the bucket count is small.
        """
        columns = self.store.tables[table].columns
        metadata_exprs = (f"{self.layer.last}L AS _batch", f"{deleted_if} AS _deleted")
        self.write_marked(table, rows.selectExpr(*columns, *metadata_exprs), bulk)
        return self.store.scan(table, [self.layer]).select(*columns)

    def write_marked(self, table: str, rows: DataFrame, bulk: bool = False) -> None:
        """Write rows that already have `_batch` and `_deleted`. Rebalancing splits skewed buckets across tasks."""
        bucket_key = self.store.tables[table].by
        rows = rows.select("*", self.layer.bucket(bucket_key))
        if bucket_key:
            skip_shuffle = bulk and self.layer.n_buckets <= _FEW_BUCKETS
            rows = (
                rows if skip_shuffle else rows.hint("rebalance", "_bucket")
            ).sortWithinPartitions("_bucket", bucket_key)
        rows.write.parquet(
            self.store.folder(table, self.layer),
            partitionBy="_bucket",
            compression="zstd",
        )


@dataclass(frozen=True)
class BatchStore:
    """A directory of `tables` written in atomic batches."""

    spark: SparkSession
    path: str
    tables: Mapping[str, TableSpec]

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return max((layer.last for layer in self._committed()), default=-1)

    def holds(self, table: str) -> bool:
        """Return whether any committed batch has written to `table`."""
        return bool(self._having(table, self._layers()))

    @contextmanager
    def new_batch(self, number: int | None = None) -> Iterator[Batch]:
        """Open batch `number` (default: the next one) and commit it if the `with` block succeeds."""
        layers = self._layers()
        last_batch = layers[-1].last if layers else -1
        number = last_batch + 1 if number is None else number
        if number <= last_batch:
            raise ValueError(
                f"Batch {number} is not newer than batch {last_batch} of {self.path}"
            )
        if len(layers) >= MAX_LAYERS:
            layers = self._fold(layers, self._first_worth_folding(layers))
        with self._attempt(number, number, layers) as batch:
            yield batch

    def read(
        self, table: str, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read `table` as of the given batch (default: latest), optionally filtered to the ids in `matching`."""
        df = self.around(table, matching, as_of)
        if matching is None:
            return df
        bucket_key = self.tables[table].by
        return df.join(
            matching.select(bucket_key).distinct(), bucket_key, "semi"
        ).select(*df.columns)

    def around(
        self, table: str, ids: DataFrame | None, as_of: int | None = None
    ) -> DataFrame:
        """Read the rows for `ids` using bucket pruning. The result may include other rows from the same buckets.

        The base layer is usually by far the largest, so it is only anti-joined against the delta layers' keys.
        """
        layers = self._having(table, self._layers(as_of))
        spec = self.tables[table]
        predicate = (
            _bucket_pruning_filter(ids, spec.by, layers[0])
            if layers and ids is not None
            else F.lit(True)
        )

        def scan_layers(selected_layers: Sequence[Layer]) -> DataFrame:
            df = self.scan(table, selected_layers, predicate)
            return (
                prefilter_by_keys(df, ids, [spec.by])
                if selected_layers and ids is not None
                else df
            )

        if spec.keys and len(layers) > 1:
            base = scan_layers(layers[:1])
            deltas = scan_layers(layers[1:])
            unchanged = sparse_join(
                base, deltas.select(*spec.keys), spec.keys, "anti", balanced=False
            )
            df = unchanged.unionByName(_get_latest_records(deltas, spec.keys))
        else:
            df = scan_layers(layers)
        return df.filter("NOT _deleted").select(*spec.columns)

    def written_after(
        self, table: str, after: int, as_of: int | None = None
    ) -> DataFrame:
        """Return the rows written by batches in the range (`after`, `as_of`], with `_batch` and `_deleted`."""
        single_batch_layers = [
            layer
            for layer in self._committed(as_of)
            if layer.first == layer.last > after
        ]
        return self.scan(table, self._having(table, single_batch_layers))

    def compact(self) -> None:
        """Compact all layers into one. This also happens automatically once the deltas near the base layer's size."""
        if len(layers := self._layers()) > 1:
            self._fold(layers, 0)

    def scan(
        self, table: str, layers: Sequence[Layer], predicate: Column | None = None
    ) -> DataFrame:
        """Scan the given layers of `table`, including `_batch` and `_deleted`. `predicate` may filter on `_bucket`."""
        metadata_schema = "_batch bigint, _deleted boolean, _layer string, _bucket int"
        reader = self.spark.read.schema(
            f"{self.tables[table].schema}, {metadata_schema}"
        )
        if layers:
            reader = reader.option("basePath", join_path(self.path, table))
        df = reader.parquet(*(self.folder(table, layer) for layer in layers))
        return (df if predicate is None else df.filter(predicate)).drop(
            "_layer", "_bucket"
        )

    def folder(self, table: str, layer: Layer) -> str:
        """Return the directory path for a layer of `table`."""
        return join_path(self.path, f"{table}/_layer={layer}")

    @contextmanager
    def _attempt(
        self, first_batch: int, last_batch: int, layers: Sequence[Layer]
    ) -> Iterator[Batch]:
        default_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        layer = Layer(
            last_batch,
            first_batch,
            layers[0].n_buckets if layers else default_buckets,
            uuid4().hex,
        )
        yield Batch(self, layer)
        if self._layers() != layers:
            raise RuntimeError(f"Another writer has committed to {self.path} meanwhile")
        touch(self.spark, join_path(self.path, f"{_COMMIT_MARKER}/{layer}"))

    def _first_worth_folding(self, layers: Sequence[Layer]) -> int:
        """Return the index of the first layer to compact.

        An older layer is included only if the newer ones total at least half its size, so each row is
        rewritten O(log n) times.
        """
        sizes = list(map(self._bytes_in, layers))
        start = len(layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return start

    def _bytes_in(self, layer: Layer) -> int:
        folders = (self.folder(table, layer) for table in self.tables)
        return sum(
            get_file_count_and_size(self.spark, folder)[1]
            for folder in folders
            if exists(self.spark, folder)
        )

    def _fold(self, layers: Sequence[Layer], start: int) -> list[Layer]:
        with self._attempt(layers[start].first, layers[-1].last, layers) as batch:
            for table, spec in self.tables.items():
                if layers_to_compact := self._having(table, layers[start:]):
                    df = _get_latest_records(
                        self.scan(table, layers_to_compact), spec.keys
                    )
                    batch.write_marked(
                        table, df if start else df.filter("NOT _deleted")
                    )
        return [*layers[:start], batch.layer]

    def _committed(self, as_of: int | None = None) -> list[Layer]:
        layers = map(
            Layer.named,
            list_directory(self.spark, join_path(self.path, _COMMIT_MARKER)),
        )
        return [layer for layer in layers if as_of is None or layer.last <= as_of]

    def _layers(self, as_of: int | None = None) -> list[Layer]:
        """Return the minimal set of layers that covers all batches, oldest first."""
        selected, first_covered_batch = [], math.inf
        for layer in sorted(
            self._committed(as_of), key=lambda layer: (-layer.last, layer.first)
        ):
            if layer.last < first_covered_batch:
                selected.append(layer)
                first_covered_batch = layer.first
        return selected[::-1]

    def _having(self, table: str, layers: Sequence[Layer]) -> list[Layer]:
        return [
            layer for layer in layers if exists(self.spark, self.folder(table, layer))
        ]


def _bucket_pruning_filter(ids: DataFrame, by: str, layer: Layer) -> Column:
    """Build a predicate that prunes to the buckets of `ids`, and also filters by id if no two share a bucket."""
    id_ranges = ids.groupBy(layer.bucket(by)).agg(F.min(by), F.max(by)).collect()
    in_buckets = F.col("_bucket").isin([bucket for bucket, _, _ in id_ranges])
    if all(min_id == max_id for _, min_id, max_id in id_ranges):
        return in_buckets & F.col(by).isin([min_id for _, min_id, _ in id_ranges])
    return in_buckets


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return rows
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _batch DESC) AS _age"
    return rows.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")
