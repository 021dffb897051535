"""Detect benchmark contamination in training documents using spaced seeds, allowing for word substitutions.

A mask such as `####-###` hashes the words at its `#` positions and ignores the rest. The masks are chosen
so that at least one avoids all substitutions, wherever they fall in a window. Test and training texts are
joined on seed, and each candidate match is verified by comparing the surrounding words. An item shorter
than the window is treated as a single window, with a mask selected for its length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.llm.arrays import to_list_array
from patientfold.llm.batches import map_slices, broadcast_model
from patientfold.llm.tables import (
    broadcast_if_small,
    document_key,
    store,
    join_document_results,
)
from patientfold.llm.words import hash_windows, split_normalized_words
from patientfold.operators.skew import two_way_salted_join

# The Bloom filter is broadcast, so cap it at 2 ** 27 bits (16 MiB).
_MAX_PREFILTER_BITS = 27

_SEED_SCHEMA = "seed long, first_word long, context array<int>, n_words long"


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: Sequence[str], width: int, n_substitutions: int
) -> tuple[int, ...] | None:
    """Return a combination of substitution positions in `width` words that no mask can avoid, or None."""
    placements = [
        {shift + pos for pos in _get_mask_positions(mask)}
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    patterns = combinations(range(width), n_substitutions)
    return next(
        (
            pattern
            for pattern in patterns
            if not any(placement.isdisjoint(pattern) for placement in placements)
        ),
        None,
    )


@cache
def _select_short_mask(width: int, n_substitutions: int) -> str:
    """Return the periodic mask that hashes the most words without missing any match in `width` words."""
    sizes = range(1, width + 1)
    masks = (
        (("#" * run + "-") * width)[:length].rstrip("-")
        for length in sizes
        for run in sizes
    )
    masks_by_weight = sorted(masks, key=lambda mask: -mask.count("#"))
    return next(
        mask
        for mask in masks_by_weight
        if _find_uncovered_substitutions([mask], width, n_substitutions) is None
    )


@dataclass(frozen=True)
class SeedSieve:
    """Bloom filter over the test seeds, used to reduce the number of training seeds that tasks emit."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "SeedSieve":
        """Build the filter by setting two bits per `seed`, indexed by its lower and upper 32 bits."""
        n_bits = 1 << min(seeds.count().bit_length() + 8, _MAX_PREFILTER_BITS)
        nonzero_cells = (
            seeds.selectExpr(
                f"explode(array(seed & {n_bits - 1}, shiftright(seed, 32) & {n_bits - 1})) AS bit"
            )
            .groupBy(F.expr("bit DIV 64 AS cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        cells = np.zeros(n_bits // 64, "<i8")
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint8))

    def passing(self, seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the `positions` whose seeds pass the filter."""
        for shift in (0, 32):
            bits = (seeds[positions] >> shift) & (8 * len(self.cells) - 1)
            positions = positions[
                (self.cells[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).view(bool)
            ]
        return positions


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. Raises ValueError if the masks could miss an overlap."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("####-###", "###-##--##", "##-#--#-###")

    def __post_init__(self) -> None:
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.max_substitutions
            )
        ) is not None:
            raise ValueError(
                f"No mask fits around substitutions at the places {uncovered}"
            )

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the masks for `width` words, with the substitution limit scaled proportionally and rounded down."""
        if width == self.window:
            return self.masks
        return (
            _select_short_mask(width, self.max_substitutions * width // self.window),
        )

    def seeds_of(
        self,
        batch: pa.RecordBatch,
        bloom_filter: SeedSieve | None = None,
        widths: Sequence[int] | None = None,
    ) -> dict:
        """Explode each `text` into one row per seed, preserving the other columns.

        Seeds are generated to match items of the given `widths`. If `widths` is None, each text is
        treated as a benchmark item. `context` holds truncated hashes of all words that can share a window
        with the seed, starting at word index `first_word`, and is zero-padded at the text boundaries.
        """
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        remaining = words.remaining()
        n_words = np.diff(words.offsets)
        if widths is None:
            item_widths = np.repeat(np.minimum(n_words, self.window), n_words)
            searches = [
                (mask, item_widths == width)
                for width in np.unique(item_widths).tolist()
                for mask in self.masks_for(width)
            ]
        else:
            searches = [
                (mask, True)
                for mask in sorted(
                    {mask for width in widths for mask in self.masks_for(width)}
                )
            ]
        seed_blocks = [np.zeros((2, 0), np.int64)]
        for mask, is_applicable in searches:
            seeds = hash_windows(hashes, _get_mask_positions(mask)).view(np.int64)
            positions = np.flatnonzero((remaining >= len(mask)) & is_applicable)
            positions = (
                bloom_filter.passing(seeds, positions) if bloom_filter else positions
            )
            seed_blocks.append([positions, seeds[positions]])
        positions, seeds = np.concatenate(seed_blocks, axis=1)

        rows = np.searchsorted(words.offsets, positions, "right") - 1
        n_before = max(
            size - len(mask)
            for size in range(1, self.window + 1)
            for mask in self.masks_for(size)
        )
        width = n_before + self.window
        padded_hashes = np.insert(
            (hashes | 1).astype(np.int32), np.repeat(words.offsets, width), 0
        )
        context = sliding_window_view(padded_hashes, width)[
            positions - n_before + (rows + 1) * width
        ]
        return {
            **{
                name: batch[name].take(rows)
                for name in batch.column_names
                if name != "text"
            },
            "seed": seeds,
            "first_word": positions - n_before - words.offsets[rows],
            "context": to_list_array(context.ravel(), np.arange(len(rows) + 1) * width),
            "n_words": n_words[rows],
        }


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one word range per verified seed match, as (doc_id, text_check, item_id, start, end).

    Items with the same seed and context are deduplicated before comparison, keeping the lowest item id.
    """
    test_seeds = store(
        map_slices(
            benchmark.selectExpr("bigint(item_id)", "text"),
            seeds.seeds_of,
            f"item_id long, {_SEED_SCHEMA}",
        )
        .groupBy(
            "seed",
            F.expr("context AS expected"),
            F.expr(f"int(least(n_words, {seeds.window})) AS width"),
        )
        .agg(F.min("item_id").alias("item_id")),
        "test-seeds",
    )
    bloom_filter = broadcast_model(docs.sparkSession, SeedSieve.of(test_seeds))
    widths = [width for (width,) in test_seeds.select("width").distinct().collect()]
    training_seeds = map_slices(
        docs.select(*document_key(), "text"),
        lambda batch: seeds.seeds_of(batch, bloom_filter.value, widths),
        f"doc_id long, text_check int, {_SEED_SCHEMA}",
    )

    max_cost_sql = f"{seeds.max_substitutions} * width DIV {seeds.window}"
    cost_sql = f"CASE WHEN found = 0 OR wanted = 0 THEN {seeds.window} WHEN found = wanted THEN 0 ELSE 1 END"
    is_match_sql = f"aggregate(slice(costs, shift + 1, width), 0, (total, cost) -> total + cost) <= {max_cost_sql}"
    return (
        two_way_salted_join(
            store(training_seeds, "training-seeds"), test_seeds, ["seed"]
        )
        .selectExpr(
            "*",
            f"explode(array(zip_with(context, expected, (found, wanted) -> {cost_sql}))) AS costs",
        )
        .selectExpr(
            "*",
            f"explode(array(filter(sequence(0, size(costs) - width), shift -> {is_match_sql}))) AS shifts",
        )
        .filter("size(shifts) > 0")
        .selectExpr(
            "doc_id",
            "text_check",
            "item_id",
            "first_word + array_min(shifts) AS start",
            "first_word + array_max(shifts) + width AS end",
        )
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add or replace the `contaminated`, `n_overlap_words` and `item_ids` (matched items) columns.

    By default, a document is contaminated if it shares 13 consecutive words with a benchmark item, with
    at most two substitutions and ignoring case and punctuation. Shorter items must match in full: items
    of 7 to 12 words allow one substitution and items under 7 allow none, so a one-word item flags every
    text containing that word. Null and empty texts never match. Each row is evaluated on its own text,
    even if its id is null or duplicated. A passage shared verbatim by several items is reported under
    the lowest item id.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id", "text_check")
        .agg(
            F.expr(
                "size(array_distinct(flatten(collect_set(sequence(start, end - 1))))) AS n_words"
            ),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    return join_document_results(
        docs,
        broadcast_if_small(
            store(overlap_stats, "contaminated"), 100 + 8 * F.size("item_ids")
        ),
        lambda overlap: {
            "contaminated": overlap.isNotNull(),
            "n_overlap_words": F.zeroifnull(overlap["n_words"]).cast("long"),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
        },
    )
