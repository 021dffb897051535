"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from patientfold.sources.literals import create_small_dataframe
from tests.support import to_multiset

# Texts that tend to break tokenizers and byte-level code.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "one two three four",
    "  padded   and  spaced  ",
    "no\u00a0break\u2003 em\u3000  wide\x85  next\x1c  sep",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ ǅ",
    "漢字かな 😀😀 \U00020000\U0010ffff nul\x00 byte",
    "▁marked▁ ▁▁  word <s> </s> <unk> <0x41> x<|endoftext|> <|endoftext|>  y",
    "it's we'll 12345 3.14 #*$%&|<>",
    "line\nline\n\nline\r\nline\n \n ",
    "x" * 20_000,
    " " * 5_000,
    "ha " * 3_000,
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    """Return a list of `n_words` random words."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def documents(spark, rows, partitions=3):
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("mine") for name in column_names})


def assert_balanced_contiguous_shards(rows, n_shards):
    """Assert that shard sizes differ by at most one, larger shards come first, and slots are contiguous."""
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (i % n_shards, i // n_shards) for i in range(len(rows))
    )


def validate_sequence_sizes(segments, capacity):
    """Yield each sequence's token count after asserting that its segments are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, n_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [
            segment.offset for segment in sequence
        ] == offsets and n_tokens <= capacity
        yield n_tokens


def uses_python_workers(plans):
    """Return whether any of the physical plans sends rows to Python workers."""
    return any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Pandas", "RDD")
    )
