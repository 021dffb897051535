"""Text statistics computed as a single native column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are zero for null or blank text.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_letters`, `n_capitals`: the number of `#*$%&|<>` characters, letters and uppercase letters.
    - `n_lines`, `n_dup_lines`: the number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by any five-word window that occurs more than once.
    """

    def build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_characters(text, "#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _evaluate_once(
                _evaluate_once(
                    F.transform(words, lambda word: F.xxhash64(word)), _hash_windows
                ),
                _count_repeated_words,
            ),
            "n_lines": F.size(lines),
            "n_letters": _count_matching_characters(text, r"\p{L}"),
            "n_capitals": _count_matching_characters(text, r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text = F.coalesce(text, F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts_struct(text, words, lines)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Referenced directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]


def _count_matching_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _hash_windows(hashes: Column) -> Column:
    first_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_hashes,
        lambda first_hash, i: F.xxhash64(
            first_hash, *(hashes[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, so n words take O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
