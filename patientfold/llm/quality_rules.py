"""Interpretable quality rules learned from labelled documents by sequential covering.

A rule is a conjunction of thresholds on text statistics. Each rule is grown on two thirds of the examples
and pruned on the remaining third. The examples it covers are removed before the next rule is learned.
Training uses only DataFrame operations: each step aggregates all examples into a histogram of bounded size.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patientfold.llm.tables import store
from patientfold.llm.text_statistics import compute_text_statistics

# Features available to rules, as SQL expressions over the output of `compute_text_statistics`.
FEATURES = {
    "n_words": "n_words",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(n_letters, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}

# Texts with fewer than ten words or more than 20% repeated content fail regardless of the learned rules.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Candidate thresholds lie between bins about 2% wide, which bounds the histogram size for any number of examples.
_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Threshold:
    """A predicate on one feature: `feature > value` if `above` is true, otherwise `feature <= value`."""

    feature: str
    above: bool
    value: float

    def holds(self) -> Column:
        """Return the predicate as a boolean expression over the statistics columns."""
        feature = F.expr(FEATURES[self.feature])
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first matching rule and kept if none match."""

    rules: tuple[Rule, ...] = ()

    def rejected_by(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_rule_to_condition(rule), _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "; ".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else keep"]
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id` and the text statistics of each row. Texts are scanned once, without a shuffle."""
    return store(
        docs.select(
            "doc_id", F.inline(F.array(compute_text_statistics(F.col("text"))))
        ),
        "statistics",
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_rules: int = 16,
    min_covered: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject documents with `quality` 0 in `labels`, training on those that pass the base checks.

    Labels with a null id or quality are ignored. If an id has several labels, the lowest is used. Training
    stops at the first rule that covers fewer than `min_covered` bad documents or has a precision below
    `min_precision`. The decision list is empty unless both classes have examples.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    examples = statistics.filter(f"NOT ({BASE_FAILURE_CONDITION})").join(
        doc_labels, "doc_id"
    )
    uncovered = store(
        examples.withColumn("for_pruning", F.expr("pmod(xxhash64(doc_id), 3) = 0")),
        "examples",
    )
    rules = []
    while len(rules) < max_rules and (
        unpruned_rule := _grow_rule(uncovered.filter("NOT for_pruning"))
    ):
        rule, n_bad, n_good = _prune_rule(unpruned_rule, uncovered)
        if n_bad < min_covered or n_bad < min_precision * (n_bad + n_good):
            break
        rules.append(rule)
        uncovered = uncovered.filter(~_rule_to_condition(rule))
    return DecisionList(tuple(rules))


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, `kept` and `rejected_by` to the output of `compute_document_statistics`.

    Null, empty and blank texts have no words and fail the base checks. Rows are evaluated independently,
    so duplicate rows and rows with a null id need no special handling.
    """
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    rejected_by = rules.rejected_by()
    is_kept = ~base_failed & rejected_by.isNull()
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "rejected_by": rejected_by}
    )


def _grow_rule(examples: DataFrame, max_thresholds: int = len(FEATURES)) -> Rule:
    """Greedily add thresholds by information gain until the rule covers no good documents or no split has a gain."""
    rule: Rule = ()
    while len(rule) < max_thresholds:
        splits = _iter_candidate_splits(
            _compute_histogram(examples.filter(_rule_to_condition(rule)))
        )
        gain, n_good, threshold = max(
            splits, key=operator.itemgetter(0), default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule = (*rule, threshold)
        if not n_good:
            break
    return rule


def _compute_histogram(examples: DataFrame) -> list[Row]:
    feature_values = F.array(
        *(F.expr(feature).cast("double") for feature in FEATURES.values())
    )
    bins = (
        examples.select("bad", F.posexplode(feature_values).alias("feature", "value"))
        .groupBy("feature", F.floor(F.log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr("count_if(bad) AS n_bad"),
            F.expr("count_if(NOT bad) AS n_good"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _iter_candidate_splits(
    histogram: Sequence[Row],
) -> Iterator[tuple[float, int, Threshold]]:
    """Yield (gain, number of good documents covered, threshold) for each split between adjacent bins."""
    for feature, rows in groupby(histogram, key=lambda row: row.feature):
        bins = list(rows)
        total_bad = sum(row.n_bad for row in bins)
        total_good = sum(row.n_good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.n_bad
            good_below = good_below + lower.n_good
            counts_by_side = {
                False: (bad_below, good_below),
                True: (total_bad - bad_below, total_good - good_below),
            }
            for above, (n_bad, n_good) in counts_by_side.items():
                if n_bad:
                    gain = n_bad * math.log2(
                        n_bad
                        * (total_bad + total_good)
                        / ((n_bad + n_good) * total_bad)
                    )
                    yield gain, n_good, Threshold(
                        list(FEATURES)[feature],
                        above,
                        _round_between(lower.high, upper.low),
                    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, int, int]:
    """Return the rule prefix that scores best on the pruning set, with the total bad and good examples it covers.

    One false positive offsets four true positives. Ties are broken by the score on all examples.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_bad = F.col("bad")
    is_holdout = F.col("for_pruning")
    masks = (is_bad & is_holdout, ~is_bad & is_holdout, is_bad, ~is_bad)
    counts = examples.agg(
        *(
            F.array(*(F.count_if(_rule_to_condition(prefix) & mask) for mask in masks))
            for prefix in prefixes
        )
    )
    coverage = dict(zip(prefixes, counts.first(), strict=True))

    def score_prefix(prefix: Rule) -> tuple[int, int]:
        n_holdout_bad, n_holdout_good, n_bad, n_good = coverage[prefix]
        return n_holdout_bad - 4 * n_holdout_good, n_bad - 4 * n_good

    best_prefix = max(prefixes, key=score_prefix)
    return best_prefix, *coverage[best_prefix][2:]


def _rule_to_condition(rule: Rule) -> Column:
    return reduce(operator.and_, (threshold.holds() for threshold in rule), F.lit(True))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
