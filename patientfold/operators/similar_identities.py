"""Fuzzy identity matching by locality-sensitive hashing (LSH) of trigram sets. No field has to match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.functions.similarity import trigrams
from patientfold.operators.blocks import (
    DIRECT_BLOCK,
    both_sides,
    crowded_blocks,
    pairs_within,
    probe,
)
from patientfold.operators.duplicates import equal_groups, member_pairs
from patientfold.operators.skew import (
    get_shuffle_partitions,
    two_way_salted_join,
    with_group_aggregates,
)
from patientfold.sources.scratch import materialize, materialize_and_count

# Minimum Jaccard similarity between the trigram sets of two identities, as a percentage.
MIN_SIMILARITY_PERCENT = 70

# Each band rehashes the trigrams and buckets a text by its smallest hashes. A typical-length pair at the similarity
# threshold collides in at least one band with 99% probability, and texts with identical trigram sets always collide.
_NUM_BANDS = 28
_TRIGRAMS_PER_BAND = 5

# Each trigram flips one of 64 bits, so the Hamming distance of two sketches is at most the number of differing trigrams.
_SKETCH_EXPR = (
    "aggregate(pieces, 0L, (bits, piece) -> bits ^ shiftleft(1L, hash(piece) & 63))"
)
_SKETCH_PREFILTER = f"bit_count(sketch_a ^ sketch_b) * {100 + MIN_SIMILARITY_PERCENT} <= (size_a + size_b) * {100 - MIN_SIMILARITY_PERCENT}"


def find_similar_pairs(
    members: DataFrame, max_bucket_size: int = DIRECT_BLOCK
) -> DataFrame:
    """Return pairs of `trait_groups` members with similar text, with their exact Jaccard `similarity`.

    The text concatenates the family name key, birth date and given name key. Buckets with more than
    `max_bucket_size` texts, caused by placeholder birth dates or common names, are split by pairs of rare trigrams
    without losing matches. Candidate pairs are prefiltered within each bucket by comparing their sketches.
    """
    texts, (n_texts,) = materialize_and_count(
        members.filter("master_id = group_id")
        .selectExpr(
            "group_id",
            "group_size",
            "concat(family, replace(string(birth_date), '-'), given) AS text",
        )
        .repartition(get_shuffle_partitions(members), "group_id")
        .select("group_id", "group_size", trigrams("text").alias("pieces"))
        .selectExpr("*", "size(pieces) AS size", f"{_SKETCH_EXPR} AS sketch"),
        "texts",
        "true",
    )
    bucketed = _assign_lsh_buckets(texts)
    hot_buckets, n_hot = crowded_blocks(
        _assign_lsh_buckets(probe(texts, max_bucket_size)), "bucket", max_bucket_size
    )
    if n_hot:
        bucketed = materialize(bucketed, "buckets")
    candidates = (
        pairs_within(
            bucketed.join(hot_buckets, "bucket", "anti") if n_hot else bucketed,
            "bucket",
            n_texts * _NUM_BANDS,
        )
        .filter(f"{_SKETCH_PREFILTER} AND group_id_a < group_id_b")
        .selectExpr("group_id_a AS id_a", "group_id_b AS id_b")
    )
    if n_hot:
        hot_bucket_rows = bucketed.join(hot_buckets, "bucket", "semi").select(
            "bucket", "group_id", "sketch"
        )
        candidates = candidates.union(
            _prefix_filter_pairs(materialize(hot_bucket_rows, "crowds"), texts)
        )

    def select_join_side(suffix: str) -> DataFrame:
        return texts.selectExpr(
            f"group_id AS id_{suffix}",
            f"struct(group_id, group_size) AS {suffix}",
            f"pieces AS pieces_{suffix}",
        )

    similar_pairs = (
        candidates.distinct()
        .join(select_join_side("a"), "id_a")
        .join(select_join_side("b"), "id_b")
        .selectExpr(
            "a",
            "b",
            "size(array_intersect(pieces_a, pieces_b)) AS n_both",
            "size(pieces_a) + size(pieces_b) AS n_sum",
        )
        .filter(
            f"n_both * {100 + MIN_SIMILARITY_PERCENT} >= n_sum * {MIN_SIMILARITY_PERCENT}"
        )
        .selectExpr("a", "b", "n_both / (n_sum - n_both) AS similarity")
    )
    return member_pairs(
        similar_pairs.union(equal_groups(members).withColumn("similarity", F.lit(1.0))),
        members,
    )


def _assign_lsh_buckets(texts: DataFrame) -> DataFrame:
    min_hashes = f"slice(sort_array(transform(pieces, piece -> xxhash64(band, piece))), 1, {_TRIGRAMS_PER_BAND})"
    bands = texts.selectExpr("*", f"explode(sequence(1L, {_NUM_BANDS})) AS band")
    return bands.selectExpr(
        f"xxhash64({min_hashes}) AS bucket", "group_id", "size", "sketch"
    )


def _prefix_filter_pairs(hot_bucket_rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Use prefix filtering to find the pairs in each bucket that could meet the similarity threshold.

    With trigrams sorted rarest first, the first two shared by similar texts must fall within a prefix of each.
    The larger text's prefix is set by the fraction of it that may go unmatched, and the smaller text's by an
    even smaller fraction. Join keys use trigram pairs, which stay selective despite the limited trigram vocabulary.
    """
    trigram_rows = texts.join(hot_bucket_rows, "group_id", "semi").selectExpr(
        "group_id", "explode(pieces) AS piece"
    )
    sorted_trigrams = (
        with_group_aggregates(
            materialize(trigram_rows, "trigrams"), ["piece"], "count(*) AS frequency"
        )
        .groupBy("group_id")
        .agg(
            F.expr("sort_array(collect_list(struct(frequency, piece))).piece AS pieces")
        )
    )
    prefix_end = (
        f"size(pieces) + 1 - int(ceil(size(pieces) * {MIN_SIMILARITY_PERCENT} / 100))"
    )
    prefix_keys = materialize(
        sorted_trigrams.join(hot_bucket_rows, "group_id")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({prefix_end}, size(pieces) - 1))) AS second",
        )
        .selectExpr("*", "explode(slice(pieces, 1, second)) AS first")
        .selectExpr(
            "xxhash64(bucket, first, pieces[second]) AS key",
            "size(pieces) AS size",
            "group_id",
            "sketch",
            "size(pieces) + 1 - second AS n_left",
        ),
        "rare-trigrams",
    )
    larger, smaller = both_sides(prefix_keys, "key")
    short_prefix_keys = smaller.filter(
        f"n_left_b * {100 + MIN_SIMILARITY_PERCENT} >= size_b * {2 * MIN_SIMILARITY_PERCENT}"
    )
    return (
        two_way_salted_join(larger, short_prefix_keys, ["key"])
        .filter(
            f"{_SKETCH_PREFILTER} AND (size_b < size_a OR (size_b = size_a AND group_id_b < group_id_a))"
        )
        .filter(
            f"least(n_left_a, n_left_b) * {100 + MIN_SIMILARITY_PERCENT} >= (size_a + size_b) * {MIN_SIMILARITY_PERCENT}"
        )
        .selectExpr(
            "least(group_id_a, group_id_b) AS id_a",
            "greatest(group_id_a, group_id_b) AS id_b",
        )
    )
