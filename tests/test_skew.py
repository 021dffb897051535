"""Test that skew-aware operators match standard Spark results and distribute a hot key with a third of the rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from patientfold.operators import skew
from patientfold.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan

N_ROWS = 6000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins and AQE disabled, so only the operators can mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def create_skewed_dataframe(session):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 != 1 THEN string(id % 500) END AS key"
    return session.range(N_ROWS, numPartitions=16).selectExpr(
        key_expr, "id % 7 AS value"
    )


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_standard_join(session, how):
    other_df = session.range(250).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS fact"
    )
    skewed_df = create_skewed_dataframe(session)
    assert to_multiset(
        skew.balanced_join(skewed_df, other_df, ["key"], how)
    ) == to_multiset(skewed_df.join(other_df, "key", how))


def test_balanced_join_distributes_exact_duplicates_across_partitions(session):
    skewed_df = create_skewed_dataframe(session).select("key")
    key_counts_df = skewed_df.groupBy("key").count()
    assert (
        max_partition_size(skewed_df.join(key_counts_df, "key").filter("count > 0"))
        >= N_ROWS / 3
    )
    assert (
        max_partition_size(
            skew.balanced_join(skewed_df, key_counts_df, ["key"]).filter("count > 0")
        )
        < N_ROWS / 6
    )


@pytest.mark.parametrize("also_hot", ["hot", "7"])
def test_two_way_salted_join_matches_standard_join_with_skew_on_either_side(
    session, also_hot
):
    skewed_df = create_skewed_dataframe(session)
    other_df = session.range(60, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, '{also_hot}', string(id)) AS key", "id"
    )
    assert to_multiset(
        skew.two_way_salted_join(other_df, skewed_df, ["key"])
    ) == to_multiset(other_df.join(skewed_df, "key"))


def test_balanced_join_broadcasts_small_table_without_salting(spark):
    plan = get_physical_plan(
        skew.balanced_join(
            create_skewed_dataframe(spark),
            spark.range(9).selectExpr("string(id) AS key"),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_group_aggregates_match_window_functions(session):
    skewed_df = create_skewed_dataframe(session)
    expected_df = skewed_df.dropna().selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "min(value) OVER (PARTITION BY key)"
    )
    assert to_multiset(
        skew.with_group_aggregates(
            skewed_df, ["key"], "count(*) AS n", "min(value) AS lowest"
        )
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "order", ["value", "0"], ids=["few distinct values", "all rows of a key equal"]
)
def test_running_aggregates_match_window_functions_and_balance_partitions(
    session, order
):
    skewed_df = (
        create_skewed_dataframe(session).dropna().selectExpr("key", f"{order} AS place")
    )
    actual_df = skew.with_running_aggregates(
        skewed_df,
        "key",
        "place",
        n=skew.count_preceding(),
        top=skew.max_following(F.col("place") % 4),
    )
    expected_df = skewed_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY place) - 1 AS n"
    ).selectExpr(
        "*",
        "max(place % 4) OVER (PARTITION BY key ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert max_partition_size(actual_df.filter("n >= 0")) < N_ROWS / 4


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(session):
    value_expr = "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 25 = 1 THEN -2 ELSE id END"
    rows = skew.frequent_values(
        session.range(200_000, numPartitions=5), value_expr, share=0.1
    ).collect()
    assert [(row.value, row.n_total) for row in rows] == [(-1, 200_000)]
    assert rows[0].n_rows == pytest.approx(20_000, abs=0.03 * 200_000)


def test_running_aggregates_do_not_split_uniformly_distributed_keys(session):
    uniform_df = session.range(300).selectExpr("id % 100 AS key", "id AS place")
    actual_df = skew.with_running_aggregates(
        uniform_df, "key", "place", n=skew.count_preceding()
    )
    assert to_multiset(actual_df) == to_multiset(
        (position % 100, position, position // 100) for position in range(300)
    )
    assert "Join" not in get_physical_plan(actual_df)


def test_hot_key_detection_is_cached_per_table_and_join_key(session):
    skewed_df = materialize(create_skewed_dataframe(session), "lopsided")
    with patch.object(
        skew, "frequent_values", wraps=skew.frequent_values
    ) as frequent_values_spy:
        skew.with_group_aggregates(skewed_df, ["key"], "count(*) AS n")
        skew.two_way_salted_join(
            skewed_df.toDF("key", "one"), skewed_df.toDF("key", "other"), ["key"]
        )
        assert frequent_values_spy.call_count == 1
        skew.with_group_aggregates(skewed_df, ["value"], "count(*) AS n")
        assert frequent_values_spy.call_count == 2
