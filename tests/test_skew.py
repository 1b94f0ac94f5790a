"""Tests that skew handling distributes hot keys across tasks without changing results."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from claimloom.operators.ordered import (
    max_of,
    min_of,
    row_count,
    sum_of,
    with_preceding,
    with_preceding_in_slices,
)
from claimloom.operators.sizing import SMALL_TABLE_CONF_KEY
from claimloom.operators.skew import (
    detect_hot_keys,
    join_summary,
    null_safe_join,
    many_to_many_join,
    skew_join,
)
from claimloom.session import with_settings
from tests.rows import values


@pytest.fixture(scope="module")
def unmerged(large_spark):
    """Return a session like `large_spark` with AQE partition coalescing disabled."""
    session = large_spark.newSession()
    for name, value in large_spark.conf.getAll.items():
        if name.startswith(("spark.claimloom", "spark.sql.autoBroadcast")):
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows are duplicates with a null key."""
    return spark.range(0, 9000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_only_hot_keys(spark, large_spark):
    df = make_skewed_df(large_spark)
    assert values(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [(None,)]
    assert detect_hot_keys(df.dropna(), ["key"]) is None
    assert detect_hot_keys(make_skewed_df(spark), ["key"]) is None


def test_skew_join_distributes_hot_key_across_partitions(unmerged):
    df = make_skewed_df(unmerged)
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"], nulls_equal=True)
    assert joined_df.count() == 9000
    assert get_max_partition_rows(joined_df) < 1000


def test_detects_more_than_1000_hot_keys(unmerged):
    df = unmerged.range(0, 1100 * 25, numPartitions=4).selectExpr("id % 1100 AS key")
    with with_settings(unmerged, {"spark.sql.shuffle.partitions": "300"}):
        assert df.filter(~detect_hot_keys(df, ["key"])).isEmpty()


def test_many_to_many_join_distributes_hot_key_without_duplicates(unmerged):
    left_df = unmerged.range(130).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert values(joined_df) == values(left_df.join(right_df, "key"))
    assert get_max_partition_rows(joined_df) < 1000


def test_large_join_side_exploded_from_small_source_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_CONF_KEY, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = session.range(100).toDF("key")
    right_df = left_df.selectExpr("key", "explode(sequence(1, 200)) AS n")
    skew_join(
        left_df, right_df.withColumn("value", xxhash64("key", "n")), ["key"]
    ).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_running_totals_distribute_hot_key_across_partitions(unmerged):
    df = make_skewed_df(unmerged).withColumn("place", monotonically_increasing_id())
    ranked_df = with_preceding(df, ["key"], ["place"], {"rank": row_count()})
    assert get_max_partition_rows(ranked_df.filter(col("rank") >= 0)) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    keys = [None] * 40 + ["hot"] * 40 + ["hot and alone"] * 40 + ["cold", "alone"]
    left_df = large_spark.createDataFrame(enumerate(keys), "id int, key string")
    right_rows = [(None, 1), ("hot", 2), ("hot", 3), ("cold", 4), ("unused", 5)]
    right_df = large_spark.createDataFrame(right_rows, "key string, value int")
    assert values(skew_join(left_df, right_df, ["key"], how)) == values(
        left_df.join(right_df, "key", how)
    )
    null_safe_df = skew_join(left_df, right_df, ["key"], how, nulls_equal=True)
    assert values(null_safe_df) == values(
        null_safe_join(left_df, right_df, ["key"], how)
    )


def test_hot_key_matches_across_int_and_bigint_columns(large_spark):
    df = large_spark.range(0, 80, numPartitions=4).selectExpr("7 AS key")
    assert skew_join(df, large_spark.range(9).toDF("key"), ["key"]).count() == 80


@pytest.mark.parametrize(("groups", "broadcast"), [(3, True), (300, False)])
def test_summary_is_broadcast_only_if_it_has_few_rows(spark, capsys, groups, broadcast):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_CONF_KEY, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(900).selectExpr(f"nullif(id % {groups}, 0) AS key")
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert values(joined_df, "count") == [(900 // groups,)] * 900
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("scan", [with_preceding, with_preceding_in_slices])
def test_aggregates_over_preceding_rows_match_brute_force(any_spark, scan):
    rng = Random(0)
    keys = rng.choices([None, "a", *"bcdefghijk"], [30, 30] + [1] * 10, k=400)
    rows = [(n, key, rng.choice([None, *range(-5, 6)])) for n, key in enumerate(keys)]
    expected = []
    for position, key, x in rows:
        preceding = [
            value for _, other_key, value in rows[:position] if other_key == key
        ]
        non_null = [value for value in preceding if value is not None]
        min_max = min(non_null, default=None), max(non_null, default=None)
        expected.append((position, key, x, len(preceding), sum(non_null), *min_max))

    rng.shuffle(rows)
    aggregates = {
        "n": row_count(),
        "sum": sum_of("x"),
        "min": min_of("x"),
        "max": max_of("x"),
    }
    source_df = any_spark.createDataFrame(rows, "place int, key string, x int")
    assert values(scan(source_df, ["key"], ["place"], aggregates)) == expected
