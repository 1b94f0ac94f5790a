"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so it enumerates every subset of a large recurring basket.
This module uses a level-wise (Apriori-style) search that only extends frequent itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from claimloom.operators.sizing import broadcast_if_small, spread
from claimloom.sources.storage import materialize, materialize_with_metrics


def count_baskets(baskets: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the distinct baskets (`basket` ID, sorted `items`, `weight`) and the total count.

    `column` must be an array without duplicates. Identical baskets are merged into one weighted
    row so that each is exploded only once.
    """
    distinct_baskets = (
        baskets.groupBy(sort_array(column).alias("items"))
        .agg(count("*").alias("weight"))
        .withColumn("basket", monotonically_increasing_id())
    )
    materialized_df, metrics = materialize_with_metrics(
        distinct_baskets, total=F.sum("weight")
    )
    return materialized_df, metrics["total"] or 0


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each sorted `itemset` found in at least `min_count` baskets, with its `basket_count`.

    `baskets` is the output of `count_baskets`. At each level, a row holds a basket, one of its
    frequent itemsets (one column per item) and the subsequent `items` that could extend it.
    Candidates are aggregated map-side, so they are not shuffled individually.
    """
    level_df, results = baskets, []
    for size in range(1, max_size + 1):
        *prefix_columns, last_column = item_columns = [f"item_{i}" for i in range(size)]
        candidates = level_df.withColumn(last_column, explode("items")).drop("items")
        frequent_df, metrics = materialize_with_metrics(
            candidates.groupBy(*item_columns)
            .agg(F.sum("weight").alias("basket_count"))
            .filter(col("basket_count") >= min_count),
            sets=count("*"),
        )
        results.append(
            frequent_df.select(array(*item_columns).alias("itemset"), "basket_count")
        )
        if size == max_size or not metrics["sets"]:
            break
        extensible_df = (
            candidates.join(
                broadcast_if_small(frequent_df, metrics["sets"]),
                item_columns,
                "left_semi",
            )
            .groupBy("basket", "weight", *prefix_columns)
            .agg(sort_array(collect_list(last_column)).alias("items"))
            .filter(array_size("items") > 1)
        )
        level_df = _explode_next_item(spread(materialize(extensible_df)), last_column)
    return reduce(DataFrame.union, results)


def _explode_next_item(level_df: DataFrame, column: str) -> DataFrame:
    """Explode `items` into `column`, leaving only the subsequent items in each row's `items`."""
    remaining_items = F.slice("items", col("index") + 2, array_size("items"))
    exploded_df = level_df.select("*", posexplode("items").alias("index", column))
    return exploded_df.withColumn("items", remaining_items).drop("index")
