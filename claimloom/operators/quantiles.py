"""Exact quantiles per group. Spark's built-ins hold all of a group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from claimloom.operators.ordered import sum_of, with_preceding
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `row_count` and one column per entry in `percentiles`, ignoring nulls.

    A quantile is the smallest value with at least that percentage of rows at or below it. It is
    computed from a histogram's cumulative counts, so duplicate values are shuffled only once.
    """
    histogram = materialize(
        df.filter(isnotnull(value_column)).groupBy(*keys, value_column).count()
    )
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("row_count"))
    cumulative_df = with_preceding(
        histogram, keys, [value_column], {"below": sum_of("count")}
    )
    scaled_cumulative_count = 100 * (col("below") + col("count"))
    quantiles = [
        F.min(
            when(
                scaled_cumulative_count >= percentile * col("row_count"),
                col(value_column),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    joined_df = join_summary(cumulative_df, totals, keys, hot_in=histogram)
    return joined_df.groupBy(*keys, "row_count").agg(*quantiles)
