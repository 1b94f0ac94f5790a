"""Exact iterative outlier removal (sigma clipping) per group.

Trimming only removes values from the two tails of a group's distribution. Each task therefore
receives just the tail values, with all interior values aggregated into one bucket, and iterates
as long as it does not have to split that bucket. Groups that have not converged take another pass.
This needs a few Spark jobs, whereas one job per iteration would need dozens.
"""

import math
import sys
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.operators.ordered import row_count, with_preceding
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRIM_STATE_SCHEMA = pa.schema(
    {
        "row_count": pa.int64(),
        "kept_rows": pa.int64(),
        "kept_sum": pa.decimal128(38, 0),
        "lowest": pa.int64(),
        "highest": pa.int64(),
        "cuts": pa.int32(),
        "finished": pa.bool_(),
    }
)


def trim_outliers(
    df: DataFrame,
    key: str,
    value_column: str,
    num_stddevs: int = 3,
    tail_values: int = 5000,
) -> DataFrame:
    """Sigma-clip the integers in `value_column` per group and summarize the remaining rows.

    Each iteration removes all rows more than `num_stddevs` sample standard deviations from the
    current mean. The result has, per `key`, the original `row_count`, the `kept_rows`, their
    `kept_sum`, their `lowest` and `highest` value, and the number of iterations that removed rows
    (`cuts`). A task holds at most `tail_values` distinct values from each tail of a group.
    """
    schema = from_arrow_schema(_TRIM_STATE_SCHEMA).add(df.schema[key])

    def trim_group(buckets: pa.Table) -> pa.Table:
        state = pa.Table.from_pylist(
            [_trim_buckets(buckets.to_pylist(), num_stddevs)], _TRIM_STATE_SCHEMA
        )
        return state.append_column(key, buckets[key][:1])

    histogram = materialize(df.groupBy(key, col(value_column).alias("value")).count())
    remaining_df = histogram.withColumn("is_cut", lit(False))
    pass_results = []
    while True:
        state_df, metrics = materialize_with_metrics(
            _bucket_histogram(remaining_df, key, tail_values)
            .groupBy(key)
            .applyInArrow(trim_group, schema),
            unfinished=count_if(~col("finished")),
        )
        pass_results.append(state_df)
        if not metrics["unfinished"]:
            break
        bounds = state_df.where(~col("finished")).select(key, "lowest", "highest")
        is_outlier = ~col("value").between(col("lowest"), col("highest"))
        remaining_df = materialize(
            join_summary(remaining_df.where(~col("is_cut")), bounds, [key])
            .withColumn("is_cut", is_outlier)
            .drop("lowest", "highest")
        )
    result_columns = ("kept_rows", "kept_sum", "lowest", "highest")
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(key)
        .agg(
            F.max("row_count").alias("row_count"),
            *(max_by(name, "finished").alias(name) for name in result_columns),
            F.sum("cuts").cast("int").alias("cuts"),
        )
    )


def _bucket_histogram(histogram: DataFrame, key: str, tail_values: int) -> DataFrame:
    """Build one bucket per tail value, one for all interior values and one for flagged outliers."""
    keys = [key, "is_cut"]
    sizes = histogram.groupBy(*keys).agg(F.count("*").alias("values"))
    ranked_df = with_preceding(histogram, keys, ["value"], {"rank": row_count()})
    rank = col("rank")
    is_tail = ~col("is_cut") & (
        (rank < tail_values) | (rank >= col("values") - tail_values)
    )
    decimal_value = col("value").cast("decimal(19,0)")
    return (
        join_summary(ranked_df, sizes, keys, hot_in=histogram)
        .groupBy(*keys, when(is_tail, rank).alias("cell"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("count").alias("count"),
            F.sum(decimal_value * col("count")).alias("sum"),
            F.sum(decimal_value * decimal_value * col("count")).alias("squares"),
        )
        .drop("cell")
    )


def _trim_buckets(buckets: list[dict], num_stddevs: int) -> dict:
    """Remove outlier buckets until convergence, or until a bound falls inside the interior bucket.

    In the latter case, return the bounds so that the next pass applies and counts that iteration.
    """
    inliers = [bucket for bucket in buckets if not bucket["is_cut"]]
    result = {
        "row_count": sum(bucket["count"] for bucket in buckets),
        "cuts": len(buckets) - len(inliers),
    }
    count, total, sum_squares = _sum_moments(inliers)
    while True:
        low, high = _compute_bounds(count, total, sum_squares, num_stddevs)
        outliers = [
            bucket for bucket in inliers if bucket["low"] < low or bucket["high"] > high
        ]
        if any(bucket["high"] >= low and bucket["low"] <= high for bucket in outliers):
            return {**result, "lowest": low, "highest": high, "finished": False}
        if not outliers:
            break
        inliers = [bucket for bucket in inliers if low <= bucket["low"] <= high]
        outlier_count, outlier_total, outlier_sum_squares = _sum_moments(outliers)
        count = count - outlier_count
        total = total - outlier_total
        sum_squares = sum_squares - outlier_sum_squares
        result["cuts"] += 1
    return {
        **result,
        "kept_rows": count,
        "kept_sum": Decimal(total),
        "lowest": min(bucket["low"] for bucket in inliers),
        "highest": max(bucket["high"] for bucket in inliers),
        "finished": True,
    }


def _sum_moments(buckets: list[dict]) -> list[int]:
    return [
        sum(int(bucket[name]) for bucket in buckets)
        for name in ("count", "sum", "squares")
    ]


def _compute_bounds(
    count: int, total: int, sum_squares: int, num_stddevs: int
) -> tuple[int, int]:
    """Return the inclusive lower and upper clipping bounds, using integer arithmetic.

    A value x is retained if (count * x - total)**2 <= num_stddevs**2 * count**2 * variance.
    """
    scaled_variance = count * sum_squares - total**2
    scaled_margin = (
        math.isqrt(num_stddevs**2 * count * scaled_variance // (count - 1))
        if scaled_variance
        else 0
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count
