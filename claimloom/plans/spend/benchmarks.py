"""Cost benchmarks for groups and procedures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    percentile_approx,
)

from claimloom.functions.columns import safe_divide
from claimloom.functions.lines import has_assigned_group, is_professional
from claimloom.functions.parsing import PAYMENT_TYPE
from claimloom.operators.listings import read_grouped_lines
from claimloom.operators.sizing import broadcast_if_small
from claimloom.operators.trimming import trim_outliers
from claimloom.sources.storage import materialize, materialize_with_metrics
from claimloom.sources.tables import read_table

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# The rank error is at most a procedure's line count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_allowed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of the allowed amount per procedure and setting."""
    return estimate_allowed_quantiles(read_table(spark, data_dir, "claim_lines"))


def estimate_allowed_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles using bounded-size sketches that each task builds before the shuffle."""
    estimates = percentile_approx(
        "allowed", list(_PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.filter(isnotnull("hcpcs") & (col("allowed") > 0))
        .groupBy("hcpcs", is_professional().alias("professional"))
        .agg(
            count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def calibrate_group_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive relative weights per group from charges, adjusted for each provider's price level."""
    return compute_relative_weights(read_grouped_lines(spark, data_dir))


def compute_relative_weights(
    grouped_lines: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute hospital-specific relative value (HSRV) weights, with a mean of 1 across all lines.

    Each iteration estimates price levels from the weights, then updates the weights from those
    levels. Iterations use totals per provider and group, so the lines are scanned only once.
    """
    totals, metrics = materialize_with_metrics(
        grouped_lines.filter(
            (col("billed") > 0) & isnotnull("providerid") & has_assigned_group()
        )
        .groupBy("providerid", "finalgroup")
        .agg(count("*").alias("lines"), F.sum("billed").cast("double").alias("billed")),
        groups=count_distinct("finalgroup"),
    )
    by_provider = Window.partitionBy("providerid")
    price_level = F.sum("billed").over(by_provider) / F.sum(
        col("lines") * col("weight")
    ).over(by_provider)

    def estimate_weights(weighted_totals: DataFrame) -> DataFrame:
        return (
            weighted_totals.withColumn("levelled", col("billed") / price_level)
            .groupBy("finalgroup")
            .agg(
                F.sum("lines").alias("line_count"),
                count("*").alias("provider_count"),
                safe_divide(F.sum("levelled"), F.sum("lines")).alias("weight"),
            )
        )

    # Repartition by provider and cache so that all iterations share one shuffle of the totals.
    # Each provider has at most one row per group.
    totals = totals.repartition(
        max(1, totals.rdd.getNumPartitions()), "providerid"
    ).persist()
    try:
        weights = materialize(estimate_weights(totals.withColumn("weight", lit(1.0))))
        for _ in range(iterations - 1):
            current_weights = broadcast_if_small(
                weights.select("finalgroup", "weight"), metrics["groups"]
            )
            weights = materialize(
                estimate_weights(totals.join(current_weights, "finalgroup"))
            )
    finally:
        totals.unpersist()
    return weights


def trimmed_group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's typical cost by iteratively trimming outliers until none remain."""
    return compute_trimmed_costs(read_grouped_lines(spark, data_dir))


def compute_trimmed_costs(grouped_lines: DataFrame) -> DataFrame:
    """Summarize line counts and allowed amounts per group, trimmed at three standard deviations."""
    eligible_lines = grouped_lines.filter((col("allowed") > 0) & has_assigned_group())
    allowed_cents = eligible_lines.select(
        "finalgroup", (col("allowed") * 100).cast("long").alias("cents")
    )
    return trim_outliers(allowed_cents, "finalgroup", "cents").select(
        "finalgroup",
        col("row_count").alias("line_count"),
        col("kept_rows").alias("kept_lines"),
        safe_divide("kept_sum", 100 * col("kept_rows")).alias("mean_allowed"),
        (col("highest").cast("decimal(20,0)") / 100)
        .cast(PAYMENT_TYPE)
        .alias("highest_kept"),
        col("cuts").alias("round_count"),
    )
