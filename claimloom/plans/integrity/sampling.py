"""Stratified sampling of claims for audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    least,
    lit,
    row_number,
    sha2,
    when,
)

from claimloom.domain import CLAIM_KEY, LINE_KEY
from claimloom.functions.columns import money_sum, safe_divide
from claimloom.operators.rollup import first_line_struct
from claimloom.operators.skew import null_safe_join
from claimloom.sources.tables import read_table

_STRATUM_KEY = ("providerid", "tier")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of claims per provider and payment tier."""
    return sample_claims(read_table(spark, data_dir, "claim_lines"))


def sample_claims(
    lines: DataFrame,
    per_stratum: int = 5,
    high_tier_threshold: int = 1000,
    seed: str = "audit",
) -> DataFrame:
    """Return a stratified sample of claims, with weights for extrapolating to all claims.

    Claims are ranked by a hash of the seed and their first line key, so the sample is reproducible.
    Spark applies the rank limit in each task before shuffling, so large strata add no extra cost.
    """
    claims = (
        lines.groupBy(*CLAIM_KEY)
        .agg(
            first_line_struct("providerid").alias("first"),
            money_sum("paid").alias("paid"),
        )
        .select(*CLAIM_KEY, "first.*", "paid")
        .withColumn(
            "tier", when(col("paid") >= high_tier_threshold, "high").otherwise("low")
        )
    )
    sample_hash = sha2(concat_ws(":", lit(seed), LINE_KEY), 256)
    rank = row_number().over(Window.partitionBy(*_STRATUM_KEY).orderBy(sample_hash))
    sampled_claims = claims.withColumn("place", rank).filter(
        col("place") <= per_stratum
    )
    stratum_counts = claims.groupBy(*_STRATUM_KEY).agg(
        count("*").alias("stratum_claims")
    )
    weight = safe_divide("stratum_claims", least("stratum_claims", lit(per_stratum)))
    return null_safe_join(sampled_claims, stratum_counts, _STRATUM_KEY).select(
        *CLAIM_KEY,
        *_STRATUM_KEY,
        "paid",
        "stratum_claims",
        weight.alias("sample_weight")
    )
