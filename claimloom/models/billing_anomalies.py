"""Detect providers whose billing is anomalous relative to their peers.

Each line is compared with all lines in its peer group, so providers are not flagged for their
specialty alone. Deviations are aggregated into per-provider z-scores that account for sampling
variance, which is high at low line counts, and for normal between-provider variance
(Spiegelhalter, "Handling over-dispersion of performance indicators", 2005).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    sqrt,
    struct,
    when,
)

from claimloom.functions.columns import fill_null, safe_divide
from claimloom.functions.lines import has_assigned_group, is_processed, is_professional
from claimloom.functions.lists import is_null_or_empty
from claimloom.functions.parsing import WEIGHT_TYPE, try_parse
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import GROUP_LIST, with_latest_listing
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_tables

# Winsorize outliers at this many standard errors when estimating between-provider variance.
_ESTIMATION_CAP = 3.0


def score_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers on unusual case mix, modifiers, units and unbundling to prioritize audits."""
    tables = read_tables(
        spark, data_dir, "claim_lines", "grouped_claims", "group_codes"
    )
    return compute_anomaly_scores(*tables)


def compute_anomaly_scores(
    lines: DataFrame,
    grouped_claims: DataFrame,
    group_codes: DataFrame,
    min_lines: int = 20,
    audit_threshold: float = 3.5,
) -> DataFrame:
    """Score each provider with at least `min_lines` grouped lines, excluding reversals.

    Each row has a z-score per measure. `anomaly_score` is the L2 norm of the positive z-scores,
    `main_reason` names the highest, and `audit` flags scores of at least `audit_threshold`.
    """
    measures = list(_measure_definitions())
    z_scores = _compute_z_scores(
        _aggregate_measures(lines, grouped_claims, group_codes), min_lines
    )
    z = col("z")
    score = sqrt(F.sum(F.pow(greatest(z, lit(0.0)), 2)))
    return z_scores.groupBy("providerid").agg(
        F.max("lines").alias("line_count"),
        *(
            F.max(when(col("measure") == name, z)).alias(f"{name}_z")
            for name in measures
        ),
        score.alias("anomaly_score"),
        when(F.max(z) > 0, max_by("measure", struct(z, "measure"))).alias(
            "main_reason"
        ),
        (score >= audit_threshold).alias("audit"),
    )


def _measure_definitions() -> dict[str, tuple[Column, str]]:
    """Map each measure to its line-level expression and the column that defines its peer group."""
    return {
        "case_mix": (
            log1p(greatest(try_parse("weight", WEIGHT_TYPE), lit(0))),
            "service_line",
        ),
        "modifiers": (
            ~(is_null_or_empty("modifier") & is_null_or_empty("modifier2")),
            "finalgroup",
        ),
        "units": (log(greatest("units", lit(1))), "finalgroup"),
        "unbundling": (col("packaged").eqNullSafe("1"), "finalgroup"),
    }


def _aggregate_measures(
    lines: DataFrame, grouped_claims: DataFrame, group_codes: DataFrame
) -> DataFrame:
    """Compute each measure's count, sum and sum of squares per provider, group and setting."""
    list_columns = {
        **GROUP_LIST,
        "weight": "itemadjustedgroupweight",
        "packaged": "itempackagingflag",
    }
    billed_lines = lines.filter(isnotnull("providerid") & (fill_null("paid", 0) >= 0))
    grouped = with_latest_listing(
        billed_lines, grouped_claims, list_columns, ["claimprocessedflag"]
    )
    grouped = grouped.filter(is_processed() & has_assigned_group())
    measures = _measure_definitions()
    moments = materialize(
        grouped.groupBy(
            "providerid", "finalgroup", is_professional().alias("setting")
        ).agg(*(_moments(value).alias(name) for name, (value, _) in measures.items()))
    )
    measure_structs = [
        struct(lit(name).alias("measure"), col(peer_col).alias("peers"), f"{name}.*")
        for name, (_, peer_col) in measures.items()
    ]
    enriched = with_group_attributes(moments, group_codes, "service_line")
    return enriched.select("providerid", "setting", inline(array(*measure_structs)))


def _moments(value: Column) -> Column:
    x = value.cast("double")
    moments = {"lines": count("*"), "sum": F.sum(x), "squares": F.sum(x * x)}
    return struct(*(moment.alias(name) for name, moment in moments.items()))


def _compute_z_scores(moments: DataFrame, min_lines: int) -> DataFrame:
    peer_keys = ["measure", "peers", "setting"]
    line_count = col("lines")
    mean = F.sum("sum") / F.sum(line_count)
    variance = greatest(F.sum("squares") / F.sum(line_count) - mean * mean, lit(1e-9))
    peer_stats = moments.groupBy(*peer_keys).agg(
        mean.alias("mean"), variance.alias("variance")
    )
    provider_stats = materialize(
        join_summary(moments, peer_stats, peer_keys)
        .groupBy("providerid", "measure")
        .agg(
            F.sum(line_count).alias("lines"),
            (F.sum(col("sum") - line_count * col("mean")) / F.sum(line_count)).alias(
                "excess"
            ),
            (F.sum(line_count * col("variance")) / F.pow(F.sum(line_count), 2)).alias(
                "chance"
            ),
        )
        .filter(line_count >= min_lines)
    )
    excess = col("excess")
    sampling_var = col("chance")
    capped_z_squared = least(excess * excess / sampling_var, lit(_ESTIMATION_CAP**2))
    between_var = greatest(
        F.sum(capped_z_squared - 1) / F.sum(1 / sampling_var), lit(0.0)
    )
    # Safe to broadcast: one row per measure.
    dispersion = broadcast(
        provider_stats.groupBy("measure").agg(between_var.alias("ordinary"))
    )
    z = safe_divide(excess, sqrt(sampling_var + col("ordinary")))
    return provider_stats.join(dispersion, "measure").withColumn("z", z)
