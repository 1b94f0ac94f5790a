"""Exact ranking metrics for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, covar_pop, stddev_pop

from claimloom.functions.columns import safe_divide
from claimloom.operators.ordered import sum_of, with_preceding_in_slices
from claimloom.operators.skew import skew_join


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC and the counts of positive and negative labels."""
    positives = col("positives")
    negatives = col("negatives")
    score_counts = df.groupBy(score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked = with_preceding_in_slices(
        score_counts, [], [score_col], {"below": sum_of(negatives)}
    )
    u_stat = F.sum(positives * (col("below") + negatives / 2))
    return ranked.agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        safe_divide(safe_divide(u_stat, F.sum(positives)), F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def rank_correlation(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return Spearman's rho as one row, averaging tied ranks; null if either column is constant."""
    pairs = df.withColumns({name: col(name).cast("double") for name in (x_col, y_col)})
    counts = (
        pairs.unpivot([], [x_col, y_col], "side", "value")
        .groupBy("side", "value")
        .count()
    )
    ranks = with_preceding_in_slices(
        counts, ["side"], ["value"], {"below": sum_of("count")}
    )
    ranked = pairs
    for value_col, rank_col in ((x_col, "x"), (y_col, "y")):
        rank_lookup = ranks.filter(col("side") == value_col).select(
            col("value").alias(value_col),
            (col("below") + col("count") / 2).alias(rank_col),
        )
        ranked = skew_join(ranked, rank_lookup, [value_col], hot_in=pairs)
    correlation = safe_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return ranked.agg(correlation.alias("rank_correlation"))
