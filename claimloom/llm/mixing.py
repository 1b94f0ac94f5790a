"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Among all rates that meet every
source's token target, those closest to 1 in relative entropy have the form

    rate = min(max_copies, exp(source multiplier * size ** length_tilt))

where a document's entropy is weighted by `size ** (1 - length_tilt)`. The multipliers minimize the
convex dual (Hainmueller, "Entropy Balancing for Causal Effects", 2012). They are found by Newton's
method, with one Spark aggregation per iteration to compute the gradient and the Hessian.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from claimloom.llm.frames import (
    replicate_rows,
    row_key,
    with_running_total,
    get_slice_count,
    store,
    deterministic_uniform,
)
from claimloom.llm.texts import word_count
from claimloom.operators.skew import null_safe_join
from claimloom.sources.storage import scratch_space

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Sequence[float]
]

# Per-source statistics are broadcast, so a corpus with more sources than this is rejected.
MAX_SOURCES = 200_000
_MAX_STEPS = 100
_TOLERANCE = 1e-6


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mixture.

    `weights` is either a mapping from source to weight (missing sources get 0) or a callable that
    returns weights for the sorted list of sources, nulls last. The token budget, `budget_share` of
    all tokens, is allocated by these weights; see `capped_targets`. `size` is a document's token
    count and defaults to its word count. With a `length_tilt` of 0, all documents in a source have
    the same rate; closer to 1, long documents absorb more of the adjustment.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `rate`, `copies`, `taken` (tokens
    across all copies) and `row_key`. Each source is within half a document of its target, however
    long that document is. Documents without tokens get no copies. Duplicate rows are counted
    separately, and ties are broken by a seeded hash, so results are deterministic.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    tilt = F.pow("size", length_tilt)
    capped_rate = least(exp(col("multiplier") * tilt), lit(float(max_copies)))
    rate = when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)

    with scratch_space(docs.sparkSession) as persist:
        doc_sizes = store(docs.select(row_key("source"), "source", size.alias("size")))
        histogram = store(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        stats = _compute_source_stats(histogram, tilt)
        names = stats["source"].to_pylist()
        sizes = stats["source_size"].to_numpy()
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = capped_targets(
            sizes * max_copies, source_weights, budget_share * sizes.sum()
        )
        stats = stats.append_column("target", pa.array(targets))
        multipliers = _solve_dual(histogram, stats, rate, tilt, max_copies)
        doc_rates = _join_source_stats(doc_sizes, stats, multipliers).withColumn(
            "rate", rate
        )
        plan = persist(_round_to_copies(doc_rates, seed))
    return plan.select(
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (col("copies") * col("size")).alias("taken"),
        "row_key",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample `docs`, emitting the number of copies of each row computed by `plan_mixture`."""
    return replicate_rows(
        docs, row_key("source"), plan_mixture(docs, weights, **options)
    )


def capped_targets(
    caps: np.ndarray, weights: Sequence[float], budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess until no target exceeds its cap."""
    weights = np.asarray(weights, float)
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        remaining_budget = budget - targets[~active].sum()
        targets[active] = remaining_budget * weights[active] / weights[active].sum()
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        active &= ~over_cap
    return targets


def _compute_source_stats(histogram: DataFrame, tilt: Column) -> pa.Table:
    tilt = when(col("size") > 0, tilt)
    stats_df = histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        try_divide(F.sum("tokens"), F.sum(try_divide("tokens", "size"))).alias(
            "mean_size"
        ),
        F.min(tilt).alias("least_tilt"),
        try_divide(F.sum(tilt * col("tokens")), F.sum("tokens")).alias("mean_tilt"),
        F.max(tilt).alias("most_tilt"),
    )
    stats = stats_df.fillna(1.0).limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"a mixture can have at most {MAX_SOURCES} sources")
    return stats.append_column("source_no", pa.array(np.arange(len(stats))))


def _join_source_stats(
    rows: DataFrame, stats: pa.Table, multipliers: np.ndarray
) -> DataFrame:
    stats_df = rows.sparkSession.createDataFrame(
        stats.append_column("multiplier", pa.array(multipliers))
    )
    return null_safe_join(rows, broadcast(stats_df), ["source"])


def _solve_dual(
    histogram: DataFrame, stats: pa.Table, rate: Column, tilt: Column, max_copies: int
) -> np.ndarray:
    """Solve for the per-source multipliers using Newton's method with a bisection fallback.

    Each document has one source, so the Hessian is diagonal. The rate cap makes the gradient
    non-smooth, so a step outside the interval bracketing the solution is replaced by its midpoint.
    """
    targets = stats["target"].to_numpy()
    sizes = stats["source_size"].to_numpy()
    log_ratio = np.log(np.where(targets > 0, targets / np.maximum(sizes, 1), 1.0))
    low, high = np.sort(
        [log_ratio / stats["least_tilt"], log_ratio / stats["most_tilt"]], 0
    )
    multipliers = np.where(
        targets >= max_copies * sizes, high, log_ratio / stats["mean_tilt"]
    )
    expected_tokens = col("tokens") * rate
    derivative = when(rate < max_copies, expected_tokens * tilt).otherwise(0.0)
    for _ in range(_MAX_STEPS):
        totals = (
            _join_source_stats(histogram, stats, multipliers)
            .groupBy("source_no")
            .agg(
                F.sum(expected_tokens).alias("taken"),
                F.sum(derivative).alias("hessian"),
            )
            .toArrow()
            .sort_by("source_no")
        )
        gradient = totals["taken"].to_numpy() - targets
        converged = np.abs(gradient) <= _TOLERANCE * targets
        if converged.all():
            return multipliers
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        newton = multipliers - gradient / np.maximum(
            totals["hessian"].to_numpy(), 1e-100
        )
        next_multipliers = np.where(
            (low < newton) & (newton < high), newton, (low + high) / 2
        )
        multipliers = np.where(converged, multipliers, next_multipliers)
    raise ArithmeticError(f"the rates did not settle in {_MAX_STEPS} steps")


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then add one copy per document in random order until the target is met.

    The order follows Pareto sampling (Rosén, 1997), so the probability of an extra copy is close
    to the fractional part of the rate. Long, medium and short documents are rounded in successive
    passes, and each size bucket compensates for the rounding error of the previous ones.
    """
    uniform = deterministic_uniform(seed, "row_key")
    fraction = col("rate") - floor("rate")
    odds = when(fraction > 0, fraction / (1 - fraction)).otherwise(1.0)
    sort_key = log(uniform / (1 - uniform)) - log(odds)
    rows = doc_rates.withColumns(
        {"turn": sort_key, "copies": floor("rate").cast("int")}
    )
    # The sort keys follow a logistic distribution, whose density is at most 1/4.
    slice_id = floor(col("turn") * get_slice_count(doc_rates) / 4)
    size = col("size")
    copies = col("copies")
    rate = col("rate")
    size_buckets = pairwise([size, 2 * col("mean_size"), col("mean_size") / 2, 0])
    for bucket_index, (upper, lower) in enumerate(size_buckets):
        rows = store(rows) if bucket_index else rows
        expected_tokens = F.sum(size * when(size > lower, copies).otherwise(rate))
        deficits = rows.groupBy("source_no").agg(
            (F.max("target") - expected_tokens).alias("gap")
        )
        extra_tokens = when(
            (size > lower) & (size <= upper) & (copies < rate), size
        ).otherwise(0)
        ranked = rows.join(broadcast(deficits), "source_no")
        ranked = with_running_total(
            ranked, extra_tokens, ["source_no"], slice_id, ["turn", "size"]
        )
        extra_copy = (
            (extra_tokens > 0) & (col("before") + size / 2 <= col("gap"))
        ).cast("int")
        rows = ranked.withColumn("copies", copies + extra_copy).select(*rows.columns)
    return rows
