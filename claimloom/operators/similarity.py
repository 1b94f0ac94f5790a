"""Exact Jaccard set similarity joins that avoid an all-pairs comparison.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Thresholds are fractions, so rounding never drops a pair exactly at the threshold.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least

from claimloom.functions.columns import integer_divide
from claimloom.operators.ordered import row_count, with_preceding
from claimloom.operators.skew import (
    detect_hot_keys,
    many_to_many_join,
    salted_join,
    skew_join,
)
from claimloom.sources.storage import materialize


def jaccard_similarity(overlap: Column, size: Column, other_size: Column) -> Column:
    """Return the intersection size divided by the union size."""
    return overlap / (size + other_size - overlap)


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether `jaccard_similarity` is at least `threshold`, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def min_required_overlap(size: Column, ratio: Fraction) -> Column:
    """Return `ceil(size * ratio)`, using integer arithmetic."""
    return integer_divide(
        size * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all similar pairs (`set_a` < `set_b`) with their `shared` count and `similarity`.

    `memberships` has a set ID column and an element column, and may contain duplicates. Sets are
    never collected into a single row, so they can be of any size.

    Uses prefix filtering: with elements ordered rarest first, two similar sets must share an
    element in their prefixes. Joining only on those elements skips the common ones that would
    cause a near-Cartesian product. The remaining candidates are verified with an exact count.
    """
    raw_df = memberships.toDF("set", "element")
    distinct_df = materialize(raw_df.distinct())
    is_hot_set = detect_hot_keys(raw_df, ["set"])
    sizes = (
        distinct_df.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = distinct_df.groupBy("element").agg(count("*").alias("frequency"))
    enriched_df = salted_join(
        skew_join(distinct_df, frequencies, ["element"], hot_in=raw_df),
        sizes,
        ["set"],
        is_hot_set,
    )
    frequency_desc = [desc("frequency"), desc("element")]
    ranked_df = with_preceding(
        enriched_df.filter(col("frequency") > 1),
        ["set"],
        frequency_desc,
        {"commoner": row_count()},
        hot_in=raw_df,
    )
    ranked_df = materialize(ranked_df.drop("frequency"))

    # Any remaining overlap comes after a pair's last prefix match, so only verify that suffix.
    candidates = _generate_candidate_pairs(ranked_df, threshold, min_size)
    suffix_elements = salted_join(
        ranked_df.drop("size"), candidates, ["set"], is_hot_set
    ).filter(col("commoner") <= col("unchecked"))
    other_elements = ranked_df.select(col("set").alias("other"), "element")
    overlap = col("shared")
    size = col("size")
    other_size = col("other_size")
    return (
        suffix_elements.join(other_elements, ["other", "element"])
        .groupBy("set", "other", size, other_size)
        .agg((F.max("matches") - 1 + count("*")).alias("shared"))
        .filter(meets_jaccard_threshold(overlap, size, other_size, threshold))
        .select(
            least("set", "other").alias("set_a"),
            greatest("set", "other").alias("set_b"),
            overlap,
            jaccard_similarity(overlap, size, other_size).alias("similarity"),
        )
    )


def _generate_candidate_pairs(
    ranked_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return candidate pairs of a `set` and an `other` set that is at least as large.

    Applies the prefix, length and positional filters. `commoner` is the number of elements after
    the current one in rarest-first order. A similar pair's first shared element must be followed
    by enough elements in both sets to reach the required overlap.
    """
    size = col("size")
    other_size = col("other_size")
    suffix_length = col("commoner") + 1
    overlap_ratio = threshold / (1 + threshold)
    smaller_set_prefixes = ranked_df.filter(
        suffix_length >= min_required_overlap(2 * size, overlap_ratio)
    )
    larger_set_prefixes = ranked_df.filter(
        (suffix_length >= min_required_overlap(size, threshold))
        & (suffix_length >= min_required_overlap(size + min_size, overlap_ratio))
    ).withColumnsRenamed(
        {"set": "other", "size": "other_size", "commoner": "other_commoner"}
    )
    matched_df = (
        many_to_many_join(smaller_set_prefixes, larger_set_prefixes, ["element"])
        .filter(
            (size < other_size) | ((size == other_size) & (col("set") < col("other")))
        )
        .filter(meets_jaccard_threshold(size, size, other_size, threshold))
        .groupBy("set", "other", size, other_size)
        .agg(
            count("*").alias("matches"),
            F.min("commoner").alias("unchecked"),
            F.min("other_commoner").alias("other_unchecked"),
        )
    )
    max_overlap = col("matches") + least("unchecked", "other_unchecked")
    return matched_df.filter(
        meets_jaccard_threshold(max_overlap, size, other_size, threshold)
    ).drop("other_unchecked")
