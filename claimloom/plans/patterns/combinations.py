"""Co-occurrence analysis of groups, procedures and diagnoses."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count, get, lit

from claimloom.domain import CLAIM_KEY
from claimloom.functions.columns import safe_divide
from claimloom.functions.lines import has_assigned_group, is_processed
from claimloom.operators.itemsets import count_baskets, frequent_itemsets
from claimloom.operators.listings import GROUP_LIST
from claimloom.operators.unpack import explode_lists
from claimloom.sources.storage import materialize_with_metrics
from claimloom.sources.tables import read_table


def group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of groups that occur in the same visit, as candidates for bundled payment."""
    return find_cooccurring_pairs(read_table(spark, data_dir, "grouped_claims"))


def find_cooccurring_pairs(responses: DataFrame, min_visits: int = 5) -> DataFrame:
    """Return pairs of groups that co-occur in at least `min_visits` visits, with their lift."""
    list_cols = {"visit": "itemvisitid", **GROUP_LIST}
    visits = (
        explode_lists(responses.filter(is_processed()), list_cols, ["result_id"])
        .filter((col("visit") != "") & (col("finalgroup") != "") & has_assigned_group())
        .groupBy("result_id", "visit")
        .agg(collect_set("finalgroup").alias("groups"))
    )
    baskets, total_visits = count_baskets(visits, "groups")
    itemsets = frequent_itemsets(baskets, min_visits, max_size=2)
    first = get("itemset", 0)
    second = get("itemset", 1)
    singletons = itemsets.filter(second.isNull()).select(first, "basket_count")
    pairs = (
        itemsets.filter(second.isNotNull())
        .select(first, second, "basket_count")
        .toDF("group_a", "group_b", "visit_count")
        .join(singletons.toDF("group_a", "visits_a"), "group_a")
        .join(singletons.toDF("group_b", "visits_b"), "group_b")
    )
    lift = safe_divide("visit_count", "visits_a") * safe_divide(
        lit(total_visits), "visits_b"
    )
    count_cols = ("visit_count", "visits_a", "visits_b")
    return pairs.select("group_a", "group_b", *count_cols, lift.alias("lift"))


def procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the sets of two to four procedures that are often billed together in one visit."""
    return find_frequent_bundles(read_table(spark, data_dir, "claim_lines"))


def find_frequent_bundles(
    lines: DataFrame,
    max_size: int = 4,
    min_visits: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
) -> DataFrame:
    """Return procedure itemsets that meet both the `min_visits` and `min_support` thresholds.

    A visit consists of a claim's lines with the same service date.
    """
    visits = (
        lines.dropna(subset=["hcpcs", "fromdate"])
        .groupBy(*CLAIM_KEY, "fromdate")
        .agg(collect_set("hcpcs").alias("procedures"))
    )
    baskets, total_visits = count_baskets(visits, "procedures")
    min_count = max(min_visits, math.ceil(min_support * total_visits))
    bundles = frequent_itemsets(baskets, min_count, max_size).select(
        col("itemset").alias("procedures"),
        array_size("itemset").alias("set_size"),
        col("basket_count").alias("visit_count"),
        safe_divide("basket_count", lit(total_visits)).alias("support"),
    )
    return bundles.filter(col("set_size") > 1)


def frequent_diagnosis_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent combinations of principal diagnosis and procedure."""
    return find_frequent_combinations(read_table(spark, data_dir, "claim_lines"))


def find_frequent_combinations(
    lines: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return diagnosis-procedure pairs found on at least `min_share` of the lines with both codes.

    Despite its name, `line_estimate` is exact: the code systems bound the number of distinct pairs,
    so counting them all in one pass costs about as much as a sketch would.
    """
    pair_cols = ["icddiag1", "hcpcs"]
    pair_counts, metrics = materialize_with_metrics(
        lines.dropna(subset=pair_cols)
        .groupBy(*pair_cols)
        .agg(count("*").alias("line_estimate")),
        total=F.sum("line_estimate"),
    )
    total_lines = metrics["total"] or 0
    frequent_pairs = pair_counts.filter(
        col("line_estimate") >= math.ceil(min_share * total_lines)
    )
    return frequent_pairs.withColumn("total_lines", lit(total_lines).cast("long"))
