"""Spend reports by group, and claim repricing under the grouper's payment schedule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    explode,
    get,
    lit,
    when,
)

from claimloom.domain import CLAIM_KEY
from claimloom.functions.columns import MONEY_TYPE, money_sum
from claimloom.functions.lines import is_processed
from claimloom.functions.parsing import PAYMENT_TYPE, try_parse
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import read_grouped_lines, with_latest_listing
from claimloom.operators.sizing import is_small, estimate_num_partitions
from claimloom.operators.skew import detect_hot_keys
from claimloom.sources.tables import read_table, read_tables

_HIERARCHY = ("finalgrouptype", "finalgroupcategory", "finalgroup")
_GRAINS = ["total", "type", "category", "group"]
# When aggregated by claim at four grains, a line uses about 50x its on-disk size in memory.
_STORED_BYTES_PER_TASK = 8 * 2**20


def spend_by_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend and line, claim and member counts by group, with category and type subtotals."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return build_spend_rollup(read_grouped_lines(spark, data_dir), group_codes)


def build_spend_rollup(grouped_lines: DataFrame, group_codes: DataFrame) -> DataFrame:
    """Return one row per code combination and `grain`, with nulls for rolled-up codes.

    Aggregating by claim and then by member gives exact distinct counts of both. Two distinct
    counts in a single rollup would instead expand every line into twelve rows.

    There are nearly as many claims as lines, so lines are repartitioned by claim before aggregation,
    with a partition count that scales with the input. Only hot keys benefit from map-side aggregation.
    """
    lines = with_group_attributes(
        grouped_lines, group_codes, "finalgrouptype", "finalgroupcategory"
    )
    is_hot_key = detect_hot_keys(grouped_lines, CLAIM_KEY)
    non_skewed_lines = lines if is_hot_key is None else lines.filter(~is_hot_key)
    if not is_small(grouped_lines):
        num_partitions = estimate_num_partitions(grouped_lines, _STORED_BYTES_PER_TASK)
        non_skewed_lines = non_skewed_lines.repartition(num_partitions, *CLAIM_KEY)
    claims = _aggregate_claims_by_grain(non_skewed_lines)
    if is_hot_key is not None:
        claims = claims.unionByName(
            _aggregate_claims_by_grain(lines.filter(is_hot_key))
        )
    # A row of zeros guarantees a grand total row for empty input without affecting the totals.
    zero_row = lines.sparkSession.sql("SELECT 0L AS line_count, 0L AS claim_count")
    report = (
        claims.groupBy("member_id", *_HIERARCHY)
        .agg(count("*").alias("claim_count"), *_build_total_aggregates("line_count"))
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy(*_HIERARCHY)
        .agg(
            count("member_id").alias("member_count"),
            *_build_total_aggregates("line_count", "claim_count")
        )
    )
    depth = array_size(array_compact(array(*_HIERARCHY)))
    grain = get(lit(_GRAINS), depth).alias("grain")
    count_columns = ("line_count", "claim_count", "member_count")
    return report.select(grain, *_HIERARCHY, *count_columns, "paid", "allowed")


def reprice_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's allowed amount with its payment under the grouper's schedule."""
    return compute_repriced_claims(
        *read_tables(spark, data_dir, "claim_lines", "grouped_claims")
    )


def compute_repriced_claims(lines: DataFrame, grouped_claims: DataFrame) -> DataFrame:
    """Aggregate amounts per claim over the lines priced by their latest grouper response.

    The grouper receives unsigned amounts, so the payment is negated for lines with a negative amount.
    """
    item_fields = {
        "payment": "itemtotalpayment",
        "packaged": "itempackagingflag",
        "discounted": "itemmultiprocdiscountingflag",
    }
    enriched_lines = with_latest_listing(
        lines, grouped_claims, item_fields, ["claimprocessedflag"]
    )
    enriched_lines = enriched_lines.withColumn(
        "payment", when(is_processed(), try_parse("payment", PAYMENT_TYPE))
    )
    payment = col("payment")
    allowed = when(payment.isNotNull(), col("allowed"))
    repriced = money_sum(when(allowed < 0, -payment).otherwise(payment))
    return enriched_lines.groupBy(*CLAIM_KEY).agg(
        count("*").alias("line_count"),
        count(payment).alias("priced_lines"),
        money_sum(allowed).alias("allowed"),
        repriced.alias("repriced"),
        (repriced - money_sum(allowed)).cast(MONEY_TYPE).alias("difference"),
        money_sum(when(col("packaged") == "1", allowed)).alias("packaged_allowed"),
        money_sum(when(col("discounted") == "1", allowed)).alias("discounted_allowed"),
    )


def _aggregate_claims_by_grain(lines: DataFrame) -> DataFrame:
    """Aggregate by claim and codes. Grouping sets would reshuffle lines already partitioned by claim."""
    exploded_lines = lines.withColumn("_depth", explode(lit(list(range(len(_GRAINS))))))
    code_columns = {
        name: when(col("_depth") > level, col(name))
        for level, name in enumerate(_HIERARCHY)
    }
    return (
        exploded_lines.withColumns(code_columns)
        .groupBy(*CLAIM_KEY, "_depth", *_HIERARCHY)
        .agg(count("*").alias("line_count"), *_build_total_aggregates())
    )


def _build_total_aggregates(*count_columns: str) -> list[Column]:
    count_sums = [F.sum(name).alias(name) for name in count_columns]
    return [*count_sums, *(money_sum(name).alias(name) for name in ("paid", "allowed"))]
